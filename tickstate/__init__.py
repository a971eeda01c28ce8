"""tickstate: enrich keyed quote-request feeds and keep their latest state, on Spark.

The library decodes keyed ``symbol,epoch_ms`` messages from a table or a stream,
left-joins them to a stock dimension and keeps one state row per (client, symbol).
Around that core it offers publishing, wide-column cell handling, CSV quote files,
feed analytics, streaming jobs and approximate sketches. Every transform is a plain
``DataFrame -> DataFrame`` (or ``Column -> Column``) function built from Spark's
built-in operators, so the same code serves backfills and live streams.
"""

__version__ = "0.1.0"
