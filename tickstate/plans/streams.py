"""Streaming jobs run over a table folder: the feed (or request log) is read as a file stream,
processed to the end with an ``availableNow`` trigger, and the job returns what its sink holds.

On a live feed the same ``start_*`` functions run with a Kafka source and a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tickstate.operators.enrich import STATE_COLUMNS
from tickstate.operators.latest import latest_per_key
from tickstate.plans.feed import dimension
from tickstate.sources.messages import read_message_stream
from tickstate.streaming import deliveries, enrich_upsert, feeds, lateness, sessions, windows
from tickstate.streaming.closing import add_end_mark, run_and_close, with_end_marks
from tickstate.streaming.runner import run_to_end
from tickstate.tables import new_work_dir, read_table, table_path

# The declared schema of the quote-request log.
REQUEST_LOG = StructType([
    StructField("request_id", LongType()),
    StructField("source_ip", StringType()),
    StructField("stock_code", StringType()),
    StructField("requested_at", TimestampType()),
    StructField("channel", StringType()),
    StructField("user_agent", StringType()),
])


def feed_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_message_stream(spark, table_path(base, "feed_messages"), max_files_per_trigger=max_files_per_trigger)


def run_enrich_upsert(spark: SparkSession, feed_path: str, base: str, work: str, max_files_per_trigger: int | None = None) -> str:
    """Run the enrichment upsert over the message files at ``feed_path``; returns the target."""
    stream = read_message_stream(spark, feed_path, max_files_per_trigger=max_files_per_trigger)
    target = f"{work}/state"
    run_to_end(enrich_upsert.start_enrich_upsert(stream, lambda: dimension(spark, base), target, f"{work}/checkpoint"))
    return target


def feed_enrich_upsert_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the feed, enrich each batch with freshly loaded documents and upsert the keyed state."""
    work = new_work_dir(spark, "feed_enrich_upsert_stream")
    target = run_enrich_upsert(spark, table_path(base, "feed_messages"), base, work)
    return enrich_upsert.read_enriched_state(spark, target)


def state_upsert_live_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the stored state table up to date from the feed stream through a keyed sink.

    The sink here is a folder per batch whose later rows replace earlier ones by rowkey; a
    database connector takes its place through :func:`tickstate.sinks.upsert.connector_sink`.
    """
    work = new_work_dir(spark, "state_upsert_live_stream")
    table = f"{work}/table"
    read_table(spark, base, "stock_state").select(*STATE_COLUMNS).write.parquet(f"{table}/batch_id=-1")
    run_to_end(enrich_upsert.start_state_updates(
        feed_stream(spark, base, max_files_per_trigger), lambda: dimension(spark, base), feeds.batch_folder_writer(table), f"{work}/checkpoint",
    ))
    return latest_per_key(spark.read.parquet(table), ["rowkey"], [F.col("batch_id").desc()]).select(*STATE_COLUMNS)


def compacted_state(spark: SparkSession, target: str, work: str) -> DataFrame:
    """Compact an enrichment upsert target into a new snapshot target and read it."""
    new_target = enrich_upsert.compact_enriched_state(spark, target, f"{work}/compacted")
    return enrich_upsert.read_enriched_state(spark, new_target)


def foreach_batch_write(spark: SparkSession, base: str) -> DataFrame:
    """Decode the feed stream and store each micro-batch under its batch id."""
    work = new_work_dir(spark, "foreach_batch_write")
    run_to_end(feeds.start_decoded_batches(feed_stream(spark, base), f"{work}/batches", f"{work}/checkpoint"))
    return feeds.read_batches(spark, f"{work}/batches")


def feed_raw_landing_stream(spark: SparkSession, base: str) -> DataFrame:
    """Land the raw feed stream, exactly once, in a folder partitioned by UTC day."""
    work = new_work_dir(spark, "feed_raw_landing_stream")
    with feeds.unsorted_writes(spark):
        run_to_end(feeds.start_raw_landing(feed_stream(spark, base), f"{work}/landed", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/landed").select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "day"
    )


def feed_dedup_stream(spark: SparkSession, base: str) -> DataFrame:
    """Drop redelivered copies from the feed stream and append the distinct messages to a folder."""
    work = new_work_dir(spark, "feed_dedup_stream")
    run_to_end(feeds.start_dedup(feed_stream(spark, base), f"{work}/distinct", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/distinct")


def _symbol_counts(spark: SparkSession, base: str, job: str, slide: str | None, window: str) -> DataFrame:
    work = new_work_dir(spark, job)
    query = windows.start_symbol_counts(feed_stream(spark, base), f"{work}/counts", f"{work}/checkpoint",
                                        window=window, slide=slide)
    run_to_end(query)
    return windows.read_symbol_counts(spark, f"{work}/counts")


def symbol_counts_tumbling_stream(spark: SparkSession, base: str) -> DataFrame:
    """Live per-minute request counts per stock in event time."""
    return _symbol_counts(spark, base, "symbol_counts_tumbling_stream", None, "1 minute")


def symbol_counts_sliding_stream(spark: SparkSession, base: str) -> DataFrame:
    """Live five-minute moving request counts per stock, advancing every minute."""
    return _symbol_counts(spark, base, "symbol_counts_sliding_stream", "1 minute", "5 minutes")


def run_client_sessions(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Sessionise a bounded message stream, close what is open at its end, and read the sessions."""
    marks = f"{work}/end"
    marked = with_end_marks(stream, marks)
    run_and_close(lambda: sessions.start_client_sessions(marked, f"{work}/sessions", f"{work}/checkpoint"),
                  lambda: add_end_mark(spark, stream.schema, marks, "timestamp"))
    return sessions.read_client_sessions(spark, f"{work}/sessions")


def client_sessions_stream(spark: SparkSession, base: str) -> DataFrame:
    """Sessionise client activity from the feed stream with a thirty-minute inactivity gap."""
    return run_client_sessions(spark, feed_stream(spark, base), new_work_dir(spark, "client_sessions_stream"))


def run_undelivered_report(spark: SparkSession, log: DataFrame, messages: DataFrame, work: str) -> DataFrame:
    """Report the undelivered requests of two bounded streams, every request's time being over at their end."""
    sides = {"log": (log, "requested_at"), "messages": (messages, "timestamp")}
    marked = {name: with_end_marks(stream, f"{work}/end_{name}") for name, (stream, _) in sides.items()}

    def mark() -> None:
        for name, (stream, time_column) in sides.items():
            add_end_mark(spark, stream.schema, f"{work}/end_{name}", time_column)

    run_and_close(lambda: deliveries.start_undelivered_report(marked["log"], marked["messages"], f"{work}/lost", f"{work}/checkpoint"), mark)
    return deliveries.read_undelivered_requests(spark, f"{work}/lost")


def undelivered_requests_stream(spark: SparkSession, base: str) -> DataFrame:
    """Report every logged request that no message delivered within an hour, from the log and the messages as streams."""
    log = read_message_stream(spark, table_path(base, "quote_requests"), schema=REQUEST_LOG)
    messages = read_message_stream(spark, table_path(base, "gateway_messages"))
    return run_undelivered_report(spark, log, messages, new_work_dir(spark, "undelivered_requests_stream"))


def feed_late_capture_stream(spark: SparkSession, base: str) -> DataFrame:
    """Write messages on time to the decoded table and late ones to a table of their own."""
    target = new_work_dir(spark, "feed_late_capture_stream")
    run_to_end(lateness.start_late_capture(feed_stream(spark, base), target, f"{target}/checkpoint"))
    return lateness.read_on_time_and_late(spark, target)


def requests_publish_stream(spark: SparkSession, base: str) -> DataFrame:
    """Publish the request log as it grows, exactly once per log line, to a message folder."""
    work = new_work_dir(spark, "requests_publish_stream")
    stream = read_message_stream(spark, table_path(base, "quote_requests"), schema=REQUEST_LOG)
    run_to_end(feeds.start_publish_requests(stream, f"{work}/messages", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/messages").select("request_id", "key", "value")
