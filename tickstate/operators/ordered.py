"""Order-dependent operators that stay parallel when one key holds most of the rows.

A window partitioned by a hot key (one topic partition, one busy client) sorts all
of that key's rows in a single task. These operators cut each key's ordered range
into slices, run the window inside each (key, slice), and stitch slice boundaries
together from small per-slice summaries, so no task holds more than one slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: Sequence[str], order: str, slice_col: Column | str,
                  carry: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<c>`` for ``c`` in ``carry``: the values of the
    previous row of the same key in ``order``.

    ``slice_col`` must be non-decreasing in ``order`` within a key (for example
    ``order div width``); pass the name of an existing column to keep it and let
    later steps partitioned the same way reuse the exchange. Ties in ``order`` are
    broken arbitrarily.
    """
    cols = [order, *carry]
    if isinstance(slice_col, str):
        sliced, slice_name = df, slice_col
    else:
        sliced, slice_name = df.withColumn("_slice", slice_col), "_slice"
    w = Window.partitionBy(*keys, slice_name).orderBy(order)
    inner = sliced
    for c in cols:
        inner = inner.withColumn(f"_lag_{c}", F.lag(c).over(w))
    inner = inner.withColumn("_first_in_slice", F.row_number().over(w) == 1)
    # Summarise the windowed rows: they are already partitioned by (key, slice), so no new exchange.
    last = inner.groupBy(*keys, slice_name).agg(F.max(F.struct(*cols)).alias("_last"))
    ws = Window.partitionBy(*keys).orderBy(slice_name)
    last = last.select(*keys, slice_name, F.lag("_last").over(ws).alias("_before"))
    joined = inner.join(last, [*keys, slice_name], "left")
    for c in cols:
        joined = joined.withColumn(
            f"prev_{c}", F.when(F.col("_first_in_slice"), F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}"))
        )
    dropped = ["_first_in_slice", "_before", *[f"_lag_{c}" for c in cols]]
    if slice_name == "_slice":
        dropped.append("_slice")
    return joined.drop(*dropped)


def nearest_rank_percentiles(df: DataFrame, group: str, value: str, percents: Sequence[int],
                             bucket_width: int = 1000) -> DataFrame:
    """Exact nearest-rank percentiles: the value at position ceil(p/100 * n) of the ascending values.

    Values are first counted per (group, value) with map-side combining, then per
    coarse bucket; the buckets locate each target rank, and only the target buckets'
    distinct values are ordered. Output: ``group``, ``messages``, ``min``, ``p<p>``
    columns and ``max``.
    """
    hist = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    hist = hist.withColumn("_b", F.floor(F.col(value) / F.lit(bucket_width)))
    buckets = hist.groupBy(group, "_b").agg(F.sum("_c").alias("_bc"))
    wb = Window.partitionBy(group).orderBy("_b")
    buckets = (
        buckets.withColumn("_upto", F.sum("_bc").over(wb.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_n", F.sum("_bc").over(Window.partitionBy(group)))
    )
    with_p = buckets.withColumn("_p", F.explode(F.array(*[F.lit(p) for p in percents])))
    rank = F.floor((F.col("_n") * F.col("_p") + F.lit(99)) / F.lit(100))
    targets = with_p.withColumn("_rank", rank).filter(
        (F.col("_upto") - F.col("_bc") < F.col("_rank")) & (F.col("_rank") <= F.col("_upto"))
    ).select(group, "_b", "_n", "_rank", (F.col("_upto") - F.col("_bc")).alias("_before"), "_p")
    inside = hist.join(targets, [group, "_b"])
    wv = Window.partitionBy(group, "_p").orderBy(value)
    inside = inside.withColumn("_pos", F.col("_before") + F.sum("_c").over(wv.rowsBetween(Window.unboundedPreceding, 0)))
    picked = inside.filter(F.col("_pos") >= F.col("_rank")).groupBy(group, "_p", "_n").agg(F.min(value).alias("_v"))
    wide = picked.groupBy(group, "_n").agg(*[F.max(F.when(F.col("_p") == p, F.col("_v"))).alias(f"p{p}") for p in percents])
    extremes = hist.groupBy(group).agg(F.min(value).alias("min"), F.max(value).alias("max"))
    return wide.join(extremes, group).select(
        group, F.col("_n").alias("messages"), "min", *[f"p{p}" for p in percents], "max"
    )


def rank_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_col: Column | str) -> DataFrame:
    """Add ``rank`` (1-based position in ascending ``order`` within each key) and ``rows_in_key``.

    ``slice_col`` must be non-decreasing in ``order`` within a key. Rows are ranked
    inside each (key, slice); the sizes of the earlier slices of the key, summed
    over a window of per-slice counts, shift those ranks to positions in the key.
    Ties in ``order`` are broken arbitrarily.
    """
    if isinstance(slice_col, str):
        sliced, slice_name = df, slice_col
    else:
        sliced, slice_name = df.withColumn("_slice", slice_col), "_slice"
    inner = sliced.withColumn("_in", F.row_number().over(Window.partitionBy(*keys, slice_name).orderBy(*order)))
    sizes = inner.groupBy(*keys, slice_name).agg(F.count(F.lit(1)).alias("_size"))
    ws = Window.partitionBy(*keys).orderBy(slice_name)
    sizes = sizes.select(
        *keys, slice_name,
        F.coalesce(F.sum("_size").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_size").over(Window.partitionBy(*keys)).alias("rows_in_key"),
    )
    ranked = inner.join(sizes, [*keys, slice_name]).withColumn("rank", F.col("_before") + F.col("_in"))
    dropped = ["_in", "_before"] + (["_slice"] if slice_name == "_slice" else [])
    return ranked.drop(*dropped)
