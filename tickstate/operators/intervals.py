"""Joins on time ranges that keep a hot key in many tasks: points in intervals, and the last value before a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNTIMED_SLICES = 1024


def points_in_intervals(points: DataFrame, intervals: DataFrame, key: str, at: str, start: str, end: str,
                        buckets: int = 64) -> DataFrame:
    """Every pair of a point and an interval of the same ``key`` with ``start <= at < end``.

    ``at``, ``start`` and ``end`` are whole numbers; a null ``end`` never comes. The range in which
    intervals begin and end is cut into time buckets. An interval stands in every bucket that it
    touches and a point in one, so each pair meets once, in an equi-join on key and bucket. Two
    numbers about the intervals are brought to the driver. Other columns must have different names.
    """
    low, high = intervals.agg(F.min(start), F.max(F.greatest(start, end))).first()
    low, high = low or 0, high or 0
    width = (high - low) // buckets + 1
    number = lambda c: F.floor((F.least(F.greatest(c, F.lit(low)), F.lit(high)) - F.lit(low)) / F.lit(width))
    spans = F.sequence(number(F.col(start)), number(F.coalesce(F.col(end) - 1, F.lit(high))))
    left = points.withColumn("_bucket", number(F.col(at)))
    right = intervals.filter(F.col(end).isNull() | (F.col(end) > F.col(start))).withColumn("_bucket", F.explode(spans))
    inside = (F.col(at) >= F.col(start)) & (F.col(end).isNull() | (F.col(at) < F.col(end)))
    return left.join(right, [key, "_bucket"]).filter(inside).drop("_bucket")


def with_last_before(rows: DataFrame, timeline: DataFrame, key: str, at: str, value: str, order: Column,
                     slice_width: int) -> DataFrame:
    """``rows`` with the ``value`` that ``timeline`` gives their key at their time, null if none or too early.

    ``timeline`` holds ``key``, ``at`` and a struct ``value`` that is never null; of values at the same time the
    last by ``order`` counts. Rows and values are merged in order of time, in slices of a key's time, and
    each slice starts with the last value of those before it. A busy key thus fills many tasks.
    """
    timed = F.col(key).isNotNull() & F.col(at).isNotNull()
    names = rows.columns
    merged = rows.select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*names).alias("_row"), F.lit(None).cast(timeline.schema[value].dataType).alias("_value"),
        F.when(timed, F.floor(F.col(at) / slice_width)).otherwise(F.pmod(F.xxhash64(*names), F.lit(UNTIMED_SLICES))).alias("_slice"),
    ).withColumn("_order", F.lit(None)).unionByName(timeline.select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(None).alias("_row"), F.col(value).alias("_value"),
        F.floor(F.col(at) / slice_width).alias("_slice"), order.alias("_order"),
    ))
    # Values come before rows of the same time.
    in_slice = Window.partitionBy("_key", "_slice").orderBy("_at", F.col("_row").isNotNull(), "_order")
    seen = merged.withColumn("_here", F.last("_value", ignorenulls=True).over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    ends = seen.groupBy("_key", "_slice").agg(F.max_by("_here", F.struct("_at", F.col("_row").isNotNull(), "_order")).alias("_end"))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_key", "_slice", F.last("_end", ignorenulls=True).over(earlier).alias("_before")).filter("_before is not null")
    found = seen.filter("_row is not null").join(carried, ["_key", "_slice"], "left")
    known = F.when(F.col("_key").isNotNull() & F.col("_at").isNotNull(), F.coalesce("_here", "_before"))
    return found.select("_row.*", known.alias(value))
