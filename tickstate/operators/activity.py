"""Feed activity operators: demand per symbol and client, delivery delay, throughput and health.

They work on *counted messages* (see :func:`tickstate.operators.messages.counted_messages`):
each delivered message once, decoded, with a non-empty symbol.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstate.functions import composite_key, field_at, parse_long, utc_date, utc_hour, utc_minute
from tickstate.operators.messages import payload_fields
from tickstate.operators.ordered import nearest_rank_percentiles, with_previous


def at_least_share(part: Column, whole: Column, share: float) -> Column:
    """``part >= share * whole`` compared exactly in integers (the share as a fraction)."""
    f = Fraction(share).limit_denominator(1_000_000)
    return part * F.lit(f.denominator) >= whole * F.lit(f.numerator)


def per_symbol_daily(counted: DataFrame) -> DataFrame:
    """Messages and distinct clients per (UTC day, symbol)."""
    return counted.groupBy(utc_date("timestamp").alias("day"), "stock_code").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("source_ip").alias("clients")
    )


def per_client_daily(counted: DataFrame) -> DataFrame:
    """Messages and distinct symbols per (UTC day, source IP); a NULL IP is its own group."""
    return counted.groupBy(utc_date("timestamp").alias("day"), "source_ip").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("stock_code").alias("symbols")
    )


def top_per_day(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most requested symbols of each day, ties broken by symbol; ranks 1..n without gaps."""
    w = Window.partitionBy("day").orderBy(F.col("messages").desc(), F.col("stock_code").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("day", F.col("rank").cast("int"), "stock_code", "messages")


def hot_clients(counted: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Clients whose share of all counted messages is at least ``min_share``.

    The total is one number, computed by its own aggregation job and applied as a
    literal, so the per-client counts are never gathered in one place.
    """
    total = counted.count()
    per_client = counted.filter(F.col("source_ip").isNotNull()).groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("messages")
    )
    shares = per_client.withColumn("share", F.col("messages") / F.lit(float(max(total, 1))))
    return shares.filter(at_least_share(F.col("messages"), F.lit(total), min_share))


def delay_stats(delays: DataFrame) -> DataFrame:
    """Per partition: messages, min, exact nearest-rank p50 and p99, and max delivery delay."""
    pct = nearest_rank_percentiles(delays, "partition", "delay_ms", [50, 99])
    return pct.select(
        "partition", "messages", F.col("min").alias("min_delay_ms"), F.col("p50").alias("p50_delay_ms"),
        F.col("p99").alias("p99_delay_ms"), F.col("max").alias("max_delay_ms"),
    )


def approx_delay_quantiles(delays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per partition: exact count and approximate p50, p90 and p99 of the delay.

    Each estimate is an observed value whose rank is within ``n / accuracy`` of the
    target; the sketch is mergeable, so it costs one pass with map-side combining.
    """
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    return delays.groupBy("partition").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q")).select(
        "partition", "messages", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms"),
    )


def late_messages(delays: DataFrame, threshold_ms: int = 3_600_000) -> DataFrame:
    """Messages whose event time lags the record time by more than ``threshold_ms``."""
    return delays.filter(F.col("delay_ms") > threshold_ms).select(
        "topic", "partition", "offset", "source_ip", "stock_code", "epoch_ms", "record_ms", "delay_ms"
    )


def key_activity(counted: DataFrame) -> DataFrame:
    """Per state key: message count, first and last record time and distinct UTC days."""
    keyed = counted.withColumn("rowkey", composite_key("|", "source_ip", "stock_code"))
    return keyed.groupBy("rowkey").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"), F.count_distinct(utc_date("timestamp")).cast("int").alias("distinct_days"),
    )


def minute_throughput(messages: DataFrame) -> DataFrame:
    """Messages, payload bytes and NULL keys per (UTC minute, partition) of delivered messages."""
    narrow = messages.select(
        "topic", "partition", "offset", utc_minute("timestamp").alias("minute"),
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes"), F.col("key").isNull().alias("_null_key"),
    ).distinct()
    return narrow.groupBy("minute", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("_bytes").cast("long").alias("value_bytes"),
        F.sum(F.col("_null_key").cast("long")).alias("null_keys"),
    )


def watchlists(counted: DataFrame) -> DataFrame:
    """Each client's sorted set of requested symbols, its size and the client's message count."""
    clients = counted.filter(F.col("source_ip").isNotNull())
    per_pair = clients.groupBy("source_ip", "stock_code").agg(F.count(F.lit(1)).alias("_m"))
    return per_pair.groupBy("source_ip").agg(
        F.array_sort(F.collect_list("stock_code")).alias("symbols"),
        F.count(F.lit(1)).cast("int").alias("n_symbols"), F.sum("_m").alias("messages"),
    )


def partition_health(messages: DataFrame, max_gap: int = 1_000_000, slice_width: int = 1 << 20) -> DataFrame:
    """Per topic partition: rows, distinct offsets, redeliveries, offset range, gaps, time range
    and backward steps of record time between consecutive distinct offsets.

    A jump of ``max_gap`` or more missing offsets is a segment boundary, not a gap.
    """
    keys = ["topic", "partition"]
    counts = messages.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
    )
    distinct = messages.select(*keys, "offset", "timestamp").distinct()
    paired = with_previous(distinct, keys, "offset", F.floor(F.col("offset") / F.lit(slice_width)), carry=["timestamp"])
    missing = F.col("offset") - F.col("prev_offset") - F.lit(1)
    steps = paired.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.coalesce(F.sum(F.when(missing < max_gap, missing)), F.lit(0)).cast("long").alias("gaps"),
        F.count(F.when(F.col("timestamp") < F.col("prev_timestamp"), 1)).alias("backwards"),
    )
    out = counts.join(steps, keys)
    return out.select(
        *keys, "rows", "distinct_offsets", (F.col("rows") - F.col("distinct_offsets")).alias("redelivered"),
        "min_offset", "max_offset", "gaps", "first_ts", "last_ts", "backwards",
    )


def hourly_profile(counted: DataFrame) -> DataFrame:
    """Per symbol and UTC hour of day: messages and their share of the symbol's messages."""
    per_hour = counted.groupBy("stock_code", utc_hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("messages"))
    totals = per_hour.groupBy("stock_code").agg(F.sum("messages").alias("_total"))
    return per_hour.join(totals, "stock_code").select(
        "stock_code", "hour", "messages", (F.col("messages") / F.col("_total")).alias("share")
    )


def retry_report(messages: DataFrame) -> DataFrame:
    """Per topic partition: distinct payloads, payloads sent more than once, extra sends and
    the most sends of one payload.

    A producer retry re-sends the same key and value under a new offset, while a
    redelivery repeats the same offset; sends are therefore distinct offsets per
    (key, value). Payloads without an event time are left out, since separate requests
    then look alike. Both steps aggregate map-side, so a payload retried very often
    costs no more than one sent once.
    """
    timed = messages.filter(parse_long(field_at(payload_fields("value"), 1)).isNotNull())
    sends = timed.select("topic", "partition", "offset", "key", "value").distinct().groupBy(
        "topic", "partition", "key", "value"
    ).agg(F.count(F.lit(1)).alias("_sends"))
    return sends.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count(F.when(F.col("_sends") > 1, 1)).alias("retried_payloads"),
        F.sum(F.col("_sends") - 1).alias("extra_sends"),
        F.max("_sends").alias("max_sends"),
    )
