"""The quote-request log: de-duplication and latest request per client and symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstate.functions import epoch_millis, utc_date
from tickstate.operators.messages import MESSAGE_ID, decoded_columns, drop_redeliveries, with_delay
from tickstate.operators.ordered import nearest_rank_percentiles

REQUEST_COLUMNS = ["request_id", "source_ip", "stock_code", "requested_at", "channel", "user_agent"]


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One row per request id with its line count; repeated lines are identical, so grouping
    by every column keeps the request's values and combines copies map-side."""
    return requests.groupBy(*REQUEST_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def latest_request(requests: DataFrame) -> DataFrame:
    """Per (source_ip, stock_code), NULLs included as values: the latest request by time, then id,
    and the group's line count. An aggregate rather than a window, so a hot client is combined map-side."""
    agg = requests.groupBy("source_ip", "stock_code").agg(
        F.max(F.struct("requested_at", "request_id", "channel")).alias("_last"), F.count(F.lit(1)).alias("requests")
    )
    return agg.select(
        "source_ip", "stock_code", F.col("_last.request_id").alias("request_id"),
        F.col("_last.requested_at").alias("requested_at"), F.col("_last.channel").alias("channel"), "requests",
    )


def per_channel_daily(requests: DataFrame) -> DataFrame:
    """Per (UTC day, channel) of distinct requests: requests, distinct clients and distinct symbols.

    Repeated log lines are removed first; a NULL channel is its own group.
    """
    distinct = requests.select("request_id", "source_ip", "stock_code", "requested_at", "channel").distinct()
    return distinct.groupBy(utc_date("requested_at").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("source_ip").alias("clients"),
        F.count_distinct("stock_code").alias("symbols"),
    )


def reconcile(logged: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per UTC day and client: requests in the log, in the feed and in both.

    Both inputs hold ``source_ip, stock_code, epoch_ms``; these three identify a request, which
    counts once on each side. One grouping removes repeats and matches the sides.
    """
    sides = [df.select("source_ip", F.coalesce("stock_code", F.lit("")).alias("stock_code"), "epoch_ms",
                       F.lit(in_log).alias("_logged"), F.lit(1 - in_log).alias("_delivered"))
             for df, in_log in ((logged, 1), (delivered, 0))]
    found = sides[0].unionByName(sides[1]).groupBy("source_ip", "stock_code", "epoch_ms").agg(
        F.max("_logged").alias("_logged"), F.max("_delivered").alias("_delivered")
    )
    day = F.date_from_unix_date(F.floor(F.col("epoch_ms") / 86_400_000).cast("int"))
    return found.groupBy(day.alias("day"), "source_ip").agg(
        F.sum("_logged").alias("logged"), F.sum("_delivered").alias("delivered"),
        F.sum(F.col("_logged") * F.col("_delivered")).alias("matched"),
    )


def delivery_report(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Per UTC day and channel: requests, how many were delivered, their messages, and percentiles of the delay.

    A message belongs to every request of its client, symbol (null: empty) and millisecond, whatever its topic. A
    request's delay is that of its earliest message. Repeated log lines and redelivered messages count once.
    """
    same = ["_client", "_code", "epoch_ms"]
    client = F.coalesce(F.concat(F.lit("="), "source_ip"), F.lit("-")).alias("_client")
    sent = with_delay(drop_redeliveries(messages.select(*MESSAGE_ID, "timestamp", *decoded_columns())))
    sent = sent.groupBy(client, F.col("stock_code").alias("_code"), "epoch_ms").agg(F.count(F.lit(1)).alias("_sent"), F.min("delay_ms").alias("delay_ms"))
    log = requests.select("request_id", "source_ip", "stock_code", "requested_at", "channel").distinct()
    log = log.select(F.struct(utc_date("requested_at").alias("day"), "channel").alias("_group"), client,
                     F.coalesce("stock_code", F.lit("")).alias("_code"), epoch_millis("requested_at").alias("epoch_ms"))
    found = log.join(sent, same, "left")
    moments = found.groupBy("_group", *same).agg(F.count(F.lit(1)).alias("_n"), F.max("_sent").alias("_sent"))
    totals = moments.groupBy("_group").agg(
        F.sum("_n").alias("requests"), F.coalesce(F.sum(F.when(F.col("_sent") > 0, F.col("_n"))), F.lit(0)).alias("delivered"),
        F.coalesce(F.sum("_sent"), F.lit(0)).alias("messages"))
    delays = nearest_rank_percentiles(found.filter("delay_ms is not null"), "_group", "delay_ms", [50, 99]).drop("messages")
    return totals.join(delays, "_group", "left").select(
        "_group.*", "requests", "delivered", "messages", F.col("p50").alias("p50_delay_ms"), F.col("p99").alias("p99_delay_ms"))
