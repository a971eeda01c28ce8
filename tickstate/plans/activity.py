"""Feed analytics jobs: demand, delivery delay, throughput, watchlists and partition health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstate.functions import epoch_millis
from tickstate.functions.times import epoch_seconds_in_range
from tickstate.operators import activity, demand, requests, sessions, sketches
from tickstate.operators.messages import counted_messages, decode_messages, with_delay
from tickstate.plans.feed import feed
from tickstate.sinks.tables import write_table
from tickstate.tables import new_work_dir, read_table


def counted(spark: SparkSession, base: str) -> DataFrame:
    """Each delivered feed message once, decoded, with a non-empty symbol."""
    return counted_messages(feed(spark, base))


def asked(spark: SparkSession, base: str) -> DataFrame:
    """Client, symbol and record time of each message with a non-empty symbol and a known client.

    Redelivered copies stay in, for results that they do not change; removing them would move every message.
    """
    sent = decode_messages(feed(spark, base), carry=("timestamp",)).select("source_ip", "stock_code", "timestamp")
    return sent.filter((F.length("stock_code") > 0) & F.col("source_ip").isNotNull())


def requests_per_symbol_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily demand per stock: messages and distinct clients per symbol and UTC day."""
    return activity.per_symbol_daily(counted(spark, base))


def requests_per_client_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily activity per client: messages and distinct symbols per source IP and UTC day."""
    return activity.per_client_daily(counted(spark, base))


def top_symbols_per_day(spark: SparkSession, base: str) -> DataFrame:
    """The ten most requested stocks of each UTC day."""
    return activity.top_per_day(requests_per_symbol_daily(spark, base), 10)


def hot_client_share(spark: SparkSession, base: str) -> DataFrame:
    """Clients sending at least one percent of all messages: the skew partitioning must absorb."""
    return activity.hot_clients(counted(spark, base), 0.01)


def delivery_delay_stats(spark: SparkSession, base: str) -> DataFrame:
    """Exact delivery-delay distribution (record time minus event time) per partition."""
    return activity.delay_stats(with_delay(counted(spark, base)))


def delay_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate delay percentiles per partition from a mergeable quantile sketch."""
    return activity.approx_delay_quantiles(with_delay(counted(spark, base)))


def late_message_report(spark: SparkSession, base: str) -> DataFrame:
    """Messages whose event time lags their record time by more than an hour."""
    return activity.late_messages(with_delay(counted(spark, base)))


def client_symbol_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per state key: how often and between which times the client asked for the stock."""
    return activity.key_activity(counted(spark, base))


def feed_minute_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Messages and payload bytes per minute and partition, for capacity planning."""
    return activity.minute_throughput(feed(spark, base))


def client_watchlists(spark: SparkSession, base: str) -> DataFrame:
    """Each client's sorted watchlist of requested stocks with its message count."""
    return activity.watchlists(counted(spark, base))


def partition_offset_health(spark: SparkSession, base: str) -> DataFrame:
    """Offset gaps, redeliveries and record-time disorder per topic partition."""
    return activity.partition_health(feed(spark, base))


def client_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each client's sessions, split at silences of more than thirty minutes of record time."""
    events = counted(spark, base).filter("source_ip is not null")
    return sessions.sessions(events, gap_seconds=1800)


def distinct_clients_per_symbol_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct clients per stock over the week, from mergeable HyperLogLog sketches."""
    return sketches.approx_distinct_clients(counted(spark, base))


def heavy_hitter_symbols_approx(spark: SparkSession, base: str) -> DataFrame:
    """Stocks with at least one percent of a day's messages, per UTC day."""
    return sketches.heavy_hitters(counted(spark, base), 0.01)


def requests_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The request log with repeated lines removed, one row per request id with its copy count."""
    return requests.dedup_requests(read_table(spark, base, "quote_requests"))


def latest_request_per_client_symbol(spark: SparkSession, base: str) -> DataFrame:
    """The most recent logged request for each client and symbol."""
    cols = ["request_id", "source_ip", "stock_code", "requested_at", "channel"]
    return requests.latest_request(read_table(spark, base, "quote_requests", cols))


def requests_per_channel_daily(spark: SparkSession, base: str) -> DataFrame:
    """Gateway-log monitoring: distinct requests, clients and symbols per UTC day and channel."""
    return requests.per_channel_daily(read_table(spark, base, "quote_requests"))


def symbol_hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    """When each stock is asked for: messages per UTC hour of day and their share of the stock's total."""
    return activity.hourly_profile(counted(spark, base))


def producer_retry_report(spark: SparkSession, base: str) -> DataFrame:
    """How often producers re-sent the same message under a new offset, per topic partition."""
    return activity.retry_report(feed(spark, base))


def feed_log_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """The gateway's request log against the delivered feed, to find requests lost or added on the way."""
    log = read_table(spark, base, "quote_requests", ["source_ip", "stock_code", "requested_at"])
    sent = decode_messages(feed(spark, base))
    return requests.reconcile(
        log.withColumn("epoch_ms", epoch_millis("requested_at")),
        sent.filter(epoch_seconds_in_range(F.floor(F.col("epoch_ms") / 1000))),
    )


def stock_peak_audience(spark: SparkSession, base: str) -> DataFrame:
    """How many clients follow each stock at the same moment at most, and when: what a live price push must bear."""
    followed = sessions.visits(asked(spark, base))
    return sessions.peak_overlap(followed, "stock_code").withColumnRenamed("peak", "peak_clients")


def request_demand_cube(spark: SparkSession, base: str) -> DataFrame:
    """Demand by day, channel and stock with all subtotals, from stored daily summaries that later days can join."""
    path = new_work_dir(spark, "request_demand_cube")
    write_table(demand.daily_summaries(read_table(spark, base, "quote_requests")), path, partition_by=["day"])
    return demand.demand_cube(spark.read.schema(demand.SUMMARIES).parquet(path))


def channel_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """How many logged requests of each day and channel reached the feed, and how fast."""
    return requests.delivery_report(read_table(spark, base, "quote_requests"), read_table(spark, base, "gateway_messages"))
