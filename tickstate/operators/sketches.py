"""Approximate summaries with bounded error: distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstate.functions import utc_date
from tickstate.operators.activity import at_least_share


def approx_distinct_clients(counted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct source IPs per symbol from HyperLogLog++ sketches (relative SD ``rsd``).

    Sketches merge map-side, so each task ships one small register array per symbol.
    """
    clients = counted.filter(F.col("source_ip").isNotNull())
    return clients.groupBy("stock_code").agg(F.approx_count_distinct("source_ip", rsd).alias("clients_est"))


def heavy_hitters(counted: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per UTC day, the symbols with at least ``min_share`` of the day's messages and their counts.

    Counts are exact: a per-(day, symbol) hash aggregate needs memory only for the
    distinct symbols a task sees, which the symbol universe bounds, so it is as
    cheap as a frequency sketch here and reports no false positives.
    """
    per = counted.groupBy(utc_date("timestamp").alias("day"), "stock_code").agg(F.count(F.lit(1)).alias("messages_est"))
    totals = per.groupBy("day").agg(F.sum("messages_est").alias("_day_total"))
    joined = per.join(totals, "day")
    keep = at_least_share(F.col("messages_est"), F.col("_day_total"), min_share)
    return joined.filter(keep).select("day", "stock_code", "messages_est")
