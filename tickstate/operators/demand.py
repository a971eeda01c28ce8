"""Demand by day, channel and stock with all subtotals, from summaries that later days can join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstate.functions import utc_date

DIMENSIONS = {"day": "all_days", "channel": "all_channels", "stock_code": "all_stocks"}
#: 2^12 registers: the estimate's standard error is about 1.6 %.
SKETCH_BITS = 12
SUMMARIES = "channel string, stock_code string, requests long, clients binary, day date"


def daily_summaries(requests: DataFrame) -> DataFrame:
    """Per UTC day, channel and stock: the number of requests and a mergeable sketch of their clients.

    Repeated log lines count once. Null channels and stocks are values of their own; null clients are not counted.
    """
    once = requests.select("request_id", "source_ip", "stock_code", "requested_at", "channel").distinct()
    return once.groupBy(utc_date("requested_at").alias("day"), "channel", "stock_code").agg(
        F.count(F.lit(1)).alias("requests"), F.hll_sketch_agg("source_ip", SKETCH_BITS).alias("clients"))


def demand_cube(summaries: DataFrame) -> DataFrame:
    """Requests and estimated clients for every combination of the dimensions, and every subtotal over them.

    Where a flag such as ``all_days`` is true, the row sums over that dimension, whose column is then null. Clients of
    several parts count once in a subtotal, since sketches are merged and not their estimates added.
    """
    flags = [F.grouping(c).cast("boolean").alias(flag) for c, flag in DIMENSIONS.items()]
    cube = summaries.cube(*DIMENSIONS).agg(
        *flags, F.sum("requests").alias("requests"), F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("clients_est"))
    # Spark adds a grand total even if there is nothing to sum.
    return cube.filter("requests is not null").select(*DIMENSIONS, *DIMENSIONS.values(), "requests", "clients_est")
