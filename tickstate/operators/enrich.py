"""Enrichment of decoded messages with the dimension, and the state-row projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstate.functions import composite_key, format_epoch
from tickstate.operators.latest import desc_nulls_last, latest_per_key

STATE_COLUMNS = ["rowkey", "stock_code", "stock_name", "last_price", "timestamp"]
# Which enriched row wins for a key: the latest arrival, with the remaining columns
# settling ties between rows from repeated dimension keys.
ARRIVAL_ORDER = ["offset", "partition", "stock_name", "last_price", "timestamp"]


def join_enrich(
    feed: DataFrame,
    dimension: DataFrame,
    left_key: str = "stock_code",
    right_key: str = "Symbol",
    salt: int = 1,
    salt_from: tuple[str, ...] = ("partition", "offset"),
) -> DataFrame:
    """Left outer equi-join of the feed to the dimension on the exact symbol.

    Every feed row survives; an unknown or NULL symbol gets NULL attributes, and a
    symbol with several dimension rows multiplies the feed row. No hint is given:
    Spark broadcasts the dimension when its estimated (and, with adaptive execution,
    measured) size is under the broadcast threshold, and otherwise shuffles both
    sides, with adaptive skew handling splitting hot symbols on the feed side.

    ``salt > 1`` salts the join for a dimension too large to broadcast when skew
    handling is unavailable: each feed row gets a salt from a hash of its
    ``salt_from`` columns, each dimension row is repeated once per salt, and the
    join key becomes (symbol, salt), so a hot symbol is spread over ``salt`` tasks.
    """
    dim = dimension.withColumnRenamed(right_key, "_dim_key")
    if salt <= 1:
        return feed.join(dim, feed[left_key] == dim["_dim_key"], "left").drop("_dim_key")
    salted_feed = feed.withColumn("_salt", F.pmod(F.xxhash64(*salt_from), F.lit(salt)))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt - 1).cast("long"))))
    cond = (salted_feed[left_key] == salted_dim["_dim_key"]) & (salted_feed["_salt"] == salted_dim["_salt"])
    joined = salted_feed.join(salted_dim, cond, "left")
    return joined.drop(salted_dim["_salt"]).drop(salted_feed["_salt"]).drop("_dim_key")


def project_state_row(enriched: DataFrame, zone: str | None = "UTC", carry: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Shape an enriched message as a state row.

    ``rowkey`` is ``source_ip|stock_code`` with NULL parts empty; ``timestamp`` is
    the event time truncated to whole seconds as ``yyyy-MM-dd HH:mm:ss``.
    """
    return enriched.select(
        composite_key("|", "source_ip", "stock_code").alias("rowkey"),
        "stock_code",
        F.col("CompanyName").alias("stock_name"),
        F.col("LastPrice").alias("last_price"),
        format_epoch("ts", zone=zone).alias("timestamp"),
        *carry,
    )


def latest_state(state_rows: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One state row per rowkey, the latest by ``order`` (arrival order by default)."""
    return latest_per_key(state_rows, ["rowkey"], desc_nulls_last(*(order or ARRIVAL_ORDER))).select(*STATE_COLUMNS)
