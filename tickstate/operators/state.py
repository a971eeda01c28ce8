"""Operators over the keyed state table: merge, diff, expiry, refresh and key audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstate.functions import parse_state_time
from tickstate.operators.enrich import STATE_COLUMNS
from tickstate.operators.latest import desc_nulls_last, latest_per_key


def merge_state(current: DataFrame, updates: DataFrame, key: str = "rowkey") -> DataFrame:
    """Upsert ``updates`` into ``current``: an updated key takes the new row whole, NULLs
    included; every other current row survives unchanged; no row is deleted."""
    kept = current.join(updates.select(key), key, "left_anti")
    return updates.select(*STATE_COLUMNS).unionByName(kept.select(*STATE_COLUMNS))


def merge_changes(current: DataFrame, updates: DataFrame, key: str = "rowkey") -> DataFrame:
    """What :func:`merge_state` does to each key: ``inserted``, ``updated`` or ``unchanged``, with both timestamps."""
    old = current.select(*[F.col(c).alias(f"_old_{c}") for c in STATE_COLUMNS])
    joined = updates.select(*STATE_COLUMNS).join(old, F.col(key) == F.col(f"_old_{key}"), "full")
    same = F.lit(True)
    for c in STATE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    untouched = F.col(key).isNull()
    change = F.when(F.col(f"_old_{key}").isNull(), "inserted").when(untouched | same, "unchanged").otherwise("updated")
    return joined.select(
        F.coalesce(key, f"_old_{key}").alias(key), change.alias("change"), F.col("_old_timestamp").alias("old_timestamp"),
        F.when(untouched, F.col("_old_timestamp")).otherwise(F.col("timestamp")).alias("new_timestamp"),
    )


def stale_keys(state: DataFrame, touched: DataFrame, as_of_seconds: int, key: str = "rowkey") -> DataFrame:
    """State rows whose key no update touched, with whole days of age at ``as_of_seconds``."""
    untouched = state.join(touched.select(key), key, "left_anti")
    age = F.floor((F.lit(as_of_seconds) - parse_state_time("timestamp")) / F.lit(86400)).cast("int")
    return untouched.select(key, "stock_code", "timestamp", age.alias("age_days"))


def refresh_prices(state: DataFrame, dimension: DataFrame) -> DataFrame:
    """Re-enrich stored rows with the current dimension (one row per symbol: greatest name, then price)."""
    best = latest_per_key(dimension.filter(F.col("Symbol").isNotNull()), ["Symbol"],
                          desc_nulls_last("CompanyName", "LastPrice"))
    joined = state.join(best, state["stock_code"] == best["Symbol"], "left")
    changed = ~(F.col("stock_name").eqNullSafe(F.col("CompanyName")) & F.col("last_price").eqNullSafe(F.col("LastPrice")))
    return joined.select(
        "rowkey", "stock_code", F.col("CompanyName").alias("stock_name"), F.col("LastPrice").alias("last_price"),
        "timestamp", changed.alias("changed"),
    )


def audit_state_keys(state: DataFrame) -> DataFrame:
    """Rows whose key cannot identify a client and symbol, or disagrees with the stock code.

    The key splits at its last ``|``; without one, the whole key is the IP part.
    """
    has_pipe = F.instr("rowkey", "|") > 0
    ip_part = F.when(has_pipe, F.regexp_extract("rowkey", r"(?s)\A(.*)\|[^|]*\z", 1)).otherwise(F.col("rowkey"))
    symbol_part = F.when(has_pipe, F.regexp_extract("rowkey", r"(?s)\|([^|]*)\z", 1))
    parts = state.select("rowkey", "stock_code", "timestamp", ip_part.alias("ip_part"), symbol_part.alias("symbol_part"))
    checks = [
        ("empty_ip", F.col("ip_part") == ""),
        ("empty_symbol", F.coalesce(F.col("symbol_part"), F.lit("")) == ""),
        ("code_mismatch", ~F.col("symbol_part").eqNullSafe(F.col("stock_code"))),
        ("no_time", F.col("timestamp").isNull()),
    ]
    problems = F.array_sort(F.filter(F.array(*[F.when(c, F.lit(code)) for code, c in checks]), lambda x: x.isNotNull()))
    return parts.select("rowkey", "ip_part", "symbol_part", problems.alias("problems")).filter(F.size("problems") > 0)


def key_churn(before: DataFrame, touched: DataFrame, key: str = "rowkey") -> DataFrame:
    """Per client (the key's part before its last ``|``): keys kept, added and dropped.

    ``before`` holds the stored keys and ``touched`` the keys the new period wrote;
    a full outer join on the exact key classifies each one.
    """
    old = before.select(F.col(key).alias("_k"), F.lit(True).alias("_old"))
    new = touched.select(F.col(key).alias("_k"), F.lit(True).alias("_new"))
    both = old.join(new, "_k", "full")
    client = F.when(F.instr("_k", "|") > 0, F.regexp_extract("_k", r"(?s)\A(.*)\|[^|]*\z", 1)).otherwise(F.col("_k"))
    return both.groupBy(client.alias("source_ip")).agg(
        F.count(F.when(F.col("_old") & F.col("_new"), 1)).alias("kept"),
        F.count(F.when(F.col("_old").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("_new").isNull(), 1)).alias("dropped"),
    )
