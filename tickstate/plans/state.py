"""State-table jobs: upsert the week's feed into the stored state and report on it."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickstate.functions import composite_key
from tickstate.operators.messages import decode_messages
from tickstate.operators.state import audit_state_keys, key_churn, merge_changes, merge_state, refresh_prices, stale_keys
from tickstate.plans.feed import dimension, feed, state_from_messages
from tickstate.sinks.tables import write_table
from tickstate.tables import new_work_dir, read_table

# The end of the trading week the stored state is aged against.
WEEK_END = "2026-03-07 00:00:00"


def stored_state(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stock_state")


def _touched_keys(spark: SparkSession, base: str) -> DataFrame:
    """The state keys of the week's messages; enrichment changes no key, so it is left out."""
    return decode_messages(feed(spark, base)).select(composite_key("|", "source_ip", "stock_code").alias("rowkey")).distinct()


def _feed_state(spark: SparkSession, base: str, work: str) -> DataFrame:
    """The week's keyed state, written once under ``work`` so later steps reuse it."""
    path = write_table(state_from_messages(feed(spark, base), dimension(spark, base)), f"{work}/feed_state")
    return spark.read.parquet(path)


def state_merge_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the week's feed state into the stored state table and write the result.

    Keys the feed touched take the feed's row whole; all other stored rows survive.
    Applying the same feed twice gives the same table.
    """
    work = new_work_dir(spark, "state_merge_upsert")
    merged = merge_state(stored_state(spark, base), _feed_state(spark, base, work))
    return spark.read.parquet(write_table(merged, f"{work}/state"))


def state_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Which keys the week's upsert inserted, updated or left unchanged."""
    updates = state_from_messages(feed(spark, base), dimension(spark, base))
    return merge_changes(stored_state(spark, base), updates)


def state_stale_keys(spark: SparkSession, base: str, as_of: str = WEEK_END) -> DataFrame:
    """Stored rows that no message of the week touched, with their age in days at ``as_of`` (UTC)."""
    seconds = int(datetime.fromisoformat(as_of).replace(tzinfo=timezone.utc).timestamp())
    return stale_keys(stored_state(spark, base), _touched_keys(spark, base), seconds)


def state_refresh_prices(spark: SparkSession, base: str) -> DataFrame:
    """Re-enrich every stored row with the current documents and write the refreshed table."""
    refreshed = refresh_prices(stored_state(spark, base), dimension(spark, base))
    return spark.read.parquet(write_table(refreshed, new_work_dir(spark, "state_refresh_prices")))


def state_key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows whose key is incomplete or disagrees with its stock code."""
    return audit_state_keys(stored_state(spark, base))


def client_symbol_churn(spark: SparkSession, base: str) -> DataFrame:
    """Per client, how many stored stocks the week's feed touched again (kept), newly
    asked for (added) and did not touch (dropped)."""
    return key_churn(stored_state(spark, base), _touched_keys(spark, base))
