"""Jobs on the stock documents' version history, alone and against the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstate.operators import versions
from tickstate.plans.activity import counted
from tickstate.plans.feed import decoded
from tickstate.sinks.tables import write_table
from tickstate.tables import new_work_dir, read_table


def enrich_as_of_document_time(spark: SparkSession, base: str) -> DataFrame:
    """Every message with the stock document that was current at its event time, not the one current now."""
    return versions.enrich_as_of(decoded(spark, base).drop("ts"), read_table(spark, base, "stock_docs_history"))


def symbol_claim_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """When two stock documents held the same symbol, and how many messages enrichment doubled because of it."""
    work = new_work_dir(spark, "symbol_claim_overlaps")
    claims = versions.symbol_claims(versions.version_periods(read_table(spark, base, "stock_docs_history"), []))
    claims = spark.read.parquet(write_table(claims, f"{work}/claims"))
    overlaps = spark.read.parquet(write_table(versions.claim_overlaps(claims), f"{work}/overlaps"))
    return versions.overlap_messages(overlaps, counted(spark, base))


def price_move_alerts(spark: SparkSession, base: str) -> DataFrame:
    """When the price of a stock that a client asked for first moved five percent from the price it last received."""
    return versions.first_price_moves(read_table(spark, base, "stock_state"), read_table(spark, base, "stock_docs_history"))
