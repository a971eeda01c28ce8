"""The stock dimension: projection, de-duplication and validation of the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstate.operators.latest import latest_per_key

DIMENSION_COLUMNS = ["Symbol", "CompanyName", "LastPrice", "Volume"]
# The canonical exchange code: four ASCII digits, a dot and HK.
CANONICAL_SYMBOL_PATTERN = r"\A[0-9]{4}\.HK\z"


def project_dimension(documents: DataFrame, key: str = "symbol") -> DataFrame:
    """Keep the four enrichment fields and rename the key to ``Symbol``.

    No trimming, case folding or de-duplication: every document stays a row.
    """
    return documents.select(
        F.col(key).alias("Symbol"),
        F.col("CompanyName").cast("string"),
        F.col("LastPrice").cast("double"),
        F.col("Volume").cast("long"),
    )


def dedup_dimension(documents: DataFrame) -> DataFrame:
    """One row per exact non-NULL symbol: the latest ``UpdatedAt`` (NULLs last), then greatest ``_id``.

    ``docs`` counts the documents that share the symbol.
    """
    docs = documents.filter(F.col("symbol").isNotNull()).withColumn(
        "docs", F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    )
    best = latest_per_key(docs, ["symbol"], [F.col("UpdatedAt").desc_nulls_last(), F.col("_id").desc()])
    return best.select(
        F.col("symbol").alias("Symbol"), "CompanyName", "LastPrice", "Volume", "UpdatedAt", "docs"
    )


def validate_dimension(documents: DataFrame) -> DataFrame:
    """Documents with at least one problem and the sorted list of problem codes."""
    repeats = documents.filter(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    docs = documents.join(repeats, "symbol", "left")
    checks = [
        ("null_symbol", F.col("symbol").isNull()),
        ("bad_symbol", F.col("symbol").isNotNull() & ~F.col("symbol").rlike(CANONICAL_SYMBOL_PATTERN)),
        ("repeated_symbol", F.coalesce(F.col("_n"), F.lit(0)) > 1),
        ("null_name", F.col("CompanyName").isNull()),
        ("null_price", F.col("LastPrice").isNull()),
        ("null_volume", F.col("Volume").isNull()),
    ]
    problems = F.array_sort(F.filter(F.array(*[F.when(c, F.lit(code)) for code, c in checks]), lambda x: x.isNotNull()))
    return (
        docs.select("_id", "symbol", problems.alias("problems"))
        .filter(F.size("problems") > 0)
    )


def listing_periods(history: DataFrame) -> DataFrame:
    """Periods in which a document kept its symbol and company name, and what began each one.

    ``history`` holds document versions; repeated rows count once. ``change`` is ``listed``
    for a document's first period, else ``delisted`` (the symbol became NULL), ``moved``
    (another symbol) or ``renamed``. The windows run over the versions of one document.
    """
    by_time = Window.partitionBy("_id").orderBy("UpdatedAt")
    versions = history.select("_id", "UpdatedAt", "symbol", "CompanyName").distinct()
    versions = versions.withColumn("_before", F.lag(F.struct("symbol", "CompanyName")).over(by_time))
    moved = ~F.col("symbol").eqNullSafe(F.col("_before.symbol"))
    change = (
        F.when(F.col("_before").isNull(), "listed")
        .when(moved & F.col("symbol").isNull(), "delisted")
        .when(moved, "moved")
        .when(~F.col("CompanyName").eqNullSafe(F.col("_before.CompanyName")), "renamed")
    )
    versions = versions.withColumn("change", change).withColumn("_period", F.count("change").over(by_time))
    periods = versions.groupBy("_id", "_period").agg(
        F.min("UpdatedAt").alias("valid_from"), F.max("symbol").alias("symbol"), F.max("CompanyName").alias("CompanyName"),
        F.count(F.lit(1)).alias("versions"), F.max("change").alias("change"),
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("_id").orderBy("valid_from"))
    return periods.select("_id", "valid_from", valid_to.alias("valid_to"), "symbol", "CompanyName", "versions", "change")
