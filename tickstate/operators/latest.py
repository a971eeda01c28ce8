"""Latest row per key: the implicit effect of an upsert, as an explicit operator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_last(*columns: str) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in columns]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for each key, the first row under ``order`` (pass descending orderings).

    Planned as ``row_number() = 1``: Spark inserts a partial WindowGroupLimit before
    the shuffle, so each map task sends at most one row per key and a hot key costs
    no more than a cold one after the exchange.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
