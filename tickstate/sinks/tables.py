"""Writing DataFrames as tables, text datasets and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path`` as a table and return the path."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_keyed_table(df: DataFrame, path: str, key: str, mode: str = "overwrite") -> str:
    """Write a table that holds one row per ``key``, clustered by key within each file.

    Rows are range-partitioned by key so that each file covers a key range and the
    Parquet min/max statistics let point lookups and key-range reads skip files.
    """
    df.repartitionByRange(key).sortWithinPartitions(key).write.mode(mode).parquet(path)
    return path


def write_text(lines: DataFrame, path: str, column: str = "line", mode: str = "overwrite") -> str:
    """Write one text line per row."""
    lines.select(column).write.mode(mode).text(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = True,
              options: dict[str, str] | None = None) -> str:
    """Write CSV files; ``mode`` is ``overwrite`` or ``errorifexists``."""
    writer = df.write.mode(mode).option("header", str(header).lower())
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.csv(path)
    return path


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)
