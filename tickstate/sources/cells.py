"""Wide-column sources: cells of a wide-column table as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tickstate.sources.messages import _file_reader

# One stored cell of a wide-column table.
CELL = StructType([
    StructField("row_key", BinaryType()),
    StructField("family", StringType()),
    StructField("qualifier", StringType()),
    StructField("version", LongType()),
    StructField("value", BinaryType()),
])


def read_cells(spark: SparkSession, path: str | None = None, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Every stored cell version, as ``row_key, family, qualifier, version, value``.

    A cell folder is read with the declared schema. A live table goes through a
    connector format (for example ``org.apache.hadoop.hbase.spark``), which delivers one
    column per cell; turn those into cells with
    :func:`tickstate.operators.cells.cells_of_wide_rows`.
    """
    reader = spark.read
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if path is None:
        return reader.format(fmt).load()
    return _file_reader(reader.schema(CELL), path, fmt)
