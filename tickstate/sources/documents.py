"""Document collection sources: a document database or JSON/Parquet documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickstate.sources.messages import _file_reader

# The declared schema of a stock document.
STOCK_DOCUMENT = StructType([
    StructField("_id", StringType()),
    StructField("symbol", StringType()),
    StructField("CompanyName", StringType()),
    StructField("LastPrice", DoubleType()),
    StructField("Volume", LongType()),
    StructField("Currency", StringType()),
    StructField("LotSize", IntegerType()),
    StructField("UpdatedAt", TimestampType()),
    StructField("Listing", StructType([StructField("Board", StringType()), StructField("Sector", StringType())])),
])


def read_documents(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "json",
    schema: StructType | None = STOCK_DOCUMENT,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Load a document collection, unfiltered and uncached, so every call sees fresh data.

    ``fmt="json"`` reads JSON-lines documents and ``fmt="parquet"`` Parquet files;
    ``fmt="mongodb"`` reads through the MongoDB Spark connector, whose
    ``connection.uri``, ``database`` and ``collection`` go in ``options``. With
    ``schema=None`` the schema is inferred.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if fmt == "mongodb" or path is None:
        return reader.format(fmt).load()
    return _file_reader(reader, path, fmt)
