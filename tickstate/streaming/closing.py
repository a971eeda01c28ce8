"""Ending a stream: closing everything that still waits for later events.

A streaming operator with a watermark hands a result over once no earlier event can come. When a
source ends, its watermark stops, and the last results would wait for ever. An end mark is one row
dated after all events, read from a folder beside the source. It moves the watermark past them, so they
come out of the same query, through the same sink, once. A quiet source can be kept moving in the same way.

Filters on other columns would drop the mark, so they belong behind the watermark.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickstate.streaming.runner import run_to_end

END_OF_TIME = datetime(9999, 1, 1, tzinfo=timezone.utc)


def with_end_marks(stream: DataFrame, marks: str) -> DataFrame:
    """``stream`` and the rows of the folder ``marks``, which is made if it does not exist."""
    spark = stream.sparkSession
    spark.createDataFrame([], stream.schema).coalesce(1).write.mode("append").parquet(marks)
    return stream.unionByName(spark.readStream.schema(stream.schema).parquet(marks))


def add_end_mark(spark: SparkSession, schema: StructType, marks: str, time_column: str, at: datetime = END_OF_TIME) -> None:
    """Add a row to ``marks`` that is null but for its time."""
    row = tuple(at if field.name == time_column else None for field in schema)
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(marks)


def run_and_close(start: Callable[[], StreamingQuery], mark: Callable[[], None]) -> None:
    """Run a bounded query to its end, add the end marks, and run it again from its checkpoint to close what is open."""
    run_to_end(start())
    mark()
    run_to_end(start())
