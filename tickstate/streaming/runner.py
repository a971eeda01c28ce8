"""Starting and finishing streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold until the block ends."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments of ``DataStreamWriter.trigger``.

    ``None`` means ``availableNow``: process everything available, then stop. Pass
    ``{"processingTime": "10 seconds"}`` for a query that keeps running.
    """
    return writer.trigger(**(trigger or {"availableNow": True}))


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def checkpoint_has_commits(spark: SparkSession, checkpoint: str) -> bool:
    """True when ``checkpoint`` already records a committed micro-batch."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path) and len(fs.listStatus(path)) > 0)
