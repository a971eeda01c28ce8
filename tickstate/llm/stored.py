"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstate.tables import new_work_dir


_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    The result no longer depends on the steps before it, so an executor lost later
    costs no recomputation, and a costly step read twice runs once. Spark drops the
    shuffle files of the write when it ends, since nothing reads them again.
    """
    return _written(spark, df, new_work_dir(spark, name))


class Scratch:
    """Stored tables under one new folder, which goes with :meth:`clear` once nothing reads them any more."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark, self._folder, self._tables = spark, new_work_dir(spark, name), 0

    def stored(self, df: DataFrame) -> DataFrame:
        """Like :func:`stored`, until the folder is cleared."""
        self._tables += 1
        return _written(self._spark, df, f"{self._folder}/{self._tables}")

    def clear(self) -> None:
        """Remove the folder that this object made, with all its tables."""
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_UP)
        else:
            spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
