"""A keyed upsert target kept as one folder per micro-batch.

Parquet cannot update rows in place, and overwriting the whole target with each
batch would erase the keys a batch does not carry. Instead every batch is first
reduced to its latest row per key and written, overwriting, to
``<target>/batch_id=<N>``. The current state is the latest row per key over all
batch folders, so a replayed batch id replaces its own folder and changes
nothing, an empty batch writes nothing, and keys absent from a batch survive.
Writes cost only the batch; reads grow with the number of batches until
:func:`compact` rewrites the current state as a new target. One stream (one
checkpoint) owns a target.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstate.operators.latest import latest_per_key

BATCH_COLUMN = "batch_id"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def batch_ids(spark: SparkSession, target: str) -> list[int]:
    """The batch ids written to ``target`` so far (none when it does not exist)."""
    fs, p = _fs(spark, target)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(BATCH_COLUMN + "="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def finished_batch_ids(spark: SparkSession, target: str) -> list[int]:
    """The batch ids whose folders were written to the end."""
    fs, _ = _fs(spark, target)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return [i for i in batch_ids(spark, target) if fs.exists(path(f"{target}/{BATCH_COLUMN}={i}/_SUCCESS"))]


def _newest_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The latest row per key of rows whose keys seldom repeat.

    They are dealt by key first and sorted once. Sorting them before that as well would remove few. A hash
    leads the sort, because long keys with the same beginning are slow to compare.
    """
    dealt = rows.repartition(*keys).withColumn("_hash", F.xxhash64(*keys))
    return latest_per_key(dealt, ["_hash", *keys], order).drop("_hash")


def write_batch(batch: DataFrame, target: str, batch_id: int, keys: Sequence[str], order: Sequence[Column]) -> None:
    """Reduce one batch to its latest row per key and write it as batch ``batch_id``."""
    if batch.isEmpty():
        return
    _newest_rows(batch, keys, order).write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}={batch_id}")


def read_state(spark: SparkSession, target: str, keys: Sequence[str], order: Sequence[Column],
               columns: Sequence[str] | None = None) -> DataFrame:
    """The current state: the latest row per key over every batch of ``target``.

    One batch alone, such as a fresh snapshot, has one row per key already and is read as it is.
    """
    rows = spark.read.parquet(target)
    state = rows if len(batch_ids(spark, target)) == 1 else _newest_rows(rows, keys, list(order) + [F.col(BATCH_COLUMN).desc()])
    return state.select(*(columns or [c for c in rows.columns if c != BATCH_COLUMN]))


def compact(spark: SparkSession, target: str, new_target: str, keys: Sequence[str], order: Sequence[Column]) -> str:
    """Write the current state of ``target`` as a single batch of ``new_target``.

    The snapshot takes the last batch id of the old target, so batches that later
    upserts add with greater ids apply on top of it. The old target is left intact
    and readable; switch readers and the stream to ``new_target`` once this returns.
    """
    ids = batch_ids(spark, target)
    if not ids:
        raise ValueError(f"nothing to compact in {target}")
    if batch_ids(spark, new_target):
        raise ValueError(f"{new_target} already holds batches")
    rows = spark.read.parquet(target)
    snapshot = _newest_rows(rows, keys, list(order) + [F.col(BATCH_COLUMN).desc()]).drop(BATCH_COLUMN)
    snapshot.write.mode("errorifexists").parquet(f"{new_target}/{BATCH_COLUMN}={ids[-1]}")
    return new_target


def connector_sink(fmt: str, options: dict[str, str] | None = None, mode: str = "append") -> Callable[[DataFrame, int], None]:
    """A sink that writes rows through a database connector named by its Spark format.

    Meant for stores where writing a row replaces the one with the same key, such as
    wide-column databases.
    """
    def write(rows: DataFrame, batch_id: int) -> None:
        rows.write.format(fmt).options(**(options or {})).mode(mode).save()

    return write
