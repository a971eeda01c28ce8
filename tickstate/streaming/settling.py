"""Results that become final as event time passes, for streams too large to hold in memory.

Rows wait in files beside the checkpoint, so memory does not grow with their number. The watermark is the
newest event time read so far, less the greatest delay of a row. Whenever a batch moves it, the rows that it has
passed are settled with ordinary batch operators, which spill to disk and spread busy keys. Rows behind the
watermark are not read again. Every folder belongs to one batch, and a replayed batch writes the same again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstate.sinks.upsert import BATCH_COLUMN, batch_ids
from tickstate.streaming.runner import with_trigger

SOURCE = "_source"
MARKS = f"{SOURCE} string, passed long"


def batch_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """What the last batch before ``batch_id`` that wrote to ``folder`` left there."""
    earlier = [i for i in batch_ids(spark, folder) if i < batch_id]
    return spark.read.parquet(f"{folder}/{BATCH_COLUMN}={earlier[-1]}") if earlier else None


def passed_between(time: Column, since: int | None, until: int) -> Column:
    """Whether the watermark passed ``time`` on its way from ``since`` (None: the beginning) to ``until``, in microseconds."""
    passed = time < F.timestamp_micros(F.lit(until))
    return passed if since is None else passed & (time >= F.timestamp_micros(F.lit(since)))


def start_settling(sources: dict[str, tuple[DataFrame, str]], settle: Callable[[DataFrame, int | None, int, int], None], checkpoint: str,
                   watermark_delay: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the rows of all ``sources`` (name: stream and its time column) and call ``settle`` when the watermark moves.

    ``settle`` gets every row kept so far, with the source's name in ``_source``, the watermark before and after in microseconds and
    the batch id. The slowest source sets the watermark, which stands still until each has delivered a row.
    """
    spark = next(iter(sources.values()))[0].sparkSession
    tagged = [stream.select(F.lit(name).alias(SOURCE), "*") for name, (stream, _) in sources.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    time = F.coalesce(*(F.when(F.col(SOURCE) == name, F.col(column)) for name, (_, column) in sources.items()))
    watermark = lambda marks: min(marks.values()) if len(marks) == len(sources) else None

    def process(batch: DataFrame, batch_id: int) -> None:
        folder = f"{checkpoint}/waiting/{BATCH_COLUMN}={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        before = batch_before(spark, f"{checkpoint}/marks", batch_id)
        old = {} if before is None else {r[SOURCE]: r["passed"] for r in before.collect()}
        newest = spark.read.schema(batch.schema).parquet(folder).groupBy(SOURCE).agg(F.max(time).alias("at"))
        read = newest.select(SOURCE, F.unix_micros(F.col("at") - F.expr(f"INTERVAL {watermark_delay}")).alias("passed")).filter("passed is not null")
        new = old | {r[SOURCE]: max(r["passed"], old.get(r[SOURCE], r["passed"])) for r in read.collect()}
        since, until = watermark(old), watermark(new)
        if until is not None and until != since:
            kept = spark.read.schema(batch.schema).parquet(f"{checkpoint}/waiting").drop(BATCH_COLUMN)  # copies in other batches are equal
            settle(kept, since, until, batch_id)
        spark.createDataFrame(list(new.items()), MARKS).coalesce(1).write.mode("overwrite").parquet(f"{checkpoint}/marks/{BATCH_COLUMN}={batch_id}")

    return with_trigger(rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), trigger).start()
