"""Keep messages that arrive too late for the live counts in a table of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstate.functions.times import epoch_seconds_in_range
from tickstate.operators.messages import MESSAGE_ID, decoded_columns
from tickstate.sinks.upsert import BATCH_COLUMN, batch_ids
from tickstate.streaming.runner import with_trigger

LATE_COLUMNS = [*MESSAGE_ID, "source_ip", "stock_code", "epoch_ms", "record_time"]


def _clock_before(spark: SparkSession, folder: str, batch_id: int) -> int | None:
    """The greatest event time of all batches before this one, as its predecessor stored it."""
    earlier = [i for i in batch_ids(spark, folder) if i < batch_id]
    return spark.read.parquet(f"{folder}/{BATCH_COLUMN}={earlier[-1]}").first()["clock"] if earlier else None


def start_late_capture(stream: DataFrame, target: str, checkpoint: str, late_after_ms: int = 600_000, ahead_ms: int = 60_000,
                       trigger: dict | None = None) -> StreamingQuery:
    """Write the counted messages to ``<target>/on_time``, or ``<target>/late`` if they are too far behind the clock.

    The clock is the greatest event time read before the batch. Times more than ``ahead_ms`` ahead of their record time
    do not move it, so one message from the future makes no other late. Each batch has its own folder in both tables and
    stores the clock that the next one starts from: a replayed batch writes the same rows again.
    """
    spark = stream.sparkSession
    events = stream.select(*MESSAGE_ID, F.col("timestamp").alias("record_time"), *decoded_columns()).dropDuplicates(MESSAGE_ID)
    events = events.filter((F.length("stock_code") > 0) & epoch_seconds_in_range(F.floor(F.col("epoch_ms") / 1000)))

    def split(batch: DataFrame, batch_id: int) -> None:
        clock = _clock_before(spark, f"{target}/clock", batch_id)
        rows = batch.select(*LATE_COLUMNS).persist()
        late = F.lit(False) if clock is None else F.col("epoch_ms") < clock - late_after_ms
        for name, chosen in (("on_time", ~late), ("late", late)):
            rows.filter(chosen).write.mode("overwrite").parquet(f"{target}/{name}/{BATCH_COLUMN}={batch_id}")
        credible = rows.filter(F.col("epoch_ms") <= F.unix_millis("record_time") + ahead_ms)
        now = credible.agg(F.greatest(F.max("epoch_ms"), F.lit(clock).cast("long")).alias("clock"))
        now.write.mode("overwrite").parquet(f"{target}/clock/{BATCH_COLUMN}={batch_id}")
        rows.unpersist()

    return with_trigger(events.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint), trigger).start()


def read_on_time_and_late(spark: SparkSession, target: str) -> DataFrame:
    """Both tables together, each message once, with ``late`` telling them apart."""
    on_time, late = (spark.read.parquet(f"{target}/{name}").select(*LATE_COLUMNS, F.lit(flag).alias("late")) for name, flag in (("on_time", False), ("late", True)))
    return on_time.unionByName(late)
