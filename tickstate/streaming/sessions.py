"""Live sessionisation of client activity from the message stream.

Messages wait in files until the watermark has passed them (see :mod:`tickstate.streaming.settling`). Then they are
grouped into sessions, and each session is written once, as soon as no later message can belong to it. Of a session
that is still open only a summary per half hour is carried on. End marks (see :mod:`tickstate.streaming.closing`) close the last ones.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstate.operators.messages import MESSAGE_ID, decoded_columns, drop_redeliveries
from tickstate.operators.sessions import MICROS, activity_slices, sessions_of_slices, slice_of, with_session_bounds
from tickstate.sinks.upsert import BATCH_COLUMN
from tickstate.streaming.settling import batch_before, passed_between, start_settling

SESSIONS = "source_ip string, session_start timestamp, session_end timestamp, messages long, symbols long"


def start_client_sessions(stream: DataFrame, target: str, checkpoint: str, gap_seconds: int = 1800,
                          watermark_delay: str = "7 days", trigger: dict | None = None) -> StreamingQuery:
    """Write the sessions of each source IP by record time to ``target``, one folder a batch, once they are closed.

    A silence of exactly the gap continues a session. ``watermark_delay`` is how much older than the newest message one
    may be when it arrives. Within it the result does not depend on the order of arrival; a session is handed over that
    much after its end. Redelivered copies count once.
    """
    spark = stream.sparkSession
    spark.createDataFrame([], SESSIONS).coalesce(1).write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}=-1")  # readable before the first session
    still_open = f"{checkpoint}/open"

    def settle(kept: DataFrame, since: int | None, until: int, batch_id: int) -> None:
        messages = kept.filter(passed_between(F.col("timestamp"), since, until) & (F.length("stock_code") > 0) & F.col("source_ip").isNotNull())
        dealt = messages.withColumn("_slice", slice_of("timestamp", gap_seconds)).repartition("source_ip", "_slice")
        slices = activity_slices(drop_redeliveries(dealt), gap_seconds=gap_seconds)
        carried = batch_before(spark, still_open, batch_id)
        if carried is not None:
            slices = slices.unionByName(carried)
        found = with_session_bounds(slices, gap_seconds=gap_seconds).persist(StorageLevel.DISK_ONLY)
        closed = F.lit(until) - F.col("_ends") > gap_seconds * MICROS
        sessions_of_slices(found.filter(closed)).write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}={batch_id}")
        found.filter(~closed).select(slices.columns).write.mode("overwrite").parquet(f"{still_open}/{BATCH_COLUMN}={batch_id}")
        found.unpersist()

    messages = stream.select(*MESSAGE_ID, "timestamp", *decoded_columns()).drop("epoch_ms", "ts")
    return start_settling({"messages": (messages, "timestamp")}, settle, checkpoint, watermark_delay, trigger)


def read_client_sessions(spark: SparkSession, target: str) -> DataFrame:
    """All sessions closed so far."""
    return spark.read.schema(SESSIONS).parquet(target).drop(BATCH_COLUMN)
