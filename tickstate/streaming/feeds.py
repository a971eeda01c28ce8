"""Streaming jobs over the message feed: landing, de-duplication, per-batch writers and publishing."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstate.functions import epoch_millis, utc_date
from tickstate.operators.messages import MESSAGE_ID, decode_messages, encode_messages
from tickstate.streaming.runner import settings, with_trigger

ENVELOPE_OUT = ["key", "value", "topic", "partition", "offset", "timestamp"]


def start_raw_landing(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the raw envelope, unchanged plus its UTC ``day``, to a folder partitioned by day.

    The file sink's commit log makes the landing exactly-once across restarts;
    read the folder with ``spark.read.parquet(path)`` to see only committed files.
    Run it within :func:`unsorted_writes` to spare the sort by day.
    """
    landed = stream.withColumn("day", utc_date("timestamp"))
    writer = landed.writeStream.format("parquet").partitionBy("day").option("path", path)
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def unsorted_writes(spark: SparkSession, open_files: int = 16) -> AbstractContextManager[None]:
    """Within this block partitioned writes take rows as they come: a task keeps up to ``open_files`` files open.

    Otherwise a task first sorts all its rows by partition, which takes memory for all of them. Rows
    of further partitions still are.
    """
    return settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": str(open_files)})


def deduplicated(stream: DataFrame, watermark_delay: str | None = None) -> DataFrame:
    """The stream with redelivered copies removed (one row per topic, partition, offset).

    Without ``watermark_delay`` the result is exact for any split into batches and
    the state keeps every message id (use the RocksDB state store at scale). With a
    delay, ids are forgotten once the record-time watermark passes them, bounding the
    state; copies further apart than the delay are then both kept.
    """
    if watermark_delay is None:
        return stream.dropDuplicates(MESSAGE_ID)
    return stream.withWatermark("timestamp", watermark_delay).dropDuplicatesWithinWatermark(MESSAGE_ID)


def start_dedup(stream: DataFrame, path: str, checkpoint: str, watermark_delay: str | None = None,
                trigger: dict | None = None) -> StreamingQuery:
    """Append the distinct messages of the stream to a folder."""
    out = deduplicated(stream, watermark_delay).select(*ENVELOPE_OUT)
    writer = out.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def batch_folder_writer(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that stores each batch under ``<target>/batch_id=<id>``.

    Rewriting a replayed batch id replaces its folder instead of adding to it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def start_foreach_batch(stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Hand every micro-batch and its id to ``writer``."""
    return with_trigger(stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint), trigger).start()


def start_decoded_batches(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode the message stream and store each micro-batch under its batch id."""
    return start_foreach_batch(decode_messages(stream), batch_folder_writer(target), checkpoint, trigger)


def read_batches(spark: SparkSession, target: str) -> DataFrame:
    """The union of all batch folders, with ``batch_id`` as a column."""
    return spark.read.parquet(target).withColumn("batch_id", F.col("batch_id").cast("long"))


def start_publish_requests(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                           kafka_servers: str | None = None, topic: str | None = None) -> StreamingQuery:
    """Publish a growing request log as keyed feed messages.

    Without a Kafka server they are appended to a folder, exactly once per log line. With
    ``kafka_servers`` and ``topic`` they go to a Kafka topic, where a restart can repeat
    messages; each carries its ``request_id`` as a header, so that consumers can drop repeats.
    """
    msgs = encode_messages(stream, epoch_ms=epoch_millis("requested_at"), carry=("request_id",))
    if kafka_servers:
        request = F.struct(F.lit("request_id").alias("key"), F.col("request_id").cast("string").cast("binary").alias("value"))
        writer = msgs.select("key", "value", F.array(request).alias("headers")).writeStream.format("kafka")
        writer = writer.option("kafka.bootstrap.servers", kafka_servers).option("topic", topic)
    else:
        writer = msgs.writeStream.format("parquet").option("path", path)
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()
