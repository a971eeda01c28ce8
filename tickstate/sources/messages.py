"""Message sources: a topic of a broker, or a folder of envelope files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

# The message envelope a stream source delivers.
ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])


def _file_reader(reader, path: str, fmt: str, stream: bool = False):
    """Point a file reader at ``path``.

    Spark's file stream source needs a folder, so a single local file is streamed
    through its parent folder with a ``pathGlobFilter`` naming the file.
    """
    if stream and os.path.isfile(path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).format(fmt).load(folder)
    return reader.format(fmt).load(path)


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType = ENVELOPE) -> DataFrame:
    """Messages at rest: a file or folder of envelope rows."""
    return _file_reader(spark.read.schema(schema), path, fmt)


def read_message_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    schema: StructType = ENVELOPE,
    max_files_per_trigger: int | None = None,
    kafka_servers: str | None = None,
    topic: str | None = None,
    starting_offsets: str = "latest",
    group_id: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A streaming DataFrame of messages with an explicit envelope schema.

    With ``kafka_servers`` and ``topic`` it subscribes to a Kafka topic (the
    ``spark-sql-kafka`` package must be on the classpath); otherwise it streams the
    envelope files that appear under ``path`` in modification-time order.
    """
    reader = spark.readStream
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if kafka_servers:
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if group_id:
            reader = reader.option("kafka.group.id", group_id)
        return reader.load().select(*[f.name for f in schema.fields])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _file_reader(reader.schema(schema), path, fmt, stream=True)
