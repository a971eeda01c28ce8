"""Live event-time counts per symbol over tumbling or sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstate.functions import millis_to_timestamp
from tickstate.operators.messages import MESSAGE_ID, decoded_columns
from tickstate.sinks import upsert
from tickstate.streaming.feeds import batch_folder_writer
from tickstate.streaming.runner import with_trigger


def counted_events(stream: DataFrame, watermark_delay: str | None = None) -> DataFrame:
    """Delivered messages once each with a non-empty symbol and a valid event time ``event_time``."""
    d = stream.select(*MESSAGE_ID, "timestamp", *decoded_columns())
    if watermark_delay is None:
        d = d.dropDuplicates(MESSAGE_ID)
    else:
        d = d.withWatermark("timestamp", watermark_delay).dropDuplicatesWithinWatermark(MESSAGE_ID)
    d = d.filter((F.length("stock_code") > 0) & F.col("epoch_ms").isNotNull())
    return d.withColumn("event_time", millis_to_timestamp("epoch_ms")).filter(F.col("event_time").isNotNull())


def start_symbol_counts(stream: DataFrame, target: str, checkpoint: str, window: str = "1 minute",
                        slide: str | None = None, watermark_delay: str | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Count messages per (event-time window, symbol) and upsert changed counts into ``target``.

    Windows are aligned to whole UTC units, start inclusive and end exclusive. No
    watermark is set by default, so no message is ever dropped as late; each batch
    emits only the windows it changed (update mode), stored under its batch id.
    """
    events = counted_events(stream, watermark_delay)
    w = F.window("event_time", window, slide) if slide else F.window("event_time", window)
    counts = events.groupBy(w.alias("w"), "stock_code").agg(F.count(F.lit(1)).alias("messages")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "stock_code", "messages"
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_folder_writer(target))
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def read_symbol_counts(spark: SparkSession, target: str) -> DataFrame:
    """The latest count of every (window, symbol) written so far."""
    return upsert.read_state(spark, target, ["window_start", "stock_code"], [],
                             ["window_start", "window_end", "stock_code", "messages"])


def compact_symbol_counts(spark: SparkSession, target: str, new_target: str) -> str:
    """Rewrite a window-count target as one snapshot batch; later batches apply on top."""
    return upsert.compact(spark, target, new_target, ["window_start", "stock_code"], [])
