"""Live control of deliveries: logged requests that no message delivered in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstate.functions import epoch_millis
from tickstate.operators.messages import decoded_columns
from tickstate.sinks.upsert import BATCH_COLUMN
from tickstate.streaming.settling import SOURCE, passed_between, start_settling

REPORT_COLUMNS = ["request_id", "source_ip", "stock_code", "requested_at", "channel"]
REPORT = "request_id long, source_ip string, stock_code string, requested_at timestamp, channel string"


def undelivered_requests(log: DataFrame, sent: DataFrame, within: str = "1 hour") -> DataFrame:
    """Requests of ``log`` without a message of theirs among the decoded messages ``sent`` ``within`` the time.

    A message belongs to a request if client, symbol (null: empty) and request time in milliseconds agree; its record
    time must lie between the request and the end of that time, both included. Repeated log lines count once.
    """
    sent = sent.select(F.col("source_ip").alias("_sent_by"), F.col("stock_code").alias("_sent_code"), F.col("epoch_ms").alias("_sent_ms"), "timestamp")
    same = F.col("source_ip").eqNullSafe(F.col("_sent_by")) & (F.coalesce("stock_code", F.lit("")) == F.col("_sent_code"))
    same &= epoch_millis("requested_at") == F.col("_sent_ms")
    in_time = (F.col("timestamp") >= F.col("requested_at")) & (F.col("timestamp") <= F.col("requested_at") + F.expr(f"INTERVAL {within}"))
    return log.select(*REPORT_COLUMNS).join(sent, same & in_time, "left_anti").dropDuplicates(["request_id"])


def start_undelivered_report(requests: DataFrame, messages: DataFrame, target: str, checkpoint: str, within: str = "1 hour",
                             watermark_delay: str = "7 days", trigger: dict | None = None) -> StreamingQuery:
    """Write every undelivered request to ``target``, one folder a batch, once its time is over.

    Log lines and messages wait in files (see :mod:`tickstate.streaming.settling`) until the request's time and
    ``watermark_delay``, the greatest delay of either stream's rows, are over. Then the two are compared once.
    """
    spark = requests.sparkSession
    spark.createDataFrame([], REPORT).coalesce(1).write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}=-1")  # readable before the first report
    span = F.expr(f"INTERVAL {within}")

    def settle(kept: DataFrame, since: int | None, until: int, batch_id: int) -> None:
        due = kept.filter((F.col(SOURCE) == "log") & F.col("request_id").isNotNull() & passed_between(F.col("requested_at") + span, since, until))
        in_reach = passed_between(F.col("timestamp"), None, until)
        if since is not None:  # no request that is due now was made earlier
            in_reach &= F.col("timestamp") >= F.timestamp_micros(F.lit(since)) - span
        sent = kept.filter((F.col(SOURCE) == "messages") & F.col("epoch_ms").isNotNull() & in_reach)
        undelivered_requests(due, sent, within).write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}={batch_id}")

    sources = {"log": (requests.select(*REPORT_COLUMNS), "requested_at"), "messages": (messages.select("timestamp", *decoded_columns()).drop("ts"), "timestamp")}
    return start_settling(sources, settle, checkpoint, watermark_delay, trigger)


def read_undelivered_requests(spark: SparkSession, target: str) -> DataFrame:
    """All undelivered requests reported so far."""
    return spark.read.schema(REPORT).parquet(target).drop(BATCH_COLUMN)
