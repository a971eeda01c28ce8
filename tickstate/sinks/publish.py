"""Publishing keyed messages to a Kafka topic or a message folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(messages: DataFrame, path: str | None = None, kafka_servers: str | None = None, topic: str | None = None,
            mode: str = "errorifexists", options: dict[str, str] | None = None) -> str:
    """Write ``key``/``value`` messages (plus any carried columns) and return where they went.

    With ``kafka_servers`` and ``topic`` the ``key`` and ``value`` columns are sent
    to the topic (the ``spark-sql-kafka`` package must be on the classpath);
    otherwise all columns are written as Parquet under ``path``. Any failed task
    write fails the job.
    """
    if kafka_servers:
        writer = messages.select("key", "value").write.format("kafka")
        writer = writer.option("kafka.bootstrap.servers", kafka_servers).option("topic", topic)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return f"kafka:{topic}"
    messages.write.mode(mode).parquet(path)
    return path
