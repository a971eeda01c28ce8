"""Live connectors are wired through the standard Spark formats; without their packages on
the classpath each fails at data-source lookup, before any connection is attempted."""

import pytest

# Host names, topics and collections below are made up for the tests; nothing is contacted.

from tickstate.sinks.publish import publish
from tickstate.sources.cells import read_cells
from tickstate.sources.documents import read_documents
from tickstate.sources.messages import ENVELOPE, read_message_stream


def test_kafka_stream_source_uses_kafka_format(spark):
    with pytest.raises(Exception, match="(?i)kafka"):
        read_message_stream(spark, kafka_servers="broker-1:9092", topic="quotes", group_id="subscribers")


def test_kafka_publish_uses_kafka_format(spark):
    msgs = spark.createDataFrame([(b"10.0.0.1", b"0101.HK,1000")], "key binary, value binary")
    with pytest.raises(Exception, match="(?i)kafka"):
        publish(msgs, kafka_servers="broker-1:9092", topic="quotes")


def test_document_database_source_uses_its_format(spark):
    with pytest.raises(Exception, match="(?i)mongodb"):
        read_documents(spark, fmt="mongodb", options={"connection.uri": "mongodb://db-1", "database": "market",
                                                      "collection": "stocks"}).count()


def test_wide_column_source_uses_its_format(spark):
    with pytest.raises(Exception, match="(?i)hbase"):
        read_cells(spark, fmt="org.apache.hadoop.hbase.spark", options={"hbase.table": "EMP"}).count()


def test_file_stream_source_has_the_envelope_schema(spark, small):
    stream = read_message_stream(spark, f"{small}/feed_messages.parquet")
    assert stream.isStreaming and stream.schema == ENVELOPE
