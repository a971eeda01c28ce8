"""Keyed feed messages: decode, encode and the de-duplicated 'counted' message set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstate.functions import (
    bytes_to_text,
    epoch_millis,
    field_at,
    millis_to_seconds,
    null_default,
    parse_long,
    split_fields,
    text_to_bytes,
)

# Columns that identify one delivered message; rows equal in them are redelivered copies.
MESSAGE_ID = ["topic", "partition", "offset"]


def payload_fields(value: Column | str, delimiter: str = ",") -> Column:
    """The payload text split into its fields."""
    return split_fields(bytes_to_text(value), delimiter)


def decoded_columns(key: str = "key", value: str = "value", delimiter: str = ",") -> list[Column]:
    """source_ip, stock_code, epoch_ms and ts computed from a message's key and value."""
    fields = payload_fields(value, delimiter)
    epoch_ms = parse_long(field_at(fields, 1))
    return [
        bytes_to_text(key).alias("source_ip"),
        field_at(fields, 0).alias("stock_code"),
        epoch_ms.alias("epoch_ms"),
        millis_to_seconds(epoch_ms).alias("ts"),
    ]


def decode_messages(
    messages: DataFrame,
    key: str = "key",
    value: str = "value",
    delimiter: str = ",",
    carry: tuple[str, ...] = ("partition", "offset"),
) -> DataFrame:
    """Decode ``symbol<delimiter>epoch_ms`` payloads keyed by source IP.

    One output row per input row: nothing fails and nothing is dropped. The key
    becomes ``source_ip``; field 0 becomes ``stock_code`` unchanged; field 1 becomes
    ``epoch_ms`` when it is a signed integer, optionally with a decimal fraction that
    is dropped, and NULL otherwise; ``ts`` is ``epoch_ms / 1000``. Further fields are
    ignored. The ``carry`` columns are passed through for ordering.
    """
    return messages.select(*decoded_columns(key, value, delimiter), *carry)


def encode_messages(
    table: DataFrame,
    source_ip: str = "source_ip",
    stock_code: str = "stock_code",
    epoch_ms: Column | str = "epoch_ms",
    delimiter: str = ",",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The inverse of :func:`decode_messages`: build ``key`` and ``value`` bytes.

    The key is the source IP (NULL stays NULL); the value is the symbol (empty when
    NULL), the delimiter and the decimal milliseconds.
    """
    ms = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return table.select(
        *carry,
        F.col(source_ip).cast("binary").alias("key"),
        text_to_bytes(null_default(stock_code), F.lit(delimiter), ms).alias("value"),
    )


def drop_redeliveries(rows: DataFrame) -> DataFrame:
    """Keep one row per delivered message.

    The rows must be derived row by row from the message envelope and include its
    ``topic``, ``partition`` and ``offset``. Redelivered copies repeat the whole
    envelope, so their derived rows are identical and a row-level distinct removes
    them. It plans as a hash aggregate with map-side combining, so keep ``rows``
    narrow (decode first): the shuffle then carries only the derived columns.
    """
    return rows.distinct()


def counted_messages(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Delivered messages once each, decoded, with a non-empty symbol.

    Producer retries carry new offsets and therefore count as separate messages.
    Output: topic, partition, offset, timestamp, source_ip, stock_code, epoch_ms, ts
    and the ``extra`` envelope columns.
    """
    decoded = messages.select(*MESSAGE_ID, "timestamp", *extra, *decoded_columns())
    return drop_redeliveries(decoded).filter(F.length("stock_code") > 0)


def with_delay(counted: DataFrame) -> DataFrame:
    """Add ``record_ms`` (floor milliseconds of the record time) and ``delay_ms``.

    Rows without an event time are removed, since they have no delay. A delay too large for
    a long becomes the largest long.
    """
    return (
        counted.filter(F.col("epoch_ms").isNotNull())
        .withColumn("record_ms", epoch_millis("timestamp"))
        .withColumn("delay_ms", F.coalesce(F.try_subtract("record_ms", "epoch_ms"), F.lit((1 << 63) - 1)))
    )
