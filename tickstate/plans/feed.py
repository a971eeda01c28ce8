"""Feed jobs: decode, enrich and keep the keyed state of the quote-request feed."""

from __future__ import annotations

from datetime import datetime, timezone
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstate.functions import epoch_millis, field_at, format_epoch, is_valid_text, parse_long, text_to_bytes, utc_date
from tickstate.functions.times import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS
from tickstate.operators import mixed_documents
from tickstate.operators.dimension import dedup_dimension, listing_periods, project_dimension, validate_dimension
from tickstate.operators.enrich import ARRIVAL_ORDER, STATE_COLUMNS, join_enrich, latest_state, project_state_row
from tickstate.operators.latest import desc_nulls_last, latest_per_key
from tickstate.operators.messages import (
    counted_messages,
    decode_messages,
    decoded_columns,
    drop_redeliveries,
    encode_messages,
    payload_fields,
)
from tickstate.operators.ordered import rank_in_order
from tickstate.sinks.publish import publish
from tickstate.sinks.tables import write_table
from tickstate.tables import new_work_dir, read_table


def feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_messages")


def dimension(spark: SparkSession, base: str) -> DataFrame:
    """The stock dimension: every document projected to Symbol, CompanyName, LastPrice, Volume."""
    return project_dimension(read_table(spark, base, "stock_docs"))


def decoded(spark: SparkSession, base: str) -> DataFrame:
    """Every feed message decoded into source_ip, stock_code, epoch_ms, ts, partition, offset."""
    return decode_messages(feed(spark, base))


def enriched(spark: SparkSession, base: str) -> DataFrame:
    """Decoded messages left-joined to the dimension on the exact symbol."""
    d = decoded(spark, base).drop("epoch_ms")
    return join_enrich(d, dimension(spark, base))


def enriched_state_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every enriched message in state-row shape, with partition and offset for ordering."""
    return project_state_row(enriched(spark, base))


def state_from_messages(messages: DataFrame, dim: DataFrame, salt: int = 1) -> DataFrame:
    """The keyed state of a set of messages: latest enriched row per rowkey by arrival.

    ``salt`` is passed to :func:`join_enrich` for dimensions too large to broadcast.
    """
    rows = project_state_row(join_enrich(decode_messages(messages).drop("epoch_ms"), dim, salt=salt))
    return latest_state(rows)


def feed_state_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Backfill the keyed state from the whole feed and write it as the state table.

    For each client and stock it asked about: company, price and time of its last
    request, the latest message by offset winning. Redeliveries and retries never
    add rows, because both collapse into their rowkey.
    """
    state = state_from_messages(feed(spark, base), dimension(spark, base))
    path = write_table(state, new_work_dir(spark, "feed_state_backfill"))
    return spark.read.parquet(path)


def state_history(spark: SparkSession, base: str, slice_width: int = 1 << 20) -> DataFrame:
    """Every version each state row took during the week, in arrival order.

    One version per delivered message of a rowkey (redelivered copies collapse, and
    of several matching documents the row that the backfill would keep wins);
    ``version`` counts from 1 by offset, then partition, and ``is_current`` marks the
    row the backfill keeps. Versions are numbered in offset slices, so a busy key
    is spread over many tasks.
    """
    rows = project_state_row(join_enrich(decode_messages(feed(spark, base)).drop("epoch_ms"), dimension(spark, base)))
    per_message = latest_per_key(rows, ["rowkey", "partition", "offset"], desc_nulls_last("stock_name", "last_price", "timestamp"))
    ranked = rank_in_order(per_message, ["rowkey"], ["offset", "partition"], F.floor(F.col("offset") / F.lit(slice_width)))
    return ranked.select(
        *STATE_COLUMNS, "partition", "offset", F.col("rank").cast("long").alias("version"),
        (F.col("rank") == F.col("rows_in_key")).alias("is_current"),
    )


def state_as_of(spark: SparkSession, base: str, cutoff: str = "2026-03-04 00:00:00") -> DataFrame:
    """The keyed state as it stood at ``cutoff`` (UTC): the backfill over earlier records only."""
    instant = datetime.fromisoformat(cutoff).replace(tzinfo=timezone.utc)
    before = feed(spark, base).filter(F.col("timestamp") < F.lit(instant))
    return state_from_messages(before, dimension(spark, base))


def latest_by_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Keyed state where the latest event time wins, so late messages cannot overwrite newer ones."""
    d = decode_messages(feed(spark, base))
    rows = project_state_row(join_enrich(d, dimension(spark, base)), carry=("partition", "offset", "epoch_ms"))
    best = latest_per_key(rows, ["rowkey"], desc_nulls_last("epoch_ms", *ARRIVAL_ORDER))
    return best.select(*STATE_COLUMNS, "epoch_ms")


def dimension_load(spark: SparkSession, base: str) -> DataFrame:
    """The four enrichment fields of every stock document."""
    return dimension(spark, base)


def documents_mixed_types_load(spark: SparkSession, base: str) -> DataFrame:
    """Load raw documents whose field types differ, and write every odd value to a report."""
    columns = ["change_no", "_id", "op", "fields"]
    work = new_work_dir(spark, "documents_mixed_types_load")
    read = mixed_documents.read_fields(read_table(spark, base, "stock_doc_changes", columns).distinct())
    loaded = spark.read.parquet(write_table(read, f"{work}/documents"))
    write_table(mixed_documents.odd_values(loaded), f"{work}/odd_values")
    return loaded.select(*columns[:3], *mixed_documents.FIELDS, F.col("odd.field").alias("odd_fields"))


def dimension_apply_changes(spark: SparkSession, base: str) -> DataFrame:
    """Keep the stock dimension current by applying the collection's changes to its stored table."""
    target = new_work_dir(spark, "dimension_apply_changes")
    mixed_documents.start_dimension(read_table(spark, base, "stock_docs"), target)
    mixed_documents.update_dimension(spark, target, read_table(spark, base, "stock_doc_changes"))
    return mixed_documents.read_dimension(spark, target)


def dimension_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One dimension row per exact symbol, so enrichment cannot multiply messages."""
    return dedup_dimension(read_table(spark, base, "stock_docs"))


def dimension_validate(spark: SparkSession, base: str) -> DataFrame:
    """Stock documents with problems that break enrichment, and which problems."""
    return validate_dimension(read_table(spark, base, "stock_docs", ["_id", "symbol", "CompanyName", "LastPrice", "Volume"]))


def stock_listing_history(spark: SparkSession, base: str) -> DataFrame:
    """When each stock document was listed, renamed, moved to another code or delisted."""
    return listing_periods(read_table(spark, base, "stock_docs_history"))


def unknown_symbol_counts(spark: SparkSession, base: str) -> DataFrame:
    """Messages and clients per symbol that no stock document carries."""
    msgs = drop_redeliveries(feed(spark, base).select("topic", "partition", "offset", *decoded_columns()))
    symbols = read_table(spark, base, "stock_docs", ["symbol"]).filter(F.col("symbol").isNotNull()).distinct()
    unknown = msgs.filter(F.col("stock_code").isNotNull()).join(
        symbols, msgs["stock_code"] == symbols["symbol"], "left_anti"
    )
    return unknown.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("source_ip").alias("clients")
    )


def enrichment_match_rate(spark: SparkSession, base: str) -> DataFrame:
    """Daily share of counted messages whose symbol has at least one stock document."""
    msgs = counted_messages(feed(spark, base))
    symbols = read_table(spark, base, "stock_docs", ["symbol"]).filter(F.col("symbol").isNotNull()).distinct()
    flagged = msgs.join(symbols.withColumn("_hit", F.lit(True)), msgs["stock_code"] == symbols["symbol"], "left")
    daily = flagged.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count("_hit").alias("matched")
    )
    return daily.withColumn("match_rate", F.col("matched") / F.col("messages"))


# Why a message is quarantined, first applicable reason first.
QUARANTINE_REASONS = ["null_value", "no_symbol", "no_time", "bad_time", "time_out_of_range", "null_key", "bad_utf8"]


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decode every message and attach the first reason it is malformed (NULL when good)."""
    fields = payload_fields("value")
    d = messages.select(
        "topic", "partition", "offset", "key", "value", *decoded_columns(),
        field_at(fields, 1).isNull().alias("_no_field1"),
    )
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.coalesce(F.length("stock_code"), F.lit(0)) == 0, "no_symbol")
        .when(F.col("_no_field1"), "no_time")
        .when(F.col("epoch_ms").isNull(), "bad_time")
        .when(~F.floor(F.col("epoch_ms") / 1000).between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), "time_out_of_range")
        .when(F.col("key").isNull(), "null_key")
        .when(~is_valid_text("key") | ~is_valid_text("value"), "bad_utf8")
    )
    return d.withColumn("reason", reason).drop("_no_field1")


def feed_quarantine_malformed(spark: SparkSession, base: str) -> DataFrame:
    """Split the decoded feed into good rows and a quarantine with reasons, and write both.

    One pass writes both outputs, partitioned by ``outcome``: ``outcome=decoded`` holds
    the good rows and ``outcome=quarantine`` the malformed ones with their raw key and
    value. The result is both outputs read back, one row per input message.
    """
    out = new_work_dir(spark, "feed_quarantine_malformed")
    classified = classify_messages(feed(spark, base))
    cols = ["topic", "partition", "offset", "source_ip", "stock_code", "epoch_ms", "reason"]
    good = F.col("reason").isNull()
    split = classified.select(
        *cols, "ts", F.when(good, None).otherwise(F.col("key")).alias("key"),
        F.when(good, None).otherwise(F.col("value")).alias("value"),
        F.when(good, "decoded").otherwise("quarantine").alias("outcome"),
    )
    write_table(split, out, partition_by=["outcome"])
    return spark.read.parquet(out).select(*cols)


def feed_reencode_clean(spark: SparkSession, base: str) -> DataFrame:
    """Republish the well-formed, de-duplicated feed as canonical messages on a clean topic or folder."""
    d = drop_redeliveries(feed(spark, base).select("topic", "partition", "offset", *decoded_columns()))
    kept = d.filter(
        (F.length("source_ip") > 0) & (F.length("stock_code") > 0) & format_epoch("ts").isNotNull()
    )
    msgs = encode_messages(kept, carry=("partition", "offset"))
    path = publish(msgs, path=new_work_dir(spark, "feed_reencode_clean"))
    return spark.read.parquet(path)


def mended_messages(messages: DataFrame, symbols: DataFrame) -> DataFrame:
    """Messages that find a known symbol, or a readable time, only without stray spaces and lower case.

    ``symbols`` holds distinct document symbols in ``symbol``. Messages that need no mending
    or cannot be mended give no row.
    """
    fields = payload_fields("value")
    read = drop_redeliveries(messages.select("topic", "partition", "offset", "key", "value")).select(
        "topic", "partition", "offset", "key", field_at(fields, 0).alias("_code"), parse_long(field_at(fields, 1)).alias("_ms"),
        F.translate(F.trim(field_at(fields, 0)), ascii_lowercase, ascii_uppercase).alias("stock_code"),
        parse_long(F.trim(field_at(fields, 1))).alias("epoch_ms"),
    ).filter(F.col("epoch_ms").isNotNull())
    known = symbols.select(F.col("symbol").alias("_code"), F.lit(True).alias("_known"))
    broken = read.join(known, "_code", "left").filter(F.col("_known").isNull() | F.col("_ms").isNull())
    mended = broken.join(symbols.select(F.col("symbol").alias("stock_code")), "stock_code")
    return mended.select("topic", "partition", "offset", "key", text_to_bytes("stock_code", F.lit(","), "epoch_ms").alias("value"))


def feed_repair_replay(spark: SparkSession, base: str) -> DataFrame:
    """Mend messages that missed enrichment through stray spaces or letter case, and publish them again to a folder."""
    symbols = read_table(spark, base, "stock_docs", ["symbol"]).filter(F.col("symbol").isNotNull()).distinct()
    path = publish(mended_messages(feed(spark, base), symbols), path=new_work_dir(spark, "feed_repair_replay"))
    return spark.read.parquet(path)


def requests_publish(spark: SparkSession, base: str) -> DataFrame:
    """Encode every logged quote request as a keyed feed message and publish it to a folder."""
    msgs = requests_as_messages(read_table(spark, base, "quote_requests", ["request_id", "source_ip", "stock_code", "requested_at"]))
    path = publish(msgs, path=new_work_dir(spark, "requests_publish"))
    return spark.read.parquet(path).select("request_id", "key", "value")


def requests_as_messages(requests: DataFrame) -> DataFrame:
    """Quote requests as messages: key = source IP, value = ``symbol,epoch_ms``; request_id is the sequence."""
    return encode_messages(requests, epoch_ms=epoch_millis("requested_at"), carry=("request_id",))


__all__ = [
    "STATE_COLUMNS", "classify_messages", "decoded", "dimension", "dimension_dedup", "dimension_load",
    "dimension_validate", "enriched", "enriched_state_rows", "enrichment_match_rate", "feed_quarantine_malformed",
    "feed_reencode_clean", "feed_state_backfill", "latest_by_event_time", "requests_as_messages",
    "requests_publish", "state_as_of", "state_from_messages", "state_history", "unknown_symbol_counts",
]
