"""Documents as they were at a time: versions, their periods, and the symbols that they claim."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstate.functions import parse_state_time
from tickstate.operators.intervals import points_in_intervals, with_last_before
from tickstate.operators.ordered import with_previous

WEEK_MICROS = 7 * 86_400 * 1_000_000
HOUR_MILLIS = 3_600_000
VERSION_FIELDS = ["CompanyName", "LastPrice", "Volume", "UpdatedAt"]


def version_periods(history: DataFrame, fields: list[str], slice_micros: int = WEEK_MICROS) -> DataFrame:
    """Each version once, with ``since`` and ``until`` (UTC microseconds) and the document's ``next_symbol``.

    ``until`` is the time of the document's next version, null for the last one.
    """
    versions = history.select("_id", "symbol", *fields, F.unix_micros("UpdatedAt").alias("since")).distinct()
    # The next version is the previous one in descending order of time.
    backwards = versions.withColumn("_down", -F.col("since"))
    paired = with_previous(backwards, ["_id"], "_down", F.floor(F.col("_down") / slice_micros), carry=["symbol"])
    return paired.select("_id", "symbol", *fields, "since", (-F.col("prev__down")).alias("until"), F.col("prev_symbol").alias("next_symbol"))


def symbol_timeline(periods: DataFrame, fields: list[str]) -> DataFrame:
    """Which version answers for a symbol from when on: ``symbol, at`` (microseconds), ``version``.

    Of the documents that have the symbol at a time, the one changed last answers, then the one with
    the greatest id. It therefore changes when a version begins, and when a document gives its symbol up: then
    the last changed of those that still have it takes over, or none, which is a version of nulls.
    """
    held = periods.filter(F.col("symbol").isNotNull())
    version = F.struct("since", "_id", *fields)
    begun = held.select("symbol", F.col("since").alias("at"), F.lit(True).alias("begins"), version.alias("version"))
    given_up = held.filter(F.col("until").isNotNull() & ~F.col("symbol").eqNullSafe(F.col("next_symbol")))
    given_up = given_up.select("symbol", F.col("until").alias("at")).distinct()
    others = points_in_intervals(given_up, held.select("symbol", version.alias("version"), "since", "until"), "symbol", "at", "since", "until")
    heirs = others.groupBy("symbol", "at").agg(F.max(F.struct("version.since", "version._id", "version")).alias("_best"))
    nobody = F.lit(None).cast(held.select(version.alias("v")).schema["v"].dataType)
    ended = given_up.join(heirs, ["symbol", "at"], "left").select(
        "symbol", "at", F.lit(False).alias("begins"), F.coalesce("_best.version", F.struct(*(nobody[c].alias(c) for c in ["since", "_id", *fields]))).alias("version"),
    )
    return begun.unionByName(ended)


def enrich_as_of(decoded: DataFrame, history: DataFrame, slice_millis: int = HOUR_MILLIS) -> DataFrame:
    """Decoded messages with the stock document that was in force at their event time.

    Every message stays one row. It takes name, price, volume and ``UpdatedAt`` of the version that had its
    symbol then, all null if there was none or the message has no symbol or time.
    """
    timeline = symbol_timeline(version_periods(history, VERSION_FIELDS), VERSION_FIELDS)
    # A version changed within a millisecond is met by messages from the next one on.
    timeline = timeline.select(F.col("symbol").alias("stock_code"), F.ceil(F.col("at") / 1000).alias("epoch_ms"), "version",
                               F.struct("at", "begins", "version._id").alias("_order"))
    found = with_last_before(decoded, timeline, "stock_code", "epoch_ms", "version", F.col("_order"), slice_millis)
    return found.select(*decoded.columns, *(F.col("version")[c].alias(c) for c in VERSION_FIELDS))


def symbol_claims(periods: DataFrame) -> DataFrame:
    """How long each document held a symbol without a break: ``_id, symbol, claimed, released`` (microseconds).

    ``released`` is null while the document still has it. Only changes of the symbol end a claim.
    """
    last_of_run = F.col("until").isNull() | ~F.col("symbol").eqNullSafe(F.col("next_symbol"))
    listed = periods.groupBy("_id").agg(F.min("since").alias("_listed"))
    run_before = F.lag("until").over(Window.partitionBy("_id").orderBy("since"))
    runs = periods.filter(last_of_run).withColumn("_before", run_before).join(listed, "_id")
    return runs.filter(F.col("symbol").isNotNull()).select(
        "_id", "symbol", F.coalesce("_before", "_listed").alias("claimed"), F.col("until").alias("released"))


def claim_overlaps(claims: DataFrame) -> DataFrame:
    """Every two claims of different documents on one symbol that share time, each pair once.

    Returns ``first_id, second_id, symbol, since, until`` (microseconds). The claim that begins later, or of
    two that begin together the one with the greater id, meets the claims that are running then.
    """
    later = claims.select("symbol", F.col("_id").alias("_later"), F.col("claimed").alias("since"), F.col("released").alias("_released"))
    met = points_in_intervals(later, claims, "symbol", "since", "claimed", "released")
    once = (F.col("claimed") < F.col("since")) | (F.col("_id") < F.col("_later"))
    return met.filter((F.col("_id") != F.col("_later")) & once).select(
        F.least("_id", "_later").alias("first_id"), F.greatest("_id", "_later").alias("second_id"), "symbol", "since",
        F.least("released", "_released").alias("until"))


def overlap_messages(overlaps: DataFrame, counted: DataFrame) -> DataFrame:
    """``overlaps`` with their times as timestamps and how many messages asked for the symbol meanwhile."""
    key = ["first_id", "second_id", "since"]
    to_millis = lambda c: F.ceil(F.col(c) / 1000)
    spans = overlaps.select(*key, F.col("symbol").alias("stock_code"), to_millis("since").alias("_from"), to_millis("until").alias("_to"))
    asked = counted.filter("epoch_ms is not null").select("stock_code", "epoch_ms")
    hits = points_in_intervals(asked, spans, "stock_code", "epoch_ms", "_from", "_to").groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return overlaps.join(hits, key, "left").select(
        "first_id", "second_id", "symbol", F.timestamp_micros("since").alias("overlap_from"), F.timestamp_micros("until").alias("overlap_to"),
        F.coalesce("_n", F.lit(0)).alias("messages"))


def first_price_moves(state: DataFrame, history: DataFrame, least: float = 0.05, buckets: int = 64) -> DataFrame:
    """For each state row, the first later version of its stock whose price moved by ``least`` or more.

    Versions are summed up per stock and stretch of time by their highest and lowest price. A row then looks only into the
    stretch of its own time and the first later one whose extremes moved enough, not at all
    versions since. Rows without a valid time or a finite price above zero, and versions without a finite price, count for nothing.
    """
    finite = lambda c: F.abs(c) < float("inf")
    versions = history.filter(F.col("symbol").isNotNull() & finite("LastPrice")).select(
        F.col("symbol").alias("stock_code"), "_id", F.unix_micros("UpdatedAt").alias("since"), F.col("LastPrice").alias("new_price")).distinct()
    low, high = (v or 0 for v in versions.agg(F.min("since"), F.max("since")).first())
    stretch = lambda c: F.greatest(F.floor((c - F.lit(low)) / F.lit((high - low) // buckets + 1)), F.lit(-1))
    versions = versions.withColumn("_stretch", stretch(F.col("since")))
    extremes = versions.groupBy("stock_code", "_stretch").agg(F.max("new_price").alias("_high"), F.min("new_price").alias("_low"))
    held = state.select("rowkey", "stock_code", F.col("last_price").alias("old_price"), (parse_state_time("timestamp") * 1_000_000).alias("_since"))
    held = held.filter((F.col("old_price") > 0) & finite("old_price") & F.col("_since").isNotNull()).withColumn("_own", stretch(F.col("_since")))
    move = lambda price: (F.col(price) - F.col("old_price")) / F.col("old_price")
    far = (F.col("_stretch") > F.col("_own")) & ((move("_high") >= least) | (move("_low") <= -least))
    next_far = held.join(extremes, "stock_code").filter(far).groupBy("rowkey").agg(F.min("_stretch").alias("_next"))
    looks = held.join(next_far, "rowkey", "left").withColumn("_stretch", F.explode(F.array_compact(F.array("_own", "_next"))))
    moved = looks.join(versions, ["stock_code", "_stretch"]).withColumn("move", move("new_price"))
    moved = moved.filter((F.col("since") > F.col("_since")) & (F.abs("move") >= least))
    first = moved.groupBy("rowkey", "stock_code", "old_price").agg(F.min(F.struct("since", "_id", "new_price", "move")).alias("_first"))
    return first.select("rowkey", "stock_code", "old_price", "_first.new_price", "_first.move", F.timestamp_micros("_first.since").alias("moved_at"))
