"""Sessionisation: split each client's activity at silences longer than a gap.

Sessions depend only on each client's distinct event times, so events are first
grouped per (client, time) with their count and item set; the previous time and the running session start are found with
sliced windows, so a client holding a large share of all rows is spread over
many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstate.operators.ordered import with_previous

MICROS = 1_000_000


def _start_times(times: DataFrame, key: str, gap_seconds: int, slice_seconds: int) -> DataFrame:
    """Add ``_start`` (micros) to rows with one distinct event time ``_t`` (micros) per key."""
    gap, width = gap_seconds * MICROS, slice_seconds * MICROS
    times = times.withColumn("_s", F.floor(F.col("_t") / width))
    paired = with_previous(times, [key], "_t", "_s")
    flagged = paired.withColumn("_new", F.col("prev__t").isNull() | (F.col("_t") - F.col("prev__t") > gap))
    start_so_far = F.max(F.when(F.col("_new"), F.col("_t"))).over(
        Window.partitionBy(key, "_s").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    )
    local = flagged.withColumn("_local", start_so_far)
    slices = flagged.groupBy(key, "_s").agg(F.max(F.when(F.col("_new"), F.col("_t"))).alias("_last_start"))
    slices = slices.withColumn("_carried", F.max("_last_start").over(
        Window.partitionBy(key).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ))
    out = local.join(slices.select(key, "_s", "_carried"), [key, "_s"])
    out = out.withColumn("_start", F.coalesce("_local", "_carried"))
    return out.drop("_s", "prev__t", "_new", "_local", "_carried")


def with_session_start(events: DataFrame, key: str = "source_ip", ts: str = "timestamp", gap_seconds: int = 1800,
                       slice_seconds: int = 3600) -> DataFrame:
    """Add ``session_start``: a session starts at a client's first event and after every
    silence longer than ``gap_seconds`` (a silence of exactly the gap continues it)."""
    times = events.select(key, F.unix_micros(ts).alias("_t")).distinct()
    starts = _start_times(times, key, gap_seconds, slice_seconds)
    out = events.withColumn("_t", F.unix_micros(ts)).join(starts, [key, "_t"])
    return out.withColumn("session_start", F.timestamp_micros("_start")).drop("_t", "_start")


def _tagged_times(events: DataFrame, key: str, ts: str, item: str, gap_seconds: int, slice_seconds: int) -> DataFrame:
    """One row per (key, distinct event time) with its event count, item set and session start.

    Events are grouped by time first, so the sessions never need joining back to them.
    """
    times = events.groupBy(key, F.unix_micros(ts).alias("_t")).agg(
        F.count(F.lit(1)).alias("_n"), F.collect_set(item).alias("_items")
    )
    return _start_times(times, key, gap_seconds, slice_seconds)


def _session_rows(events: DataFrame, key: str, ts: str, item: str, gap_seconds: int, slice_seconds: int) -> DataFrame:
    tagged = _tagged_times(events, key, ts, item, gap_seconds, slice_seconds)
    return tagged.select(key, "_start", "_t", "_n", F.posexplode_outer("_items").alias("_pos", "_item"))


def sessions(events: DataFrame, key: str = "source_ip", ts: str = "timestamp", item: str = "stock_code",
             gap_seconds: int = 1800, slice_seconds: int = 3600) -> DataFrame:
    """One row per session: start, end (last event), message count and distinct items."""
    rows = _session_rows(events, key, ts, item, gap_seconds, slice_seconds)
    out = rows.groupBy(key, "_start").agg(
        F.max("_t").alias("_end"), F.sum(F.when(F.coalesce(F.col("_pos"), F.lit(0)) == 0, F.col("_n"))).alias("messages"),
        F.count_distinct("_item").alias("symbols"),
    )
    return out.select(key, F.timestamp_micros("_start").alias("session_start"), F.timestamp_micros("_end").alias("session_end"),
                      "messages", "symbols")


def session_sets(events: DataFrame, key: str = "source_ip", ts: str = "timestamp", item: str = "stock_code",
                 gap_seconds: int = 1800, slice_seconds: int = 3600) -> DataFrame:
    """Like :func:`sessions`, but keeping the set of items so sessions can be merged later."""
    rows = _session_rows(events, key, ts, item, gap_seconds, slice_seconds)
    out = rows.groupBy(key, "_start").agg(
        F.max("_t").alias("_end"), F.sum(F.when(F.coalesce(F.col("_pos"), F.lit(0)) == 0, F.col("_n"))).alias("messages"),
        F.collect_set("_item").alias("items"),
    )
    return out.select(key, F.timestamp_micros("_start").alias("session_start"), F.timestamp_micros("_end").alias("session_end"),
                      "messages", "items")


def merge_session_sets(parts: DataFrame, key: str = "source_ip", gap_seconds: int = 1800) -> DataFrame:
    """Merge session pieces of the same client whose silence between them is at most the gap."""
    w = Window.partitionBy(key).orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("session_start") - F.unix_micros(prev_end)
    marked = parts.withColumn("_new", (prev_end.isNull() | (gap > gap_seconds * MICROS)).cast("int"))
    grouped = marked.withColumn("_group", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(key, "_group").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    ).drop("_group")


def slice_of(ts: str, gap_seconds: int) -> Column:
    """The beginning (microseconds) of the slice of time, as long as the gap, that ``ts`` lies in."""
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(gap_seconds * MICROS))


def activity_slices(events: DataFrame, key: str = "source_ip", ts: str = "timestamp", item: str = "stock_code", gap_seconds: int = 1800) -> DataFrame:
    """What each ``key`` did in each :func:`slice_of` time: first and last time (microseconds), number of events and the set of items.

    Events in one slice always share a session, so the busiest key is left with one row a slice.
    """
    times = events.select(key, slice_of(ts, gap_seconds).alias("_slice"), F.unix_micros(ts).alias("_t"), item)
    return times.groupBy(key, "_slice").agg(
        F.min("_t").alias("_from"), F.max("_t").alias("_to"), F.count(F.lit(1)).alias("_n"), F.collect_set(item).alias("_items"))


def with_session_bounds(slices: DataFrame, key: str = "source_ip", gap_seconds: int = 1800) -> DataFrame:
    """Add the first and last time (``_begins``, ``_ends``, microseconds) of its session to each of the :func:`activity_slices`.

    A slice may come in several rows.
    """
    in_order = Window.partitionBy(key).orderBy("_from", "_to")
    before = F.max("_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = slices.withColumn("_new", F.when(before.isNull() | (F.col("_from") - before > gap_seconds * MICROS), F.col("_from")))
    marked = marked.withColumn("_begins", F.max("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")
    return marked.withColumn("_ends", F.max("_to").over(Window.partitionBy(key, "_begins")))


def sessions_of_slices(slices: DataFrame, key: str = "source_ip") -> DataFrame:
    """One row per session: start, end, number of events and of distinct items, from slices :func:`with_session_bounds`."""
    items = slices.select(key, "_begins", "_ends", "_n", F.posexplode("_items").alias("_pos", "_item"))
    found = items.groupBy(key, "_begins", "_ends", "_item").agg(F.sum(F.when(F.col("_pos") == 0, F.col("_n")).otherwise(0)).alias("_n"))
    found = found.groupBy(key, "_begins", "_ends").agg(F.sum("_n").alias("messages"), F.count(F.lit(1)).alias("symbols"))
    return found.select(key, F.timestamp_micros("_begins").alias("session_start"), F.timestamp_micros("_ends").alias("session_end"), "messages", "symbols")


def visits(events: DataFrame, keys: tuple[str, ...] = ("source_ip", "stock_code"), ts: str = "timestamp", gap_seconds: int = 1800) -> DataFrame:
    """Unbroken interest of each combination of ``keys``: ``begins`` and ``ends`` in microseconds, both included.

    Events in the same slice of time as long as the gap always belong together, so they
    are merged first and the busiest key is left with one row a slice.
    """
    gap = gap_seconds * MICROS
    times = events.select(*keys, F.unix_micros(ts).alias("_t")).filter("_t is not null")
    pieces = times.groupBy(*keys, F.floor(F.col("_t") / gap).alias("_s")).agg(F.min("_t").alias("_from"), F.max("_t").alias("_to"))
    in_order = Window.partitionBy(*keys).orderBy("_s")
    before = F.lag("_to").over(in_order)
    pieces = pieces.withColumn("_new", F.when(before.isNull() | (F.col("_from") - before > gap), F.col("_from")))
    pieces = pieces.withColumn("begins", F.max("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return pieces.groupBy(*keys, "begins").agg(F.max("_to").alias("ends"))


def peak_overlap(spans: DataFrame, key: str, slice_seconds: int = 3600) -> DataFrame:
    """Per ``key``: how many spans there are, the most that share a moment, and the earliest such moment.

    Spans count up when they begin and down right after they end. Changes are dealt by key and slice of
    time once. Each slice is summed up by its total and its highest level, and a running
    total over the slices then finds the peak without comparing spans.
    """
    changes = spans.select(key, F.inline(F.array(
        F.struct(F.col("begins").alias("_t"), F.lit(1).alias("_change")), F.struct((F.col("ends") + 1).alias("_t"), F.lit(-1).alias("_change")),
    ))).withColumn("_slice", F.floor(F.col("_t") / (slice_seconds * MICROS))).repartition(key, "_slice")
    moments = changes.groupBy(key, "_slice", "_t").agg(F.sum("_change").alias("_change"), F.count_if(F.col("_change") > 0).alias("_begun"))
    level = F.sum("_change").over(Window.partitionBy(key, "_slice").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0))
    slices = moments.withColumn("_level", level).groupBy(key, "_slice").agg(
        F.sum("_change").alias("_sum"), F.sum("_begun").alias("_begun"), F.max(F.struct("_level", (-F.col("_t")).alias("_back"))).alias("_top"))
    before = F.sum("_sum").over(Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.withColumn("_peak", F.struct((F.coalesce(before, F.lit(0)) + F.col("_top._level")).alias("level"), F.col("_top._back").alias("back")))
    found = slices.groupBy(key).agg(F.sum("_begun").alias("visits"), F.max("_peak").alias("_peak"))
    return found.select(key, "visits", F.col("_peak.level").alias("peak"), F.timestamp_micros(-F.col("_peak.back")).alias("peak_at"))
