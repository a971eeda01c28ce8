"""Search for long passages that occur again anywhere in a collection of texts.

Every window of ``window`` units (bytes or words) has an anchor: the run of ``gram``
units in it with the lowest hash. Equal windows have equal anchors, so only stretches
around an anchor that occurs twice can hold a repeat, and all windows that may be equal meet
under one anchor. The steps are:

1. count anchors and keep, for each document, those that occur again;
2. cut out the stretch of each such anchor, and settle equal stretches by their digest,
   first within each document and then among all;
3. compare the remaining different stretches in the way that the caller names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstate.llm.stored import Scratch, stored

#: Different stretches under one anchor that are still compared in one shard.
ANCHOR_LIMIT = 10_000
SHARD_BYTES = 2_000_000
_POSITION_BITS = 28
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
KEY = ["doc_id", "version"]
RANGES = "doc_id long, version int, begin int, end int"


@dataclass(frozen=True)
class Units:
    """How texts are cut: window and anchor length, a number for each unit of a text, and its first byte and the one after it."""

    window: int
    gram: int
    codes: Callable[[bytes], np.ndarray]
    bounds: Callable[[bytes], tuple[np.ndarray, np.ndarray]]


def run_hashes(codes: np.ndarray, size: int, multiplier: int = 0) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` codes, from runs of doubling length."""
    base = _MULTIPLIERS[multiplier]
    power, width, done = base, 1, 0
    runs = codes.astype(np.uint64) * _MULTIPLIERS[1 - multiplier] + np.uint64(1)
    runs ^= runs >> np.uint64(29)
    total = None
    with np.errstate(over="ignore"):
        while True:
            if size & width:
                total = runs.copy() if total is None else total[: len(codes) - done - width + 1] * power + runs[done : len(codes) - width + 1]
                done += width
            if done == size:
                break
            runs = runs[: len(codes) - 2 * width + 1] * power + runs[width:]
            power = power * power
            width *= 2
        total = (total ^ (total >> np.uint64(31))) * _MULTIPLIERS[1]
    return total ^ (total >> np.uint64(32))


def anchors(codes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first window, last window) of each anchor of a text, in order; very long texts go block by block."""
    block = (1 << _POSITION_BITS) - window
    if len(codes) <= block:
        return _block_anchors(codes, window, gram)
    parts = []
    for start in range(0, len(codes) - window + 1, block):
        anchor, first, last = _block_anchors(codes[start : start + block + window - 1], window, gram)
        parts.append((anchor, first + start, last + start))
    return tuple(map(np.concatenate, zip(*parts)))


def _block_anchors(codes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(codes) - window + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    hashes = run_hashes(codes, gram)
    low = np.uint64((1 << _POSITION_BITS) - 1)
    ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    span, width = window - gram + 1, 1
    while 2 * width <= span:
        ranked = np.minimum(ranked[:-width], ranked[width:])
        width *= 2
    best = np.minimum(ranked[:n], ranked[span - width :][:n])
    first = np.flatnonzero(np.concatenate([[True], best[1:] != best[:-1]]))
    last = np.append(first[1:], n) - 1
    return hashes[(best[first] & low).astype(np.int64)].view(np.int64), first, last


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``version``, binary ``text`` and the input ``row``: rows share a key only if id and text are equal.

    A null id sorts before all others.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                       F.hash(text).alias("version"), text.cast("binary").alias("text"), F.struct(*docs.columns).alias("row"))


def repeated_ranges(spark: SparkSession, texts: DataFrame, units: Units, keep_first: bool,
                    compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Ranges (doc_id, version, begin, end) in units, covered by windows that occur again.

    With ``keep_first``, the earliest occurrence (by doc_id, then place) is left out.
    ``compare`` finds repeats among different stretches: it gets ``anchor``, doc_id, version, first, last,
    the bytes of each ``stretch`` and ``kinds``, the number of different stretches of its anchor. It
    returns ranges of the same form as the result.
    """
    window, gram = units.window, units.gram

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            each = [np.unique(anchors(units.codes(t), window, gram)[0], return_counts=True) for t in pdf["text"]]
            sizes = [len(x) for x, _ in each]
            yield pd.DataFrame({
                "doc_id": np.repeat(pdf["doc_id"].to_numpy(), sizes),
                "version": np.repeat(pdf["version"].to_numpy(), sizes),
                "anchor": np.concatenate([np.zeros(0, dtype=np.int64), *(x for x, _ in each)]),
                "twice": np.concatenate([np.zeros(0, dtype=bool), *(n > 1 for _, n in each)]),
            })

    texts = texts.select(*KEY, "text")
    counted, pieces_found = Scratch(spark, "repeats"), Scratch(spark, "repeats")
    thin = counted.stored(texts.mapInPandas(found, "doc_id long, version int, anchor long, twice boolean"))
    again = thin.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("inside")).filter("n > 1 or inside")
    wanted = thin.select(*KEY, "anchor").join(again.select("anchor"), "anchor").groupBy(*KEY).agg(F.collect_list("anchor").alias("wanted"))
    wanted = pieces_found.stored(wanted)
    counted.clear()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = _Columns()
        for pdf in batches:
            for doc_id, version, text, chosen in zip(pdf["doc_id"], pdf["version"], pdf["text"], pdf["wanted"]):
                starts, ends = units.bounds(text)
                anchor, first, last = anchors(units.codes(text), window, gram)
                kept = np.isin(anchor, chosen)
                anchor, first, last = anchor[kept], first[kept], last[kept]
                pieces = [text[a:b] for a, b in zip(starts[first].tolist(), ends[last + window - 1].tolist())]
                digests = list(map(xxhash.xxh3_128_digest, pieces))
                seen: dict[bytes, int] = {}
                earliest = np.fromiter((seen.setdefault(d, i) for i, d in enumerate(digests)), dtype=np.int64, count=len(digests))
                new = earliest == np.arange(len(digests))
                if not new.all():
                    settled = ~new
                    if not keep_first:
                        settled[earliest[~new]] = True
                    spans = np.array(merge_ranges(list(zip(first[settled].tolist(), (last[settled] + window).tolist()))))
                    rows.add(doc_id, version, np.zeros(len(spans), dtype=np.int64), spans[:, 0], spans[:, 1], [None] * len(spans), [None] * len(spans))
                    at = np.flatnonzero(new).tolist()
                    anchor, first, last = anchor[new], first[new], last[new]
                    digests, pieces = [digests[i] for i in at], [pieces[i] for i in at]
                rows.add(doc_id, version, anchor, first, last, digests, pieces)
                if rows.size >= 20_000:
                    yield rows.frame()
                    rows = _Columns()
        yield rows.frame()

    schema = "doc_id long, version int, anchor long, first int, last int, digest binary, stretch binary"
    cuts = pieces_found.stored(texts.join(wanted, KEY).mapInPandas(cut, schema))
    within = cuts.filter("digest is null").select(*KEY, F.col("first").alias("begin"), F.col("last").alias("end"))
    pieces = cuts.filter("digest is not null")
    place = F.struct("doc_id", "version", "first")
    classes = pieces.groupBy("anchor", "digest").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n"))
    classes = pieces_found.stored(classes)
    whole = pieces.select("anchor", "digest", *KEY, "first", "last").join(classes, ["anchor", "digest"])
    whole = whole.filter(place != F.col("earliest") if keep_first else F.col("n") > 1)
    ranges = within.unionByName(whole.select(*KEY, F.col("first").alias("begin"), (F.col("last") + window).alias("end")))

    variety = classes.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    first_places = classes.join(variety, "anchor").select("anchor", "digest", "earliest", "kinds")
    compared = pieces.join(first_places, ["anchor", "digest"]).filter(place == F.col("earliest")).filter("kinds > 1")
    compared = pieces_found.stored(compared.drop("earliest", "digest"))
    parts = [stored(spark, part.distinct(), "repeats") for part in (ranges, compare(compared))]
    pieces_found.clear()
    return parts[0].unionByName(parts[1])


def in_shards(pieces: DataFrame, label: list[str], compare: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Ranges that ``compare`` finds in shards of about ``SHARD_BYTES``; rows with one ``label`` share a shard."""
    total = pieces.agg(F.sum(F.length("stretch"))).first()[0] or 0
    shard = F.pmod(F.xxhash64(*label), F.lit(total // SHARD_BYTES + 1))
    return pieces.groupBy(shard.alias("shard")).applyInPandas(compare, RANGES)


def by_anchor(pieces: DataFrame, units: Units, keep_first: bool, compare: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Ranges from shards of whole anchors; for anchors with very many different stretches, single windows are counted instead."""
    few = in_shards(pieces.filter(F.col("kinds") <= ANCHOR_LIMIT), ["anchor"], compare)
    return few.unionByName(_by_window(pieces.filter(F.col("kinds") > ANCHOR_LIMIT), units, keep_first))


class _Columns:
    """Rows of many documents, gathered into one frame."""

    def __init__(self) -> None:
        self.keys: list[tuple[int, int, int]] = []
        self.numbers: list[np.ndarray] = []
        self.digests: list[bytes | None] = []
        self.stretches: list[bytes | None] = []
        self.size = 0

    def add(self, doc_id: int, version: int, anchor: np.ndarray, first: np.ndarray, last: np.ndarray, digests: list, stretches: list) -> None:
        self.keys.append((doc_id, version, len(anchor)))
        self.numbers.append(np.stack([anchor, first, last]))
        self.digests += digests
        self.stretches += stretches
        self.size += len(anchor)

    def frame(self) -> pd.DataFrame:
        ids, versions, sizes = np.array(self.keys, dtype=np.int64).reshape(-1, 3).T
        anchor, first, last = np.concatenate([np.zeros((3, 0), dtype=np.int64), *self.numbers], axis=1)
        return pd.DataFrame({"doc_id": np.repeat(ids, sizes), "version": np.repeat(versions, sizes), "anchor": anchor, "first": first,
                             "last": last, "digest": pd.Series(self.digests, dtype=object), "stretch": pd.Series(self.stretches, dtype=object)})


def _by_window(pieces: DataFrame, units: Units, keep_first: bool) -> DataFrame:
    """The same ranges for the stretches of very common anchors, from a count of every window's 128-bit hash."""
    window = units.window

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            codes = [units.codes(p) for p in pdf["stretch"]]
            sizes = [len(c) - window + 1 for c in codes]
            yield pd.DataFrame({
                "doc_id": np.repeat(pdf["doc_id"].to_numpy(), sizes),
                "version": np.repeat(pdf["version"].to_numpy(), sizes),
                "begin": np.concatenate([f + np.arange(n, dtype=np.int32) for f, n in zip(pdf["first"], sizes)]),
                "h1": np.concatenate([run_hashes(c, window).view(np.int64) for c in codes]),
                "h2": np.concatenate([run_hashes(c, window, 1).view(np.int64) for c in codes]),
            })

    rows = pieces.select(*KEY, "first", "stretch").mapInPandas(windows, "doc_id long, version int, begin int, h1 long, h2 long")
    place = F.struct(*KEY, "begin")
    counts = rows.groupBy("h1", "h2").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    hits = rows.join(counts, ["h1", "h2"])
    if keep_first:
        hits = hits.filter(place != F.col("earliest"))
    return hits.select(*KEY, "begin", (F.col("begin") + window).cast("int").alias("end"))


def covered(flags: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(begin, end) of the maximal stretches covered by the windows whose starts are flagged."""
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at
    new = np.concatenate([[True], np.diff(at) > window])
    return at[new], at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)] + window


def merge_ranges(ranges: list) -> list[tuple[int, int]]:
    """Sorted disjoint ranges that cover the given ones; touching ranges become one."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(ranges):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((begin, end))
    return out


def without_ranges(texts: DataFrame, ranges: DataFrame, units: Units, joint: bytes) -> DataFrame:
    """Each text's ``n_units``, ``n_removed``, ``n_spans`` and the binary ``kept`` text without the ranges, beside its ``row``."""
    spans = ranges.groupBy(*KEY).agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))

    @F.pandas_udf("n_units long, n_removed long, n_spans long, kept binary")
    def cut(text: pd.Series, marked: pd.Series) -> pd.DataFrame:
        out = []
        for t, r in zip(text, marked):
            starts, ends = units.bounds(t)
            gone = merge_ranges([(x["begin"], x["end"]) for x in r]) if r is not None else []
            if joint or gone:
                edges = [0, *(e for span in gone for e in span), len(starts)]
                kept = joint.join(joint.join(t[starts[a] : ends[b - 1]].split()) if joint else t[a:b] for a, b in zip(edges[::2], edges[1::2]) if a < b)
            else:
                kept = t
            out.append((len(starts), sum(b - a for a, b in gone), len(gone), kept))
        return pd.DataFrame(out, columns=["n_units", "n_removed", "n_spans", "kept"])

    return texts.join(spans, KEY, "left").withColumn("cut", cut("text", "ranges")).select("row", "doc_id", "cut.*")
