"""Removal of word passages that occur more than once, by suffix trees over groups of suffixes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstate.llm.repeats import KEY, Units, in_shards, keyed, repeated_ranges, run_hashes, without_ranges
from tickstate.llm.stored import stored
from tickstate.tables import read_table

MIN_WORDS = 35
GRAM_WORDS = 6
#: Different stretches, or suffixes, that one label may bring into a tree.
GROUP_SIZE = 10_000
#: Lengths of the prefixes that tell suffixes apart where a label has more.
PREFIX_WORDS = (4, 8, 16, MIN_WORDS)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_codes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    space = np.concatenate([[True], _SPACE[np.frombuffer(text, dtype=np.uint8)], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


WORDS = Units(MIN_WORDS, GRAM_WORDS, word_codes, word_bounds)


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leaves of the suffix tree of numbered words from left to right, and how many words each shares with the one before.

    The last word must occur once. Suffixes are ranked by their first word, then by
    twice as many words each time; the ranks of all lengths then give the shared lengths.
    """
    n = len(words)
    ranks, width = [np.unique(words, return_inverse=True)[1]], 1
    while ranks[-1].max() < n - 1:
        key = ranks[-1] * (n + 1)
        key[:-width] += ranks[-1][width:] + 1
        ranks.append(np.unique(key, return_inverse=True)[1])
        width *= 2
    order = np.argsort(ranks[-1])
    a, b = order[:-1].copy(), order[1:].copy()
    for rank in reversed(ranks):
        same = rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)]
        a[same] += width
        b[same] += width
        width //= 2
    return order, np.append(0, a - order[:-1])


def deep_nodes(shared: np.ndarray, depth: int) -> list[tuple[int, int, int]]:
    """(words, first leaf, leaf after the last) of the internal nodes with at least ``depth`` words, every node before those above it."""
    nodes, open_nodes, previous = [], [], -1
    deep = np.flatnonzero(shared >= depth)
    for leaf, words in zip(deep.tolist(), shared[deep].tolist()):
        if leaf != previous + 1:
            nodes += [(w, first, previous + 1) for w, first in reversed(open_nodes)]
            open_nodes = []
        first = leaf - 1
        while open_nodes and open_nodes[-1][0] > words:
            above, first = open_nodes.pop()
            nodes.append((above, first, leaf))
        if not open_nodes or open_nodes[-1][0] < words:
            open_nodes.append((words, first))
        previous = leaf
    return nodes + [(w, first, previous + 1) for w, first in reversed(open_nodes)]


def maximal_repeats(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, length) of each place's longest maximal repeat of ``depth`` words or more.

    A deep internal node is a repeat that no further word extends at all its places. It is maximal if
    the words before its places differ as well.
    """
    order, shared = sorted_suffixes(words)
    before = words[order - 1]
    changes = np.cumsum(np.append(0, before[1:] != before[:-1]))
    length = np.zeros(len(words), dtype=np.int64)
    for size, first, end in reversed(deep_nodes(shared, depth)):
        if changes[end - 1] > changes[first]:
            length[first:end] = size
    found = np.flatnonzero(length)
    return order[found], length[found]


def repeated_passages(group: pd.DataFrame) -> pd.DataFrame:
    """Ranges of a group's stretches covered by maximal repeats of ``MIN_WORDS`` words or more."""
    pieces = [p.split() for p in group["stretch"]]
    sizes = np.array([len(p) for p in pieces])
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    number: dict[bytes, int] = {}
    words = np.arange(-1, -1 - sizes.sum() - len(sizes), -1)
    inside = np.ones(len(words), dtype=bool)
    inside[offsets + sizes] = False
    words[inside] = np.fromiter((number.setdefault(w, len(number)) for w in chain(*pieces)), dtype=np.int64, count=sizes.sum())
    start, length = maximal_repeats(words, MIN_WORDS)
    depth = np.cumsum(np.bincount(start, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1))
    edges = np.diff(np.append(0, depth > 0).astype(np.int8))
    begin, end = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
    piece = np.searchsorted(offsets, begin, side="right") - 1
    shift = group["first"].to_numpy()[piece] - offsets[piece]
    return pd.DataFrame({"doc_id": group["doc_id"].to_numpy()[piece], "version": group["version"].to_numpy()[piece],
                         "begin": begin + shift, "end": end + shift})


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every suffix of the stretches by its first ``MIN_WORDS`` words, with a hash of each prefix that may name its group."""
    for pdf in batches:
        for doc_id, version, first, stretch in zip(pdf["doc_id"], pdf["version"], pdf["first"], pdf["stretch"]):
            codes, (starts, ends) = word_codes(stretch), word_bounds(stretch)
            n = len(codes) - MIN_WORDS + 1
            prefixes = {f"prefix_{k}": run_hashes(codes, k)[:n].view(np.int64) for k in PREFIX_WORDS}
            yield pd.DataFrame({"doc_id": doc_id, "version": version, "first": first + np.arange(n), **prefixes,
                                "check": run_hashes(codes, MIN_WORDS, 1).view(np.int64),
                                "stretch": [stretch[a:b] for a, b in zip(starts[:n].tolist(), ends[MIN_WORDS - 1 :].tolist())]})


def passages_by_subtree(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    """Repeated ranges of different stretches, from one suffix tree for each group that fits in memory.

    Stretches around one rare run of words form a group. Where a run has more than ``GROUP_SIZE`` different stretches,
    their suffixes are told apart by their own first words, by more of them until each group is small enough. A group that
    is still larger at ``MIN_WORDS`` words is a single deep node, so all its suffixes are repeats.
    """
    common = pieces.filter(F.col("kinds") > GROUP_SIZE).select(*KEY, "first", "stretch")
    found = in_shards(pieces.filter(F.col("kinds") <= GROUP_SIZE), ["anchor"], repeated_passages)
    if common.isEmpty():
        return found
    schema = ", ".join(["doc_id long, version int, first int", *(f"prefix_{k} long" for k in PREFIX_WORDS), "check long, stretch binary"])
    suffixes = stored(spark, common.mapInPandas(_suffixes, schema), "repeats")
    for k in PREFIX_WORDS:
        prefix = [f"prefix_{k}"] + ["check"] * (k == MIN_WORDS)
        large = suffixes.groupBy(*prefix).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > GROUP_SIZE).drop("n")
        found = found.unionByName(in_shards(suffixes.join(large, prefix, "left_anti"), prefix, repeated_passages))
        suffixes = stored(spark, suffixes.join(large, prefix, "left_semi"), "repeats")
    return found.unionByName(suffixes.select(*KEY, F.col("first").alias("begin"), (F.col("first") + MIN_WORDS).alias("end")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the words of every passage of 35 words that also occurs elsewhere.

    Returns the input ``row``, ``doc_id``, ``n_units`` (words), ``n_removed``, ``n_spans`` and ``kept`` (binary, words joined by
    one space). Every occurrence goes, in one document or several. Words are runs of anything
    but ASCII white space, unchanged. Null texts have none. A repeated row is another
    document, so its passages occur twice. A null id comes back as the least long. Other
    columns stay in ``row``.
    """
    texts = keyed(docs, id_col, text_col)
    ranges = repeated_ranges(spark, texts, WORDS, False, lambda pieces: passages_by_subtree(spark, pieces))
    return without_ranges(texts, ranges, WORDS, b" ")


def documents_without_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once repeated passages of 35 words are gone."""
    found = drop_repeated_passages(spark, read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
