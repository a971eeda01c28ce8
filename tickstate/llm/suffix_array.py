"""Suffix arrays by induced sorting, and removal of passages that an earlier text already holds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstate.llm.repeats import Units, by_anchor, covered, keyed, repeated_ranges, without_ranges
from tickstate.tables import read_table

MIN_BYTES = 100
GRAM_BYTES = 20


def _induce(text: np.ndarray, smaller: np.ndarray, starts: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, induced from the leftmost-smaller ``seeds`` in their order.

    A forward pass over the buckets places the suffixes larger than their successor, a
    backward pass the smaller ones. All suffixes a bucket induces at once are placed together; a
    bucket is visited again while it induces suffixes of its own.
    """
    order = np.full(len(text), -1, dtype=np.int64)
    ends = starts[1:]
    seeds_by = np.searchsorted(text[seeds], np.arange(len(ends) + 1)) if len(seeds) else np.zeros(len(ends) + 1, dtype=np.int64)
    heads = starts[:-1].copy()

    def place(found: np.ndarray, want_smaller: bool) -> None:
        before = found[found > 0] - 1
        before = before[smaller[before] == want_smaller]
        if not len(before):
            return
        symbols = text[before]
        by = np.argsort(symbols, kind="stable")
        before, symbols = before[by], symbols[by]
        new = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
        sizes = np.diff(np.append(new, len(before)))
        within = np.arange(len(before)) - np.repeat(new, sizes)
        if want_smaller:
            order[np.repeat(tails[symbols[new]], sizes) - 1 - within] = before
            tails[symbols[new]] -= sizes
        else:
            order[np.repeat(heads[symbols[new]], sizes) + within] = before
            heads[symbols[new]] += sizes

    used = np.flatnonzero(np.diff(starts))
    place(np.array([len(text)]), False)
    for c in used:
        done = starts[c]
        while done < heads[c]:
            done, upto = heads[c], slice(done, heads[c])
            place(order[upto], False)
        place(seeds[seeds_by[c] : seeds_by[c + 1]], False)
    tails = ends.copy()
    for c in used[::-1]:
        done = ends[c]
        while done > tails[c]:
            done, upto = tails[c], slice(tails[c], done)
            place(order[upto][::-1], True)
        place(order[starts[c] : heads[c]][::-1], True)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a byte array in order; the end of the text sorts before every byte.

    Suffixes are smaller or larger than their successor. The leftmost smaller ones of
    each run are sorted first: by the substrings between them, then by doubling the
    length of the named sequence of these substrings. They induce the order of the rest.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    change = np.flatnonzero(text[1:] != text[:-1])
    run_end = np.repeat(np.append(change, n - 1), np.diff(np.concatenate([[-1], change, [n - 1]])))
    smaller = np.zeros(n, dtype=bool)
    inner = run_end < n - 1
    smaller[inner] = text[run_end[inner]] < text[run_end[inner] + 1]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=256))])
    if not len(leftmost):
        return _induce(text, smaller, starts, leftmost)
    by_first = leftmost[np.argsort(text[leftmost], kind="stable")]
    rough = _induce(text, smaller, starts, by_first)
    is_left = np.zeros(n, dtype=bool)
    is_left[leftmost] = True
    by_substring = rough[is_left[rough]]
    number = np.zeros(n, dtype=np.int64)
    number[leftmost] = np.arange(len(leftmost))
    by_name = number[by_substring]
    names = np.zeros(len(leftmost), dtype=np.int64)
    names[by_name] = np.cumsum(np.append(True, ~_same_substrings(text, leftmost, by_name)))
    return _induce(text, smaller, starts, leftmost[_sort_names(names, by_name)])


def _next_eight(text: np.ndarray, room: int) -> np.ndarray:
    """The eight bytes from each place on as one number, first byte lowest; zeros follow the text for ``room`` more places."""
    padded = np.concatenate([text, np.zeros(room + 8, dtype=np.uint8)])
    return np.lib.stride_tricks.as_strided(padded, (len(text) + room, 8), (1, 1)).copy().view("<u8")[:, 0]


def _same_substrings(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each substring between leftmost-smaller suffixes equals the one before it in ``order``."""
    ends = np.append(leftmost[1:] + 1, len(text))
    a, b = order[:-1], order[1:]
    size = ends[a] - leftmost[a]
    same = (size == ends[b] - leftmost[b]) & (a != len(leftmost) - 1) & (b != len(leftmost) - 1)
    eight = _next_eight(text, 0)
    open_pairs, step = np.flatnonzero(same), 0
    while len(open_pairs):
        differ = eight[leftmost[a[open_pairs]] + step] ^ eight[leftmost[b[open_pairs]] + step]
        beyond = 8 * np.maximum(step + 8 - size[open_pairs], 0)
        equal = differ << beyond.astype(np.uint64) == 0
        same[open_pairs[~equal]] = False
        step += 8
        open_pairs = open_pairs[equal & (size[open_pairs] > step)]
    return same


def _sort_names(names: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a sequence of names, from their ``order`` by first name alone.

    Suffixes still equal are sorted again at twice the length, within the places that they hold.
    """
    order, rank, width = order.copy(), np.empty(len(names), dtype=np.int64), 1
    places, key = np.arange(len(names)), names[order]
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        begin = np.flatnonzero(new)
        rank[order[places]] = np.repeat(places[begin], np.diff(np.append(begin, len(places)))) + 1
        places = places[~(new & np.append(new[1:], True))]
        if not len(places):
            return order
        tied = order[places]
        after = tied + width
        inside = after < len(rank)
        key = rank[tied] * (len(rank) + 1)
        key[inside] += rank[after[inside]]
        by = np.argsort(key)
        order[places], key = tied[by], key[by]
        width *= 2


def permuted_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """In text order: how many bytes each suffix shares with the one before it in ``order``, the order of all suffixes.

    If the same byte comes before both, the pair one place earlier are neighbours too and share
    one byte more. So only the other suffixes are compared, and their shared lengths add up to
    no more than about n log n.
    """
    n = len(text)
    previous = np.full(n, -1, dtype=np.int64)
    previous[order[1:]] = order[:-1]
    derived = np.zeros(n, dtype=bool)
    derived[1:] = (previous[1:] > 0) & (text[:-1] == text[previous[1:] - 1])
    shared = np.zeros(n, dtype=np.int64)
    eight = _next_eight(text, 0)
    at, step = np.flatnonzero(~derived & (previous >= 0)), 0
    room = n - np.maximum(np.arange(n), previous)
    while len(at):
        differ = eight[at + step] ^ eight[previous[at] + step]
        part = differ != 0
        lowest = differ[part] & (~differ[part] + np.uint64(1))
        shared[at[part]] = step + (np.log2(lowest.astype(float)).astype(np.int64) >> 3)
        at, step = at[~part], step + 8
        shared[at] = step
        at = at[room[at] > step]
    shared = np.minimum(shared, room)
    source = np.maximum.accumulate(np.where(derived, 0, np.arange(n)))
    return shared[source] - (np.arange(n) - source)


def later_copies(group: pd.DataFrame) -> pd.DataFrame:
    """Ranges of a shard's stretches that another place before them in the collection holds too."""
    group = group.sort_values(["doc_id", "version", "first"])
    pieces = group["stretch"].to_list()
    sizes = np.array([len(p) for p in pieces])
    text = np.frombuffer(b"\0".join(pieces), dtype=np.uint8)
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    starts = np.zeros(len(text), dtype=bool)
    for a, size in zip(offsets.tolist(), sizes.tolist()):
        starts[a : a + size - MIN_BYTES + 1] = True
    order = suffix_array(text)
    shared = permuted_prefixes(text, order)[order]
    wanted = np.flatnonzero(starts[order])
    between = np.minimum.reduceat(shared[: wanted[-1] + 1], wanted[:-1] + 1) if len(wanted) > 1 else shared[:0]
    order = order[wanted]
    new = np.flatnonzero(np.append(True, between < MIN_BYTES))
    earliest = np.repeat(np.minimum.reduceat(order, new), np.diff(np.append(new, len(order))))
    later = np.zeros(len(text), dtype=bool)
    later[order[order != earliest]] = True
    begin, end = covered(later, MIN_BYTES)
    piece = np.searchsorted(offsets, begin, side="right") - 1
    shift = group["first"].to_numpy()[piece] - offsets[piece]
    return pd.DataFrame({"doc_id": group["doc_id"].to_numpy()[piece], "version": group["version"].to_numpy()[piece],
                         "begin": begin + shift, "end": end + shift})


def byte_codes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, dtype=np.uint8)


def byte_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    at = np.arange(len(text) + 1)
    return at[:-1], at[1:]


BYTES = Units(MIN_BYTES, GRAM_BYTES, byte_codes, byte_bounds)


def drop_repeated_bytes(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the bytes that a 100-byte string covers which also starts earlier.

    Returns the input ``row``, ``doc_id``, ``n_units`` (bytes), ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (binary: a cut can fall inside a character). Earlier means a smaller id, or an earlier start
    in the same document. Null texts are empty. Rows that are equal in id and text count as one
    document and each come back; other rows with one id are ordered by a hash of the
    text. A null id comes back as the least long. Other columns stay in ``row``.
    """
    texts = keyed(docs, id_col, text_col)
    ranges = repeated_ranges(spark, texts, BYTES, True, lambda pieces: by_anchor(pieces, BYTES, True, later_copies))
    return without_ranges(texts, ranges, BYTES, b"")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once bytes repeated from earlier text are gone."""
    found = drop_repeated_bytes(spark, read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
