"""Pack tokenized documents into sequences of a fixed length, cutting only what is longer than one.

Which document goes where depends only on lengths, and there are no more different lengths than
tokens in a sequence. So the packing is planned on the counts of the lengths, a table of bounded size,
and each document then finds its place by its rank among those of equal length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstate.llm.stored import stored
from tickstate.operators.ordered import rank_in_order
from tickstate.tables import read_table

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern and the special token that go with the vocabulary above.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
ROWS_PER_SLICE = 1 << 16


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def cut(n_tokens: int, capacity: int) -> np.ndarray:
    """Where the pieces of a document of ``n_tokens`` start: all are full but the first, which takes the rest."""
    return np.concatenate([[0], np.arange((n_tokens - 1) % capacity + 1, n_tokens, capacity)]).astype(np.int64)


def tokenized_pieces(docs: DataFrame, ranks_file: str, capacity: int = SEQUENCE_TOKENS, text_col: str = "text") -> DataFrame:
    """What there is to pack: ``doc_id, piece, start, length`` and ``ids``, little-endian 32-bit numbers.

    Every text gets an end token; null and empty texts consist of it alone. ``start`` counts the
    document's ids before the piece. Every row stands alone, so null and repeated ids are packed like
    others. The file must be readable under the same path by all executors.
    """

    @F.arrow_udf("array<struct<piece:int,start:long,length:long,ids:binary>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(ranks_file)
        for texts in batches:
            ends, found = [0], []
            for text in texts:
                ids = np.append(encoding.encode_to_numpy(text.as_py(), allowed_special="all"), END_TOKEN).astype("<u4")
                starts = cut(len(ids), capacity).tolist()
                found += [(i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
                ends.append(len(found))
            types = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
            columns = [pa.array([row[i] for row in found], type=kind) for i, kind in enumerate(types.values())]
            yield pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), pa.StructArray.from_arrays(columns, names=list(types)))

    return docs.select("doc_id", F.inline(pieces(F.coalesce(F.col(text_col), F.lit("")))))


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, given how many there are of each.

    At most two pieces longer than a third of a sequence share one, so these are matched greedily: the
    longest open piece takes the longest partner that fits, which pairs as many as possible. Shorter
    pieces, longest first, go where they leave the least room, or else open a sequence.

    Returns (length, first_rank, n, sequence, per_sequence, offset): pieces of the length with ranks from
    ``first_rank`` on fill the sequences from ``sequence`` on, ``per_sequence`` in each, from ``offset`` on.
    """
    left = {length: n for length, n in counts.items() if n}
    used: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    places, opened = [], 0

    def place(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        places.append((length, used[length], n, sequence, each, offset))
        used[length] += n
        left[length] -= n

    def fill(length: int, gap: int, sequences: tuple[int, int]) -> None:
        """Put pieces into equal gaps one sequence after the other, and note what room is left."""
        first, n_open = sequences
        each = gap // length
        full = min(n_open, left[length] // each)
        if full:
            place(length, full * each, first, each, capacity - gap)
            gaps[gap - each * length].append((first, full))
        if full < n_open and left[length]:
            rest = left[length]
            place(length, rest, first + full, rest, capacity - gap)
            gaps[gap - rest * length].append((first + full, 1))
            full += 1
        if full < n_open:
            gaps[gap].append((first + full, n_open - full))

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((p for p in large if left[p] and p + length <= capacity and (p != length or left[p] > 1)), None)
            n = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
            place(length, n, opened, 1, 0)
            if partner is not None:
                place(partner, n, opened, 1, length)
            gaps[capacity - length - (partner or 0)].append((opened, n))
            opened += n
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        for gap in range(length, capacity):
            while left[length] and gaps.get(gap):
                fill(length, gap, gaps[gap].pop())
        if left[length]:
            n = -(-left[length] // (capacity // length))
            fill(length, capacity, (opened, n))
            opened += n
    return places


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` that each goes into and its ``offset`` there.

    ``pieces`` is a stored table (it is read three times) with ``doc_id``, ``piece`` and ``length``, at most
    ``capacity``, and a ``ids_crc32`` that tells equal numbers apart. Other columns pass through. The
    driver sees one count per length. A common length is ranked in many slices.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = np.array(sorted(plan_packing(counts, capacity)) or np.zeros((0, 6)), dtype=np.int64)
    slices = 1 + sum(counts.values()) // ROWS_PER_SLICE
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slices)))
    ranked = rank_in_order(sliced, ["length"], ["doc_id", "piece", "ids_crc32"], "_slice")

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, firsts, _, sequences, each, offsets = places.T
        nth = rank.to_numpy() - 1
        at = np.searchsorted((lengths << 51) + firsts, (length.to_numpy() << 51) + nth, side="right") - 1
        nth = nth - firsts[at]
        return pd.DataFrame({"sequence_id": sequences[at] + nth // each[at], "offset": offsets[at] + nth % each[at] * lengths[at]})

    return ranked.withColumn("_place", place("length", "rank")).select(*pieces.columns, "_place.*")


def packed_sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from the output of the functions above.

    Returns ``sequence_id``, ``ids`` (little-endian 32-bit numbers) and ``documents``: doc_id and offset
    of each piece in it, so that attention can stop at their edges. Rows with equal ids and content are
    interchangeable.
    """
    key = ["doc_id", "piece", "ids_crc32"]
    nth = F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(0)))
    whole = pieces.withColumn("ids_crc32", F.crc32("ids")).withColumn("_nth", nth)
    where = placed.select(*key, "sequence_id", "offset").withColumn("_nth", nth)
    same = [whole[c].eqNullSafe(where[c]) for c in [*key, "_nth"]]
    rows = whole.join(where, same).select("sequence_id", F.struct("offset", whole["doc_id"], "ids").alias("_piece"))
    members = rows.groupBy("sequence_id").agg(F.sort_array(F.collect_list("_piece")).alias("_all"))
    joined = F.aggregate("_all", F.lit(b""), lambda acc, p: F.concat(acc, p["ids"]))
    return members.select("sequence_id", joined.alias("ids"), F.transform("_all", lambda p: F.struct(p["doc_id"], p["offset"])).alias("documents"))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of the folder's documents lies in sequences of 2,048 tokens, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    pieces = tokenized_pieces(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), path)
    return place_pieces(stored(spark, pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))
