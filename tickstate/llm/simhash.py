"""Near-duplicate documents by SimHash fingerprints and shared blocks of bits."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstate.llm.components import components
from tickstate.llm.stored import stored
from tickstate.tables import read_table

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text
    of fewer than ``shingle`` words is one shingle. Repeated shingles count each time.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    grams = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(HASH_SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[at : at + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """:func:`text_fingerprint` of a string column, as a long."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return hashed(text.cast("binary"))


def close_fingerprints(prints: DataFrame, max_distance: int = 3, shared: int = 2) -> DataFrame:
    """Pairs (a < b) of the distinct longs in ``fingerprint`` that differ in at most ``max_distance`` bits.

    The 64 bits are cut into ``max_distance + shared`` blocks. Differing bits spoil at most
    ``max_distance`` of them, so a close pair agrees on ``shared`` whole blocks: every
    choice of that many blocks is a join key. The distance is verified inside the
    join, so only close pairs leave it.
    """
    blocks = max_distance + shared
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(cuts, cuts[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, shared)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bits")))
    rows = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    left, right = rows.withColumnRenamed("fingerprint", "a"), rows.withColumnRenamed("fingerprint", "b")
    near = F.expr(f"a < b AND bit_count(a ^ b) <= {max_distance}")
    joined = left.alias("l").join(right.alias("r"), F.expr("l.choice = r.choice AND l.bits = r.bits") & near)
    return joined.select("a", "b").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, its ``fingerprint`` (long) and its ``component_id``.

    ``component_id`` is the least id that links reach, where texts link when their
    fingerprints differ in at most ``max_distance`` bits. Documents with the same
    fingerprint are one vertex, so copies never multiply into pairs. Null and empty
    texts have fingerprint 0 and link like any other; repeated ids stay repeated; a
    null id never names a component unless all ids of it are null. Other columns are
    not read.
    """
    marked = stored(spark, docs.select(F.col(id_col), fingerprint(F.col(text_col), shingle).alias("fingerprint")), "simhash")
    classes = marked.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    linked = components(spark, close_fingerprints(classes.select("fingerprint"), max_distance))
    grouped = classes.join(linked.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.select("fingerprint", "component").join(least, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprint in hexadecimal and least linked doc_id."""
    found = near_duplicates(spark, read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
