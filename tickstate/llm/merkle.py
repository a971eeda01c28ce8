"""A Merkle manifest: one digest for a whole dataset, and for each document a proof that it belongs.

Each language has a tree over its documents, in order of their ids; the trees' roots are the leaves of
one more tree. A tree is cut into aligned blocks of leaves. Every block hashes its own part; then blocks
exchange digests like a butterfly: in each round, blocks of neighbouring subtrees tell each other
their subtree's digest, and each hashes the common ancestor itself. After the last round every block
holds the root and all digests beside its path, so nothing has to be sent back down.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickstate.llm.stored import stored
from tickstate.tables import read_table

FANOUT = 2
#: Levels of the tree that one block hashes: 8,192 leaves at a fanout of two.
BLOCK_LEVELS = 13
LEAF_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(*fields: Column | str) -> Column:
    """SHA-256 of the fields in turn: ``-`` for null, else the UTF-8 length, a colon and the value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and the digests beside its path lead to."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def with_positions(spark: SparkSession, leaves: DataFrame, order: list[str], block_leaves: int) -> DataFrame:
    """A stored copy of ``leaves`` with their ``block``, their ``place`` in it and the ``last`` block of their ``tree``.

    Leaves ascend by ``order`` within a tree, nulls first. They are sorted over all tasks by ranges, so a
    tree that holds most rows is spread out, and each range is counted from the sizes of those before it.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = stored(spark, ranged.withColumn("_row", F.monotonically_increasing_id()), "merkle_leaves")
    numbered = numbered.withColumn("_range", F.shiftright("_row", 33))
    runs = numbered.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    runs = runs.withColumns({
        "_before": F.sum("_n").over(Window.partitionBy("tree").orderBy("_range")) - F.col("_n"),
        "_all": F.sum("_n").over(Window.partitionBy("tree")),
    })
    at = F.col("_row") - F.col("_first") + F.col("_before")
    return numbered.join(runs, ["tree", "_range"]).select(
        *leaves.columns, F.floor(at / block_leaves).alias("block"), (at % block_leaves).alias("place"),
        F.floor((F.col("_all") - 1) / block_leaves).alias("last"),
    )


def subtree(digests: list[str], fanout: int, levels: int | None) -> tuple[str, list[pa.Array]]:
    """The digest above ``digests``, and level by level what lies left and right of each one's path.

    Without ``levels`` the digests are a whole tree, which ends at its root.
    """
    places, nodes, sides = np.arange(len(digests)), digests, []
    while len(nodes) > 1 if levels is None else len(sides) < levels:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        left = pa.array(["".join(run[:i]) for run in runs for i in range(len(run))])
        right = pa.array(["".join(run[i + 1 :]) for run in runs for i in range(len(run))])
        above = pa.array(places // fanout ** len(sides))
        sides.append(pa.StructArray.from_arrays([left.take(above), right.take(above)], names=["left", "right"]))
        nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
    return nodes[0], sides


def block_digests(placed: DataFrame, fanout: int, levels: int) -> DataFrame:
    """The digest of every block of leaves: ``tree, block, last, node``."""

    def digest(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        node, _ = subtree(rows["leaf"].to_pylist(), fanout, levels if rows["last"][0].as_py() else None)
        return rows.slice(0, 1).select(["tree", "block", "last"]).append_column("node", pa.array([node]))

    rows = placed.select("tree", "block", "last", "place", "leaf")
    return rows.groupBy("tree", "block").applyInArrow(digest, "tree string, block long, last long, node string")


def exchange(spark: SparkSession, blocks: DataFrame, fanout: int) -> DataFrame:
    """Per (tree, block) the tree's ``root`` and ``upper``, the proof from the block's digest to it.

    Round by round, aligned groups of neighbouring subtrees swap digests: each block asks one block of
    every other subtree, and hashes their common ancestor itself. Where the last subtree is short,
    the questions are dealt over the blocks that it has.
    """
    state = stored(spark, blocks.withColumn("upper", F.array().cast(PROOF)), "merkle_round")
    most = state.agg(F.max("last")).first()[0] or 0
    span = 1
    while span <= most:
        mine = F.floor(F.col("block") / span) % fanout
        start = (F.floor(F.col("block") / span) - mine + F.col("_child")) * span
        others = state.select("tree", "block", "last", F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("_child"))
        others = others.filter((F.col("_child") != mine) & (start <= F.col("last")))
        present = F.least(F.lit(span), F.col("last") - start + 1)
        asked = others.select("tree", F.col("block").alias("_asks"), "_child", (F.col("_child") < mine).alias("_is_left"),
                              (start + F.col("block") % span % present).alias("block"))
        told = asked.join(state.select("tree", "block", "node"), ["tree", "block"])
        side = lambda is_left: F.array_join(F.sort_array(F.collect_list(
            F.when(F.col("_is_left") == is_left, F.struct("_child", "node"))))["node"], "")
        beside = told.groupBy("tree", F.col("_asks").alias("block")).agg(side(True).alias("left"), side(False).alias("right"))
        level = F.struct(F.coalesce("left", F.lit("")).alias("left"), F.coalesce("right", F.lit("")).alias("right"))
        grows = F.col("last") >= span
        state = stored(spark, state.join(beside, ["tree", "block"], "left").select(
            "tree", "block", "last",
            F.when(grows, F.sha2(F.concat(level["left"], "node", level["right"]), 256)).otherwise(F.col("node")).alias("node"),
            F.when(grows, F.concat("upper", F.array(level))).otherwise(F.col("upper")).alias("upper"),
        ), "merkle_round")
        span *= fanout
    return state.select("tree", "block", F.col("node").alias("root"), "upper")


def with_proofs(placed: DataFrame, tops: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``placed`` leaves with the whole ``proof`` of each and all columns of their block's row in ``tops``."""
    kept = [c for c in placed.columns if c not in ("block", "place", "last")]
    added = [c for c in tops.columns if c not in ("tree", "block", "upper")]

    def prove(leaves: pa.Table, top: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        n = len(leaves)
        _, sides = subtree(leaves["leaf"].to_pylist(), fanout, levels if leaves["last"][0].as_py() else None)
        upper = top["upper"].combine_chunks().flatten()
        below, height = n * len(sides), len(sides) + len(upper)
        steps = np.arange(height)
        at = np.where(steps < len(sides), steps * n + np.arange(n)[:, None], below + steps - len(sides))
        flat = pa.concat_arrays([*(s.cast(upper.type) for s in sides), upper]).take(pa.array(at.ravel()))
        proof = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * height, type=pa.int32()), flat)
        out = leaves.select(kept)
        for c in added:
            out = out.append_column(c, pa.array([top[c][0].as_py()] * n, type=top.schema.field(c).type))
        return out.append_column("proof", proof)

    schema = StructType([*(placed.schema[c] for c in kept), *(tops.schema[c] for c in added), StructField("proof", tops.schema["upper"].dataType)])
    return placed.groupBy("tree", "block").cogroup(tops.groupBy("tree", "block")).applyInArrow(prove, schema)


def merkle_manifest(spark: SparkSession, leaves: DataFrame, fanout: int = FANOUT, levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` with the ``subroot`` of their group's tree, the ``root`` of all and the ``proof`` that leads there.

    ``leaves`` holds ``group`` (text), ``doc_id``, ``leaf`` (a digest in hex) and any other columns but those named
    here. A group's leaves ascend by id, then digest, nulls first; groups ascend by their UTF-8 bytes, null
    first. :func:`fold` recomputes the root from a leaf and its proof. No leaves, no rows.
    """
    size = fanout**levels
    # A key that is never null and sorts like the group.
    keyed = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "group"), F.lit("-")))
    placed = with_positions(spark, keyed, ["doc_id", "leaf"], size)
    tops = exchange(spark, block_digests(placed, fanout, levels), fanout)
    subroots = tops.filter("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("leaf"))
    groups = with_positions(spark, subroots, ["of"], size)
    proven = with_proofs(groups, exchange(spark, block_digests(groups, fanout, levels), fanout), fanout, levels)
    proven = stored(spark, proven.select(F.col("of").alias("tree"), F.col("leaf").alias("subroot"), "root", "proof"), "merkle_groups")
    whole = tops.drop("root").join(proven, "tree").withColumn("upper", F.concat("upper", "proof")).drop("proof")
    return with_proofs(placed, whole, fanout, levels).drop("tree")


def verified_manifest(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The manifest of ``docs``, and whether it notices that a seventh of them changed.

    A document counts as changed, by one in ``n_chars``, where 7 divides the CRC-32 of its decimal id. ``root``
    and the proofs are of the unchanged documents; ``folded_root`` is recomputed from what a reader would hold.
    Null fields have a leaf like others; a null ``n_chars`` cannot change, and null ids count as unchanged.
    """
    fields = {c: F.col(c) for c in LEAF_FIELDS}
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    other = leaf_digest(*(fields | {"n_chars": F.col("n_chars") + 1}).values())
    leaves = docs.select("doc_id", F.col("lang").alias("group"), leaf_digest(*fields.values()).alias("leaf"), F.when(changed, other).alias("held"))
    proven = merkle_manifest(spark, stored(spark, leaves, "merkle_digests"))
    beside = F.array_join(F.transform("proof", lambda level: F.concat(level["left"], level["right"])), "")
    found = proven.withColumn("folded_root", fold(F.coalesce("held", "leaf"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A verified Merkle manifest of the folder's documents, one tree per language."""
    return verified_manifest(spark, read_table(spark, sf_dir, "documents", LEAF_FIELDS))
