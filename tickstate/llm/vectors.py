"""Near-duplicate embeddings by sorted passes over concatenated random hashes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstate.llm.components import components
from tickstate.llm.stored import stored
from tickstate.tables import read_table

#: Vectors in a block; each vector meets the rest of its block and the whole next one.
BLOCK = 1024
#: Share of the pairs just at the threshold that the passes together should find.
RECALL = 0.99
_TAIL = 64
_PART_BITS = 33


def prefix_bits(n_vectors: int) -> int:
    """Leading bits of a sort key that narrow evenly spread vectors down to less than a block."""
    return math.ceil(max(0.0, math.log2(max(n_vectors, 1) / BLOCK))) + 1


def passes_needed(bits: int, threshold: float, recall: float = RECALL) -> int:
    """Sorted passes needed for ``recall`` at the threshold.

    Two vectors meet in a pass when they agree on the first ``bits`` bits of their
    keys; each random bit agrees with a chance set by their angle.
    """
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet))) if meet < 1 else 1


def _sort_keys(batches: Iterator[pd.DataFrame], passes: int) -> Iterator[pd.DataFrame]:
    planes: dict[int, np.ndarray] = {}
    for pdf in batches:
        for dim, rows in pdf.groupby("dim"):
            if dim not in planes:
                planes[dim] = np.random.default_rng(int(dim)).standard_normal((dim, 64 * passes))
            signs = np.stack(rows["vector"].to_numpy()).astype(float) @ planes[dim] > 0
            keys = np.packbits(signs.reshape(len(rows), passes, 64), axis=2).view(">i8").astype("<i8")[:, :, 0]
            yield pd.DataFrame({
                "dim": dim,
                "pass_no": np.tile(np.arange(passes), len(rows)),
                "sort_key": keys.ravel(),
                "class_id": np.repeat(rows["class_id"].to_numpy(), passes),
            })


def _compare(threshold: float):
    """Links between the ``own`` vectors of a group and the later ones, and which own ones must look further."""

    def unit(rows: pd.DataFrame) -> np.ndarray:
        x = np.stack(rows["vector"].to_numpy()).astype(float)
        x /= np.abs(x).max(axis=1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"a": [], "b": [], "block": []}, dtype="int64")]
        for _, rows in group.groupby("dim"):
            rows = rows.sort_values("place")
            own = rows[rows["own"]]
            if own.empty:
                continue
            near = unit(own) @ unit(rows).T >= threshold
            near &= rows["place"].to_numpy()[None, :] > own["place"].to_numpy()[:, None]
            i, j = np.nonzero(near)
            a, b = own["class_id"].to_numpy()[i], rows["class_id"].to_numpy()[j]
            differ = a != b
            out.append(pd.DataFrame({"a": np.minimum(a, b)[differ], "b": np.maximum(a, b)[differ], "block": -1}))
            ahead = near[:, -_TAIL:].any(axis=1) | (own["prefix"] == rows["prefix"].iloc[-1]).to_numpy()
            last = own[ahead & bool(rows["last"].iloc[-1])]
            out.append(pd.DataFrame({"a": last["class_id"], "b": last["place"], "block": last["place"] // BLOCK}))
        return pd.concat(out)

    return compare


def close_vectors(spark: SparkSession, classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a < b) of ``class_id`` whose vectors have a cosine of ``threshold`` or more.

    Every pass sorts all vectors by other random bits and cuts the order into blocks. A vector is
    compared with the rest of its block and the next block. If that window ends among vectors that
    share its key prefix, or still finds links at its end, it goes on over twice as many blocks each
    time. So vectors with one prefix always meet, however many a dense group puts
    there, while each task holds two blocks.
    """
    bits = prefix_bits(classes.count())
    passes = passes_needed(bits, threshold)
    keys = classes.select("class_id", "dim", "vector").mapInPandas(
        lambda batches: _sort_keys(batches, passes), "dim int, pass_no int, sort_key long, class_id long"
    )
    order = ["dim", "pass_no", "sort_key", "class_id"]
    placed = keys.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    prefix = F.xxhash64("dim", "pass_no", F.shiftright("sort_key", 64 - bits))
    placed = stored(spark, placed.select("class_id", "at", prefix.alias("prefix")), "vectors")
    part = F.shiftright("at", _PART_BITS)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    before, starts = 0, []
    for row in sizes:
        starts.append((row["part"], before))
        before += row["n"]
    first = spark.createDataFrame(starts, "part long, first long")
    rows = placed.join(F.broadcast(first), part == F.col("part")).select(
        "class_id", "prefix", (F.col("first") + F.col("at").bitwiseAND(F.lit((1 << _PART_BITS) - 1))).alias("place")
    )
    rows = rows.withColumn("block", F.floor(F.col("place") / BLOCK)).join(classes.select("class_id", "dim", "vector"), "class_id")
    kind = "a long, b long, block long"
    group = ["source", "target"]
    near = rows.select("*", F.explode(F.array("block", F.col("block") - 1)).alias("source")).filter("source >= 0")
    near = near.withColumns({"target": F.col("source") + 1, "own": F.col("block") == F.col("source"), "last": F.col("block") > F.col("source")})
    found = stored(spark, near.groupBy(*group).applyInPandas(_compare(threshold), kind), "vectors")
    links, reach = found.filter("block < 0"), 2
    while not (active := found.filter("block >= 0")).isEmpty():
        ahead = active.select(F.col("b").alias("place"), F.col("block").alias("source"),
                              F.explode(F.sequence(F.col("block") + reach, F.col("block") + 2 * reach - 1)).alias("target"))
        own = ahead.join(rows.drop("block"), "place").withColumns({"own": F.lit(True), "last": F.lit(False)})
        others = ahead.select(*group).distinct().join(rows, F.col("target") == F.col("block")).drop("block").withColumns(
            {"own": F.lit(False), "last": F.col("target") == F.col("source") + 2 * reach - 1}
        )
        found = stored(spark, own.unionByName(others).groupBy(*group).applyInPandas(_compare(threshold), kind), "vectors")
        links, reach = links.unionByName(found.filter("block < 0")), 2 * reach
    return links.select("a", "b").distinct()


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.95) -> DataFrame:
    """One row per row of ``vectors``: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their cosine is at least ``threshold``. Equal vectors are compared
    once and count with their number. Vectors that are null, empty, zero or hold a null
    or non-finite component link with nothing, and vectors of different
    lengths do not link. ``component_id`` is the least id that links reach; ``kept`` marks its row.
    Repeated ids stay repeated. Other columns are not read.
    """
    value = F.col("vector")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("vector", F.when(usable, value))
    classes = rows.filter("vector is not null").groupBy("vector").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n"))
    classes = stored(spark, classes.withColumns({"dim": F.size("vector"), "class_id": F.monotonically_increasing_id()}), "vectors")
    links = stored(spark, close_vectors(spark, classes, threshold), "vectors")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sizes = classes.select(F.col("class_id").alias("b"), "n")
    counts = both.join(sizes, "b").groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("others"))
    linked = components(spark, links).withColumnRenamed("vertex", "class_id")
    known = classes.join(counts, "class_id", "left").join(linked, "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(least, "component").select(
        "vector", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id"
    )
    out = rows.join(known, "vector", "left")
    component = F.when(F.col("vector").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings whose cosine is 0.95 or more."""
    return near_duplicate_vectors(spark, read_table(spark, sf_dir, "embeddings", ["vec_id", "embedding"]))
