"""Connected components of a large graph of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstate.llm.stored import stored

EDGE_CHUNK = 200_000


def chunk_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stars that connect the same vertices as the edges (a, b): (vertex, least vertex of its tree)."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = flat[: len(a)], flat[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    inner = label != np.arange(len(nodes))
    return nodes[inner], nodes[label[inner]]


def _forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for pdf in batches:
        held.append(pdf)
        size += len(pdf)
        if size >= EDGE_CHUNK:
            a, b = chunk_forest(*(np.concatenate([h[c].to_numpy() for h in held]) for c in ("a", "b")))
            yield pd.DataFrame({"a": a, "b": b})
            held, size = [], 0
    if size:
        a, b = chunk_forest(*(np.concatenate([h[c].to_numpy() for h in held]) for c in ("a", "b")))
        yield pd.DataFrame({"a": a, "b": b})


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(vertex, component) of every vertex on an edge; ``component`` is its least connected vertex.

    ``edges`` has long columns ``a`` and ``b``. Each task first replaces the edges it
    holds, in chunks of bounded size, by stars over the same vertices. Then rounds of
    two contractions (every larger neighbour moves to the least vertex around, then
    every smaller one does) run until each component is one star. Both steps aggregate
    minima before they shuffle, so a vertex with very many links is no hot spot.
    """
    tree = stored(spark, edges.select("a", "b").mapInPandas(_forests, "a long, b long").distinct(), "components")
    while not _is_star(tree):
        both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.filter("a != b").distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        tree = stored(spark, smaller.unionByName(low.withColumnRenamed("low", "b")).distinct(), "components")
    roots = tree.select(F.col("b").alias("vertex")).distinct().withColumn("component", F.col("vertex"))
    return tree.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(roots)


def _is_star(tree: DataFrame) -> bool:
    """Whether no vertex has two parents and no parent has one."""
    seen = tree.select(F.col("a").alias("v"), F.lit(1).alias("child")).unionByName(
        tree.select(F.col("b").alias("v"), F.lit(None).cast("int").alias("child")).distinct()
    )
    odd = seen.groupBy("v").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return odd.isEmpty()
