"""Toxicity: maximum-scoring segments of word log-odds, calibrated by extreme-value statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstate.llm.stored import stored
from tickstate.tables import read_table

#: Labelled texts used to fit the model: at most this many, chosen by a hash of their id.
FIT_ROWS = 20_000
#: A word form or word beginning needs this many occurrences to have odds of its own.
MIN_COUNT = 10
#: Weight of the prior as a share of all counted words.
PRIOR_SHARE = 0.01
MIN_Z = 3.0
#: Smaller log-odds tell topics and languages apart rather than toxic words.
MIN_ODDS = 2.0
DRIFT = 0.1
STEMS = (7, 6, 5, 4)
PREDICT_AT = 0.3
_WORD = regex.compile(r"[^\W_]+")
_CACHED = 300_000


def features(word: str) -> list[str]:
    """The word itself, then its beginnings from long to short (marked by ``*``)."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


class WordScores(dict):
    """Word scores, looked up by the most specific known feature; unknown words score ``-DRIFT``."""

    def __init__(self, odds: dict[str, float]):
        super().__init__()
        self.odds = odds

    def __missing__(self, word: str) -> float:
        score = next((self.odds[f] for f in features(word) if f in self.odds), 0.0) - DRIFT
        if len(self) < _CACHED:
            self[word] = score
        return score


@dataclass
class ToxicityModel:
    """Word log-odds with the constants that turn segment scores into expected chance counts and probabilities."""

    odds: dict[str, float] = field(default_factory=dict)
    scale: float = 1.0
    log_k: float = 0.0
    intercept: float = -20.0
    slope: float = 0.0

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.intercept + self.slope * np.asarray(evidence), -30, 30)))


def log_odds(counts: pd.DataFrame) -> dict[str, float]:
    """Log-odds of each feature in toxic against clean text, under a Dirichlet prior of all text.

    ``counts`` has columns feature, toxic and clean. Odds that are smaller than ``MIN_ODDS``
    or within ``MIN_Z`` standard deviations of zero are set to zero.
    """
    toxic, clean = counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float)
    n_toxic, n_clean = max(toxic.sum(), 1.0), max(clean.sum(), 1.0)
    prior = PRIOR_SHARE * (toxic + clean)
    a, b, weight = toxic + prior, clean + prior, prior.sum()
    delta = np.log(a / np.maximum(n_toxic + weight - a, 0.5)) - np.log(b / np.maximum(n_clean + weight - b, 0.5))
    sure = np.abs(delta) >= np.maximum(MIN_ODDS, MIN_Z * np.sqrt(1 / a + 1 / b))
    return dict(zip(counts["feature"], np.where(sure, delta, 0.0).tolist()))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score), in linear time.

    Only positive scores can start or end one, so the scan steps from one positive
    score to the next. Each open segment keeps the running total before and after it;
    a later segment takes in earlier ones while that raises the total.
    """
    positive = np.flatnonzero(scores > 0)
    if not len(positive):
        return []
    total = np.concatenate([[0.0], np.cumsum(scores)])
    left: list[float] = []
    right: list[float] = []
    spans: list[tuple[int, int]] = []
    links: list[int] = []
    for i in positive.tolist():
        start, end, lo, hi = i, i + 1, total[i], total[i + 1]
        while True:
            j = len(left) - 1
            while j >= 0 and left[j] >= lo:
                j = links[j]
            if j < 0 or right[j] >= hi:
                break
            start, lo = spans[j][0], left[j]
            del left[j:], right[j:], spans[j:], links[j:]
        left.append(lo)
        right.append(hi)
        spans.append((start, end))
        links.append(j)
    return [(a, b, r - q) for (a, b), q, r in zip(spans, left, right)]


def chance_scale(scores: np.ndarray, weights: np.ndarray) -> float:
    """The positive solution x of sum(weights * exp(x * scores)) = 1, weights being shares of clean words."""
    if not (scores > 0).any() or (weights * scores).sum() >= 0:
        return 1.0
    low, high = 0.0, 1.0
    value = lambda x: (weights * np.exp(np.clip(x * scores, None, 50))).sum() - 1
    while value(high) < 0 and high < 64:
        low, high = high, 2 * high
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if value(middle) < 0 else (low, middle)
    return high


def passages(words: list[str], scores: WordScores, model: ToxicityModel) -> list[tuple[int, int, float]]:
    """Significant segments (first word, word after the last, evidence) of a text.

    Evidence is minus the log of how many segments this high chance would give in a
    clean text of the same length; segments with positive evidence are significant.
    """
    if not words:
        return []
    found = maximal_segments(np.fromiter(map(scores.__getitem__, words), dtype=float, count=len(words)))
    chance = model.log_k + np.log(len(words))
    return [(a, b, model.scale * s - chance) for a, b, s in found if model.scale * s > chance]


def split_words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def fit(spark: SparkSession, labelled: DataFrame) -> ToxicityModel:
    """Fit on rows with ``text``, 0/1 ``toxic`` and boolean ``counted``.

    Counted rows give the word odds, the others the chance constants and the final
    probability. Rows with a null label are ignored. Without both labels, every
    text scores near zero.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            tallies = Counter(), Counter()
            for text, toxic in zip(pdf["text"], pdf["toxic"]):
                tallies[toxic].update(split_words(text))
            by_feature = Counter(), Counter()
            for words, tally in zip(tallies, by_feature):
                for word, n in words.items():
                    for f in features(word):
                        tally[f] += n
            names = list(by_feature[0].keys() | by_feature[1].keys())
            yield pd.DataFrame({"feature": names, "toxic": [by_feature[1][f] for f in names], "clean": [by_feature[0][f] for f in names]})

    rows = labelled.filter("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"), "counted")
    counts = rows.filter("counted").mapInPandas(count, "feature string, toxic long, clean long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    table = counts.filter(f"toxic + clean >= {MIN_COUNT}").toPandas()
    odds = log_odds(table)
    model = ToxicityModel(odds)
    whole = table[~table["feature"].str.endswith("*")]
    clean = whole["clean"].to_numpy(float)
    if clean.sum() and whole["toxic"].sum():
        model.scale = chance_scale(np.array([odds[f] for f in whole["feature"]]) - DRIFT, clean / clean.sum())

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = WordScores(odds)
        for pdf in batches:
            out = []
            for text, toxic in zip(pdf["text"], pdf["toxic"]):
                words = split_words(text)
                values = np.fromiter(map(scores.__getitem__, words), dtype=float, count=len(words))
                tops = [model.scale * s - np.log(len(words)) for _, _, s in maximal_segments(values)]
                out.append((toxic, tops))
            yield pd.DataFrame(out, columns=["toxic", "tops"])

    held = rows.filter("not counted").mapInPandas(best, "toxic int, tops array<double>").toPandas()
    toxic = held["toxic"].to_numpy(float)
    if not len(held) or toxic.min() == toxic.max():
        return model
    top = np.array([max(t, default=-50.0) for t in held["tops"]])
    above = ((top[toxic == 0] > 0).sum() + 0.5) / ((toxic == 0).sum() + 1)
    model.log_k = float(np.log(-np.log1p(-min(above, 0.999))))
    evidence = np.array([sum(x - model.log_k for x in t if x > model.log_k) for t in held["tops"]])
    model.intercept, model.slope = _logistic(evidence, toxic)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Intercept and slope of a lightly penalised logistic regression, by Newton steps."""
    design, beta = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - ridge * beta
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2), slope)
        beta += np.clip(step, -1, 1)
    return float(beta[0]), max(float(beta[1]), 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (probability of toxic) and ``toxic_passages``.

    A passage has the character offsets ``start`` and ``end`` in the lower-cased text and its
    ``evidence``. Each row is scored on its whole text alone; null and empty texts have
    no passages and get the probability of no evidence. Input columns of the same names are replaced.
    """
    kind = "struct<score: double, passages: array<struct<start: int, end: int, evidence: double>>>"
    holder = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(kind)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = holder.value
        scores = WordScores(known.odds)
        for texts in batches:
            found = []
            for text in texts:
                hits = passages(split_words(text), scores, known)
                if hits:
                    spans = [m.span() for m in _WORD.finditer(text.lower())]
                    hits = [{"start": spans[a][0], "end": spans[b - 1][1], "evidence": e} for a, b, e in hits]
                found.append(hits)
            total = [sum(h["evidence"] for h in hits) for hits in found]
            yield pd.DataFrame({"score": known.probability(np.array(total, dtype=float)), "passages": found})

    new = docs.withColumn("toxic_passages", scored(F.col(text_col)))
    return new.withColumn("score", F.col("toxic_passages.score")).withColumn("toxic_passages", F.col("toxic_passages.passages"))


def held_out() -> Column:
    """Documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(spark: SparkSession, docs: DataFrame, labels: DataFrame, limit: int = FIT_ROWS) -> DataFrame:
    """At most ``limit`` labelled documents outside the test set, half of them ``counted``; copies of a text count once."""
    order = F.xxhash64("doc_id")
    chosen = labels.filter(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(order, "doc_id").limit(limit).withColumn("counted", order % 2 == 0)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["text", "toxic"])
    return stored(spark, texts.select("text", "toxic", "counted").repartition(spark.sparkContext.defaultParallelism), "toxicity")


def fitted_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    docs, labels = read_table(spark, sf_dir, "documents", ["doc_id", "text"]), read_table(spark, sf_dir, "labels", ["doc_id", "toxic"])
    return fit(spark, labelled_sample(spark, docs, labels))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the test set."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return score_toxicity(docs, fitted_model(spark, sf_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= PREDICT_AT).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )
