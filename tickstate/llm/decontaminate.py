"""Benchmark decontamination: documents that repeat test items, found with a BM25 index of the items."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstate.tables import read_table

SHINGLE = 5
MIN_OVERLAP = 0.8
#: Share of an item's highest possible BM25 score that a passage must reach.
MIN_SCORE = 0.6
#: Items in one index; more items are searched as several indexes in turn.
ITEMS_AT_ONCE = 20_000
BLOCK = 8
#: New words in each passage, in lengths of the longest item.
PASSAGE = 3
K1, B = 1.2, 0.75
_WORD = regex.compile(r"[^\W_]+")


def split_words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def shingles(words: list[str]) -> set[str]:
    """The distinct runs of ``SHINGLE`` words; a shorter text is one run."""
    if not words:
        return set()
    size = min(SHINGLE, len(words))
    return set(map(" ".join, zip(*(words[i:] for i in range(size)))))


class ItemCounts:
    """How many items there are, how long, and in how many each word occurs: what BM25 weights need to know of all items."""

    def __init__(self) -> None:
        self.items, self.words, self.having = 0, 0, Counter()

    def add(self, items: list[list[str]]) -> "ItemCounts":
        self.items += len(items)
        self.words += sum(map(len, items))
        for words in items:
            self.having.update(set(words))
        return self


class ItemIndex:
    """Inverted index of test items with the highest BM25 part of each term and block of postings.

    Scores are shares of what the item would score against itself, so one threshold
    suits long and short items. ``counts`` covers all items, of which this index may hold a part.
    """

    def __init__(self, questions: list[list[str]], answers: list[list[str]], counts: ItemCounts | None = None):
        items = [q + a for q, a in zip(questions, answers)]
        counts = counts or ItemCounts().add(items)
        self.parts = [((q, shingles(q)), (a, shingles(a))) for q, a in zip(questions, answers)]
        self.longest = max(map(len, items), default=1)
        postings: dict[str, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        for i, words in enumerate(items):
            for word in words:
                postings[word][i] += 1
        mean = max(counts.words / max(counts.items, 1), 1.0)
        weights = {}
        best = np.zeros(len(items))
        for word, found in postings.items():
            at = np.array(list(found))
            tf = np.array(list(found.values()), dtype=float)
            having = counts.having[word]
            idf = np.log(1 + (counts.items - having + 0.5) / (having + 0.5))
            length = np.array([len(items[i]) for i in at]) / mean
            weights[word] = at, idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length))
            best[at] += weights[word][1]
        self.term = {word: i for i, word in enumerate(weights, 1)}
        none = np.zeros(0, dtype=np.int64), np.zeros(0)
        self.postings, self.peaks = [none], [none]
        for at, weight in weights.values():
            weight = weight / best[at]
            block = at // BLOCK
            cuts = np.flatnonzero(np.diff(block, prepend=-1))
            self.postings.append((at, weight))
            self.peaks.append((block[cuts], np.maximum.reduceat(weight, cuts)))

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """Items scoring ``least`` or more for the distinct ``terms``, by block-max WAND.

        The highest weights of the terms in a block of items bound every score in
        the block. Only blocks whose bound reaches the threshold are scored, so the
        result is the same as scoring every item.
        """
        blocks, highs = map(np.concatenate, zip(*(self.peaks[t] for t in terms)))
        open_blocks = np.bincount(blocks, highs) >= least
        if not open_blocks.any():
            return []
        items, weights = map(np.concatenate, zip(*(self.postings[t] for t in terms)))
        kept = open_blocks[items // BLOCK]
        scores = np.bincount(items[kept], weights[kept])
        return [(i, float(scores[i])) for i in np.flatnonzero(scores >= least).tolist()]

    def leaks(self, words: list[str]) -> dict[int, tuple[float, float, float]]:
        """Item -> (score, question overlap, answer overlap) for the items that ``words`` repeats.

        Passages overlap by the length of the longest item, so each possible copy lies
        whole in one of them.
        """
        terms = np.fromiter(map(self.term.get, words, repeat(0)), dtype=np.int64, count=len(words))
        starts = np.arange(0, max(len(words) - self.longest, 1), PASSAGE * self.longest)
        ends = np.minimum(starts + (PASSAGE + 1) * self.longest, len(words))
        found: dict[int, tuple[float, float, float]] = {}
        for a, b in zip(starts, ends):
            distinct = np.unique(terms[a:b])
            distinct = distinct[distinct > 0]
            if not len(distinct):
                continue
            hits = self.search(distinct.tolist(), MIN_SCORE)
            if not hits:
                continue
            here = words[a:b]
            grams = shingles(here)
            for item, score in hits:
                (question, _), (answer, _) = self.parts[item]
                if len(question) + len(answer) < SHINGLE and words != question + answer:
                    continue
                overlaps = [_overlap(part, grams, here) for _, part in self.parts[item]]
                sizes = [len(part) for _, part in self.parts[item]]
                if sum(o * n for o, n in zip(overlaps, sizes)) < MIN_OVERLAP * sum(sizes):
                    continue
                for i, (part, _) in enumerate(self.parts[item]):
                    if overlaps[i] < MIN_OVERLAP:
                        changed = _changed_words(np.array([self.term[w] for w in part]), terms[a:b])
                        if changed > max(len(part) > 2, (1 - MIN_OVERLAP) * len(part)):
                            break
                        overlaps[i] = max(overlaps[i], 1 - changed / len(part))
                else:
                    found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, *overlaps))
        return found


def _changed_words(part: np.ndarray, words: np.ndarray) -> int:
    """Fewest words to replace, add or leave out so that ``part`` stands in ``words`` as one stretch."""
    at = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, dtype=np.int64)
    for word in part:
        below = row + 1
        below[1:] = np.minimum(below[1:], row[:-1] + (words != word))
        row = np.minimum.accumulate(below - at) + at
    return int(row.min())


def _overlap(part: set[str], grams: set[str], words: list[str]) -> float:
    """Share of a part's shingles in a passage; an empty part is always there, a short one is sought as it is."""
    if not part:
        return 1.0
    if len(part) == 1 and len(only := next(iter(part)).split(" ")) < SHINGLE:
        return float(f" {' '.join(only)} " in f" {' '.join(words)} ")
    return len(part & grams) / len(part)


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a test item that it repeats: (doc_id, item_id, score, question_overlap, answer_overlap).

    ``docs`` has ``doc_id`` and ``text``; ``items`` has ``item_id``, ``question`` and
    ``answer``. A pair needs ``MIN_SCORE`` of the item's own BM25 score in one passage, and ``MIN_OVERLAP`` of all the
    item's shingles there. Question and answer must each be there too, by the same share of their
    shingles or of their words in one stretch; a part of three words or more may always differ in one word, since
    that alone can spoil every shingle of a short answer. The overlaps are the higher of the two shares. An item of fewer
    words than a shingle is common speech, so only a text that consists of it repeats it. Words are
    runs of letters and digits in lower case. Null texts hold nothing, items without words match nothing,
    and repeated rows give repeated pairs. Other columns are not read. Items are
    indexed ``ITEMS_AT_ONCE`` or so at a time, which bounds what a task holds; all count for the weights.
    """
    parts = [_contaminated(docs, *index) for index in _indexes(items)]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _item_blocks(items: DataFrame) -> Iterator[tuple[list[int | None], list[list[str]], list[list[str]]]]:
    """Ids, questions and answers of the items that have words, ``ITEMS_AT_ONCE`` or so at a time."""
    blocks = -(-items.count() // ITEMS_AT_ONCE) or 1
    keyed = items.select("item_id", "question", "answer", F.pmod(F.xxhash64("item_id", "question"), F.lit(blocks)).alias("block"))
    for i in range(blocks):
        block = keyed.filter(F.col("block") == i).toPandas()
        words = [(i, split_words(q), split_words(a)) for i, q, a in zip(block["item_id"], block["question"], block["answer"])]
        words = [w for w in words if w[1] or w[2]]
        yield [None if pd.isna(w[0]) else int(w[0]) for w in words], [w[1] for w in words], [w[2] for w in words]


def _indexes(items: DataFrame) -> Iterator[tuple[list[int | None], ItemIndex]]:
    """Ids and index of the items, block by block, weighted by the words of all of them."""
    counts = ItemCounts()
    for _, questions, answers in _item_blocks(items):
        counts.add([q + a for q, a in zip(questions, answers)])
    for ids, questions, answers in _item_blocks(items):
        yield ids, ItemIndex(questions, answers, counts)


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose own text repeats none of the items, by the rules of :func:`contaminated`.

    Each row is judged by its text alone, so null and repeated ids do no harm.
    """
    for _, index in _indexes(items):
        docs = docs.filter(_repeats_none(docs.sparkSession, index)("text"))
    return docs


def _repeats_none(spark: SparkSession, items: ItemIndex):
    index = spark.sparkContext.broadcast(items)

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not index.value.leaks(split_words(t)) for t in texts], dtype=bool)

    return clean


def _contaminated(docs: DataFrame, ids: list[int | None], items: ItemIndex) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
        for pdf in batches:
            rows = [
                (doc_id, ids[item], *found)
                for doc_id, text in zip(pdf["doc_id"].astype(object), pdf["text"])
                for item, found in index.value.leaks(split_words(text)).items()
            ]
            out = pd.DataFrame(rows, columns=names)
            yield out.astype({"doc_id": "Int64", "item_id": "Int64", "score": float, "question_overlap": float, "answer_overlap": float})

    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    return docs.select("doc_id", "text").mapInPandas(search, schema)


def benchmark_items(benchmark: DataFrame, answer_share: float = 0.25) -> DataFrame:
    """Items of a benchmark that stores each as one text: its last quarter of words counts as the answer."""
    words = F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")
    cut = F.greatest(F.lit(1), F.ceil(F.size(words) * (1 - answer_share)).cast("int"))
    rest = F.greatest(F.size(words) - cut, F.lit(0))
    return benchmark.select(
        "item_id",
        F.array_join(F.slice(words, F.lit(1), cut), " ").alias("question"),
        F.array_join(F.slice(words, cut + 1, rest), " ").alias("answer"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that repeats an item of the benchmark, with the item."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return contaminated(docs, benchmark_items(read_table(spark, sf_dir, "benchmark", ["item_id", "text"])))
