"""Language-model scores: a hidden Markov model over words, with exact counts for the rarest."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstate.llm.stored import stored
from tickstate.tables import read_table

STATES = 8
#: Words that the hidden states emit by name, and whose counts are sent to all tasks. Rarer words are one symbol there, and their counts are joined.
NAMED = 500_000
#: Stretches, drawn from all places of all texts, that give the first parameters before the passes over the whole corpus.
START_STRETCHES = 2000
START_ROUNDS = 25
CORPUS_ROUNDS = 2
#: Training cuts texts into stretches of this many tokens; scoring never does.
STRETCH = 256
#: Occurrences by which each word's states are drawn towards those of all text.
LEAN = 4
_DISTINCT_AT_ONCE = 1_000_000
END = xxhash.xxh64_intdigest(b"\n") - (1 << 63)


def word_keys(text: bytes | None) -> np.ndarray:
    """A 64-bit key for each token: lower-cased (A-Z) words, then one end."""
    words = (text or b"").lower().split()
    keys = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    return np.append((keys ^ np.uint64(1 << 63)).view(np.int64), END)


@dataclass
class Lexicon:
    """Sorted keys of the most frequent words with their counts and symbols, and the totals of the training text."""

    keys: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    tokens: int
    types: int

    def shares(self) -> np.ndarray:
        """Smoothed share of each symbol in the training text; the last symbol stands for all words without a name."""
        counts = np.empty(len(self.keys) + 1)
        counts[self.symbols], counts[-1] = self.counts, self.tokens - self.counts.sum()
        return (counts + 0.5) / (self.tokens + 0.5 * len(counts))

    def log_total(self) -> float:
        return float(np.log10(self.tokens + 0.5 * (self.types + 1)))

    def log_other_total(self) -> float:
        """The same for the words that the states do not name."""
        return float(np.log10(self.tokens - self.counts.sum() + 0.5 * (self.types - len(self.keys) + 1)))


def build_lexicon(spark: SparkSession, texts: DataFrame) -> tuple[DataFrame, Lexicon]:
    """(word_key, n) of every training token, and the :class:`Lexicon` of the most frequent."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for pdf in batches:
            for text in pdf["text"]:
                held.update((text or b"").lower().split())
                held[b"\n"] += 1
                if len(held) >= _DISTINCT_AT_ONCE:
                    yield rows(held)
                    held = Counter()
        yield rows(held)

    def rows(held: Counter) -> pd.DataFrame:
        keys = np.fromiter(map(xxhash.xxh64_intdigest, held), dtype=np.uint64, count=len(held))
        return pd.DataFrame({"word_key": (keys ^ np.uint64(1 << 63)).view(np.int64), "n": np.fromiter(held.values(), dtype=np.int64, count=len(held))})

    counts = texts.filter("not held_out").select("text").mapInPandas(tally, "word_key long, n long")
    counts = stored(spark, counts.groupBy("word_key").agg(F.sum("n").alias("n")), "language_model")
    sizes = counts.groupBy("n").agg(F.count(F.lit(1)).alias("types")).toPandas().sort_values("n", ascending=False)
    fitting = sizes[sizes["types"].cumsum() <= NAMED]
    least = int(fitting["n"].min()) if len(fitting) else int(sizes["n"].max() if len(sizes) else 0) + 1
    top = counts.filter(F.col("n") >= least).toArrow().to_pandas().sort_values(["n", "word_key"], ascending=[False, True])
    order = np.argsort(top["word_key"].to_numpy())
    lexicon = Lexicon(top["word_key"].to_numpy()[order], top["n"].to_numpy()[order], order,
                      int((sizes["n"] * sizes["types"]).sum()), int(sizes["types"].sum()))
    return counts, lexicon


def encode(spark: SparkSession, texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Each text as HMM symbols, with the sums over the words in the lexicon and the keys of all others."""
    shared = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf("symbols binary, n_tokens long, n_found long, all_sum double, missing array<long>")
    def coded(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        out = []
        for text in texts:
            keys = word_keys(text)
            at = np.minimum(np.searchsorted(known.keys, keys), max(len(known.keys) - 1, 0))
            found = known.keys[at] == keys if len(known.keys) else np.zeros(len(keys), dtype=bool)
            at = at[found]
            symbols = np.full(len(keys), len(known.keys), dtype=np.uint32)
            symbols[found] = known.symbols[at]
            out.append((symbols.tobytes(), len(keys), int(found.sum()), np.log10(known.counts[at] + 0.5).sum(), keys[~found]))
        return pd.DataFrame(out, columns=["symbols", "n_tokens", "n_found", "all_sum", "missing"])

    coded_rows = texts.withColumn("coded", coded("text")).select("doc_id", "held_out", "coded.*")
    return stored(spark, coded_rows.withColumn("row_no", F.monotonically_increasing_id()), "language_model")


@dataclass
class Hmm:
    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def log10_likelihood(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each symbol sequence, by the scaled forward recursion.

        The sequences advance together, longest first, so each step works on those not yet ended.
        """
        order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
        lengths = np.array([len(sequences[i]) for i in order])
        flat = np.concatenate([np.zeros(0, dtype=np.uint32), *(sequences[i] for i in order)]).astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(lengths)])[:-1]
        emit, total = np.ascontiguousarray(self.emit.T), np.zeros(len(order))
        alpha = np.tile(self.first, (len(order), 1))
        for t in range(lengths[0] if len(lengths) else 0):
            live = int(np.searchsorted(-lengths, -t, side="left"))
            alpha = (alpha[:live] if t == 0 else alpha[:live] @ self.move) * emit[flat[offsets[:live] + t]]
            scale = alpha.sum(axis=1)
            alpha /= scale[:, None]
            total[:live] += np.log10(scale)
        out = np.empty(len(order))
        out[order] = total
        return out

    def expected_counts(self, stretches: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts (first states, moves, emissions) of padded stretches sorted from long to short."""
        steps, n = int(lengths[0]), len(self.first)
        emit = np.ascontiguousarray(self.emit.T)
        live = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(steps)]
        alphas, scales = [], []
        for t in range(steps):
            before = np.tile(self.first, (live[0], 1)) if t == 0 else alphas[-1][: live[t]] @ self.move
            alpha = before * emit[stretches[: live[t], t]]
            scales.append(alpha.sum(axis=1, keepdims=True))
            alphas.append(alpha / scales[-1])
        moves, weights, symbols = np.zeros((n, n)), [], []
        beta = np.ones((live[-1], n))
        for t in range(steps - 1, -1, -1):
            weights.append(alphas[t] * beta)
            symbols.append(stretches[: live[t], t])
            if t:
                ahead = emit[stretches[: live[t], t]] * beta / scales[t]
                moves += alphas[t - 1][: live[t]].T @ ahead
                beta = np.ones((live[t - 1], n))
                beta[: live[t]] = ahead @ self.move.T
        weight, symbol = np.concatenate(weights), np.concatenate(symbols)
        emitted = np.stack([np.bincount(symbol, weight[:, s], minlength=self.emit.shape[1]) for s in range(n)])
        return weights[-1].sum(axis=0), moves * self.move, emitted


def maximised(first: np.ndarray, moves: np.ndarray, emitted: np.ndarray, shares: np.ndarray) -> Hmm:
    """Parameters from expected counts.

    How a symbol spreads over the states leans on how all text does, with the weight of ``LEAN`` more
    occurrences, so a rare word tells little about its state. Its overall weight is its share in ``shares``.
    """
    states = emitted.sum(axis=1, keepdims=True) / emitted.sum()
    emit = shares * (emitted + LEAN * states) / (emitted.sum(axis=0) + LEAN)
    return Hmm((first + 1) / (first + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))


def _stretches(sequences: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sequences cut into padded stretches, a bounded number at a time."""
    parts = [s[i : i + STRETCH] for s in sequences for i in range(0, len(s), STRETCH)]
    parts.sort(key=len, reverse=True)
    for at in range(0, len(parts), 2000):
        some = parts[at : at + 2000]
        lengths = np.array([len(p) for p in some])
        table = np.zeros((len(some), lengths[0]), dtype=np.int64)
        table[np.arange(lengths[0]) < lengths[:, None]] = np.concatenate(some)
        yield table, lengths


def _symbols(values) -> list[np.ndarray]:
    return [np.frombuffer(v, dtype=np.uint32) for v in values]


def _start_sample(rows: DataFrame) -> list[np.ndarray]:
    """Up to ``START_STRETCHES`` stretches of symbols; each stretch of each text is as likely as any other."""
    places = rows.select("row_no", F.explode(F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(STRETCH))).alias("at"))
    drawn = places.orderBy(F.xxhash64("row_no", "at"), "row_no", "at").limit(START_STRETCHES)
    stretch = F.substr("symbols", (4 * F.col("at") + 1).cast("int"), F.lit(4 * STRETCH))
    return _symbols(sorted(bytes(row[0]) for row in rows.join(F.broadcast(drawn), "row_no").select(stretch).collect()))


def train(spark: SparkSession, coded: DataFrame, shares: np.ndarray) -> Hmm:
    """Baum-Welch: first parameters from a bounded sample, then rounds over all training texts.

    In a corpus round every task adds up the expected counts of its texts, and Spark sums
    them by symbol. Only sums reach the driver: one row for each symbol. ``shares`` are those of the symbols in
    the training text.
    """
    n_symbols = len(shares)
    rows = coded.filter("not held_out").select("symbols", "row_no", "n_tokens")
    sample = _start_sample(rows)
    if not sample:
        return Hmm(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 1 / STATES), np.tile(shares, (STATES, 1)))
    noise = np.random.default_rng(0).gamma(1.0, size=(STATES, n_symbols))
    move = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    model = Hmm(np.full(STATES, 1 / STATES), move, shares * noise / (shares * noise).sum(axis=1, keepdims=True))
    batches = list(_stretches(sample))
    for _ in range(START_ROUNDS):
        model = maximised(*map(sum, zip(*(model.expected_counts(*b) for b in batches))), shares)

    names = [f"state_{s}" for s in range(STATES)]
    for _ in range(CORPUS_ROUNDS):
        shared = spark.sparkContext.broadcast(model)

        def expected(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            total = np.zeros((n_symbols + STATES + 1, STATES))
            for pdf in frames:
                for stretch in _stretches(_symbols(pdf["symbols"])):
                    first, moves, emitted = shared.value.expected_counts(*stretch)
                    total += np.concatenate([emitted.T, moves, first[None]])
            used = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame(total[used], columns=names).assign(symbol=used)

        sums = rows.select("symbols").mapInPandas(expected, ", ".join(f"{n} double" for n in names) + ", symbol int")
        found = stored(spark, sums.groupBy("symbol").agg(*(F.sum(n).alias(n) for n in names)), "language_model").toArrow().to_pandas()
        total = np.zeros((n_symbols + STATES + 1, STATES))
        total[found["symbol"].to_numpy()] = found[names].to_numpy()
        model = maximised(total[-1], total[n_symbols:-1], total[:n_symbols].T, shares)
    return model


def score_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Score rows of ``doc_id``, ``text`` and boolean ``held_out``, learning from those not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed word counts) and ``score`` (log10
    probability under the model). The hidden states emit up to ``NAMED`` words by name
    and one symbol for all others, which smoothed counts then tell apart, so the
    model is a distribution over all words. Null texts are empty: one end token.
    Repeated rows and null ids are scored like any row. Other columns are not read.
    """
    texts = docs.select("doc_id", "held_out", F.col("text").cast("binary").alias("text"))
    counts, lexicon = build_lexicon(spark, texts)
    coded = encode(spark, texts, lexicon)
    shared = spark.sparkContext.broadcast(train(spark, coded, lexicon.shares()))

    @F.pandas_udf("double")
    def likelihood(symbols: pd.Series) -> pd.Series:
        return pd.Series(shared.value.log10_likelihood(_symbols(symbols)))

    rare = coded.select("row_no", F.explode("missing").alias("word_key")).join(counts, "word_key", "left")
    rare = rare.groupBy("row_no").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_sum"), F.count("n").alias("n_rare"))
    scored = coded.select("row_no", "doc_id", "held_out", "n_tokens", "n_found", "all_sum",
                          likelihood("symbols").alias("hidden")).join(rare, "row_no", "left")
    rare_sum = F.coalesce("rare_sum", F.lit(0.0))
    return scored.select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_found") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.col("all_sum") + rare_sum - F.col("n_tokens") * lexicon.log_total()).alias("base_score"),
        (F.col("hidden") + rare_sum - (F.col("n_tokens") - F.col("n_found")) * lexicon.log_other_total()).alias("score"),
    )


def held_out() -> Column:
    """Documents kept for testing the model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return score_texts(spark, docs.withColumn("held_out", held_out()))
