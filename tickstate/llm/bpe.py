"""Byte-pair encoding and decoding with the merges of a public tokenizer file."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickstate.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 500_000
CHARS_AT_ONCE = 1 << 20
_NOT_SPLIT_AT = regex.compile("[\x1c-\x1f]")
# From the first character on that Python's Unicode tables do not know; most texts have none of these.
_MAYBE_NEWER = re.compile(f"[{next(chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) == 'Cn')}-\U0010ffff]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def newer_characters(path: str) -> tuple[str, dict[str, str]]:
    """How the tokenizers library takes characters that are too new for Python's Unicode tables.

    Returns those that ``regex`` counts as letters or numbers but the library does not, and the lower case of others.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # The vocabulary is not needed to split and lower text, and would fill memory.
    library = Tokenizer.from_str(json.dumps(spec | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}))
    del spec
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    newer = [m[0] for m in regex.finditer(r"[\p{L}\p{N}]", everything) if unicodedata.category(m[0]) == "Cn"]
    unknown = [c for c in newer if len(library.pre_tokenizer.pre_tokenize_str("." + c)) == 1]
    lower = {c: library.normalizer.normalize_str(c) for c in newer}
    return "".join(unknown), {c: small for c, small in lower.items() if small != c}


class WordBpe:
    """Encoder and decoder for a byte-level BPE vocabulary whose words end in a suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = np.full(max([*vocab.values(), *special.values()]) + 1, "", dtype=object)
        for token, i in [*vocab.items(), *special.items()]:
            self.tokens[i] = token
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols])
        self.final = np.array([vocab[s + suffix] for s in symbols])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.width = len(self.tokens)
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)[order]
        self.special = special
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(split)
        self.path, self.split = path, split
        self.forget()

    @cached_property
    def newer(self) -> tuple[frozenset[str], dict[int, str]]:
        unknown, lower = newer_characters(self.path)
        return frozenset(unknown), {ord(c): small for c, small in lower.items()}

    @cached_property
    def strict_pieces(self) -> regex.Pattern:
        """The split pattern with letters that the library does not know as what they are to it: other characters."""
        points = sorted(map(ord, self.newer[0]))
        starts = [c for c in points if chr(c - 1) not in self.newer[0]]
        ends = [c for c in points if chr(c + 1) not in self.newer[0]]
        unknown = "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends))
        return regex.compile(regex.sub(r"\\p\{[LN]\}", lambda m: f"[{m[0]}--[{unknown}]]", self.split), regex.V1)

    def _find_pieces(self, chunk: str) -> list[str]:
        strange = _MAYBE_NEWER.search(chunk) and not self.newer[0].isdisjoint(chunk)
        return (self.strict_pieces if strange else self.pieces).findall(chunk)

    def forget(self) -> None:
        """Drop the words remembered so far."""
        self.known: dict[str, int] = {}
        self.flat = np.zeros(0, dtype=np.int64)
        self.bounds = np.zeros(1, dtype=np.int64)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``words`` in one array, and the number of tokens of each.

        Every round looks up all neighbouring pairs of all words at once by binary
        search in the sorted pair keys, then merges each word's lowest-ranked pair.
        """
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        raw = np.frombuffer(b"".join(words), dtype=np.uint8)
        ids = self.inner[raw]
        ids[np.cumsum(lengths) - 1] = self.final[raw[np.cumsum(lengths) - 1]]
        word = np.repeat(np.arange(len(words)), lengths)
        done_ids, done_words = [], []
        while len(ids):
            key = ids[:-1] * self.width + ids[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            can = (self.keys[at] == key) & (word[:-1] == word[1:])
            rank = np.where(can, self.ranks[at], len(self.keys))
            best = np.full(len(words), len(self.keys))
            np.minimum.at(best, word[:-1][can], rank[can])
            open_word = best[word] < len(self.keys)
            done_ids.append(ids[~open_word])
            done_words.append(word[~open_word])
            hit = can & (rank == best[word[:-1]])
            where = np.flatnonzero(hit)
            if len(where):
                run = np.concatenate([[True], np.diff(where) > 1])
                first = where[run][np.cumsum(run) - 1]
                where = where[(where - first) % 2 == 0]
                ids[where] = self.merged[at[where]]
                open_word[where + 1] = False
            ids, word = ids[open_word], word[open_word]
        all_words = np.concatenate([np.zeros(0, dtype=np.int64), *done_words])
        order = np.argsort(all_words, kind="stable")
        return np.concatenate([np.zeros(0, dtype=np.int64), *done_ids])[order], np.bincount(all_words, minlength=len(words))

    def _learn(self, chunks: list[str]) -> None:
        """Remember the token ids of new stretches of text without white space."""
        pieces = [self.pieces.findall(c) if c.isascii() else self._find_pieces(c) for c in chunks]
        words = [p.encode("utf-8", "surrogatepass") for found in pieces for p in found]
        ids, counts = self.merge_words(words) if words else (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
        ends = np.concatenate([[0], np.cumsum(counts)])
        upto = ends[np.cumsum([len(found) for found in pieces])]
        for i, chunk in enumerate(chunks, len(self.bounds) - 1):
            self.known[chunk] = i
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + upto])
        self.flat = np.concatenate([self.flat, ids])

    def _chunks(self, text: str) -> list[str]:
        """The text in normal form, cut at white space; a special token is a chunk that starts with a space."""
        if self.at_special and "<|" in text:
            parts = self.at_special.split(text)
        else:
            parts = [text]
        out: list[str] = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(" " + part)
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                if _MAYBE_NEWER.search(part):
                    part = part.translate(self.newer[1])
            part = part.lower()
            out += regex.findall(r"\S+", part) if _NOT_SPLIT_AT.search(part) else part.split()
        return out

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        chunked = [self._chunks(t) for t in texts]
        seen = set().union(*chunked)
        new = seen.difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.forget()
            new = seen
        if new:
            specials = [c for c in new if c[0] == " "]
            self._learn([c for c in new if c[0] != " "])
            for c in specials:
                self.known[c] = len(self.bounds) - 1
                self.bounds = np.append(self.bounds, self.bounds[-1] + 1)
                self.flat = np.append(self.flat, self.special[c[1:]])
        out = []
        for chunks in chunked:
            which = np.fromiter(map(self.known.__getitem__, chunks), dtype=np.int64, count=len(chunks))
            starts, sizes = self.bounds[which], self.bounds[which + 1] - self.bounds[which]
            ends = np.cumsum(sizes)
            out.append(self.flat[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)])
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` joined by spaces: the file names no decoder that would do more."""
        return " ".join(self.tokens[ids].tolist())


@lru_cache(maxsize=2)
def load_bpe(path: str) -> WordBpe:
    return WordBpe(path)


def encode_decode(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` of each whole text and the text ``decoded`` from them.

    Special tokens written in a text become their own ids, and decoding keeps them.
    Null and empty texts have no tokens. Every row stands alone: repeated rows and null
    ids stay as they are, and an input column named like a result is replaced. The file
    must be readable under the same path by all executors.
    """

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_bpe(tokenizer_file)
        for texts in batches:
            ids: list[np.ndarray] = []
            decoded: list[pa.Array] = []
            for part in _parts(texts):
                found = bpe.encode_batch(part)
                decoded.append(pa.array([bpe.decode(i) for i in found], type=pa.string()))
                ids += [i.astype(np.int32) for i in found]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate([np.zeros(0, dtype=np.int32), *ids])
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.concat_arrays(decoded or [pa.array([], type=pa.string())])],
                names=["token_ids", "decoded"],
            )
        # Spark keeps the Python process for later stages, which need the memory.
        bpe.forget()
        pa.default_memory_pool().release_unused()

    new = docs.withColumn("token_ids", coded(F.coalesce(F.col(text_col), F.lit(""))))
    return new.withColumn("decoded", F.col("token_ids.decoded")).withColumn("token_ids", F.col("token_ids.token_ids"))


def _parts(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about ``CHARS_AT_ONCE`` characters, so working arrays stay small."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1])
        if size >= CHARS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def with_token_digests(coded: DataFrame) -> DataFrame:
    """The number of tokens, and SHA-256 digests of the ids and of the decoded text, for ``encode_decode`` rows."""
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and decoded text of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return with_token_digests(encode_decode(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), path))
