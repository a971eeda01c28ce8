"""Chat formatting: conversations rendered with control tokens and a loss mask over token offsets."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|im_start|>", "<|im_body|>", "<|im_end|>"
SLICE = 128
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_body\|>(.*?)<\|im_end\|>", re.S)
_ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: str) -> str:
    """Text in which no control string can occur; :func:`unescape` restores it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(turns: list[tuple[str, str]]) -> str:
    """One string for (role, text) turns; control strings occur only where the template puts them."""
    return "".join(f"{START}{escape(role)}{BODY}{escape(text)}{END}" for role, text in turns)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, end) of each rendered turn; the span covers its escaped text."""
    return [(unescape(m[1]), unescape(m[2]), *m.span(2)) for m in _TURN.finditer(formatted)]


def token_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether each token lies in one of the sorted, disjoint (start, end) ``spans``."""
    if not len(spans) or not len(offsets):
        return np.zeros(len(offsets), dtype=bool)
    at = np.searchsorted(spans[:, 0], offsets[:, 0], side="right") - 1
    return (at >= 0) & (offsets[:, 1] <= spans[np.maximum(at, 0), 1]) & (offsets[:, 1] > offsets[:, 0])


def masked_texts(formatted: str, offsets: np.ndarray, mask: np.ndarray) -> list[str]:
    """The unescaped stretches of text whose tokens the mask selects, in order."""
    chosen = offsets[mask]
    if not len(chosen):
        return []
    breaks = np.flatnonzero(chosen[1:, 0] > np.maximum.accumulate(chosen[:, 1])[:-1]) + 1
    starts = chosen[np.concatenate([[0], breaks]), 0]
    ends = np.maximum.reduceat(chosen[:, 1], np.concatenate([[0], breaks]))
    return [unescape(formatted[a:b]) for a, b in zip(starts, ends)]


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, few at a time, since tokens take many times the memory of their text."""
    for pdf in batches:
        for start in range(0, len(pdf), SLICE):
            yield pdf.iloc[start:start + SLICE]


def format_conversations(rows: DataFrame, tokenizer_file: str, learn_role: str = "assistant") -> DataFrame:
    """Render, tokenize and mask each conversation of (conv_id, turn, role, text) rows.

    Returns ``conv_id``, ``formatted``, ``token_ids``, ``token_starts``, ``token_ends``
    (character offsets) and ``loss_mask``, which is true for the tokens inside texts
    of ``learn_role``. The control strings are tokens of their own, so no token crosses
    the edge of a text. Turns go by ``turn`` (null first), then role and text, so ties
    and repeated rows have a fixed order; null roles and texts count as empty; rows
    with a null conv_id form one conversation. Other columns are not read. A
    conversation is held whole by one task, because its tokens need its whole text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.select("conv_id", "turns.role", "turns.text")

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer, processors

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        tokenizer.add_special_tokens([START, BODY, END])
        for pdf in _slices(batches):
            texts = [render(list(zip(r, t))) for r, t in zip(pdf["role"], pdf["text"])]
            out = []
            for text in texts:
                code = tokenizer.encode(text, add_special_tokens=False)
                offsets = np.array(code.offsets, dtype=np.int32).reshape(-1, 2)
                spans = [(a, b) for role, _, a, b in parse(text) if role == learn_role and a < b]
                mask = token_mask(offsets, np.array(spans, dtype=np.int64).reshape(-1, 2))
                out.append((np.array(code.ids, dtype=np.int32), offsets[:, 0], offsets[:, 1], mask))
            columns = list(zip(*out)) if out else [[], [], [], []]
            yield pd.DataFrame({"conv_id": pdf["conv_id"], "formatted": texts, "token_ids": columns[0],
                                "token_starts": columns[1], "token_ends": columns[2], "loss_mask": columns[3]})

    schema = ("conv_id long, formatted string, token_ids array<int>, token_starts array<int>, "
              "token_ends array<int>, loss_mask array<boolean>")
    return whole.mapInPandas(formatted, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns and the learned texts recovered from the output of :func:`format_conversations`.

    Returns ``conv_id``, ``n_turns``, ``turns_text`` (role, line feed, text, line feed
    of each turn), ``loss_text`` (all text under the loss mask) and ``formatted_chars``.
    """

    def restored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _slices(batches):
            turns = [parse(t) for t in pdf["formatted"]]
            loss = [
                "".join(masked_texts(t, np.column_stack([a, b]), np.asarray(m, dtype=bool)))
                for t, a, b, m in zip(pdf["formatted"], pdf["token_starts"], pdf["token_ends"], pdf["loss_mask"])
            ]
            yield pd.DataFrame({
                "conv_id": pdf["conv_id"],
                "n_turns": [len(x) for x in turns],
                "turns_text": ["".join(f"{role}\n{text}\n" for role, text, _, _ in x) for x in turns],
                "loss_text": loss,
                "formatted_chars": [len(t) for t in pdf["formatted"]],
            })

    return formatted.select("conv_id", "formatted", "token_starts", "token_ends", "loss_mask").mapInPandas(
        restored, "conv_id long, n_turns long, turns_text string, loss_text string, formatted_chars long"
    )


def chat_digests(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations and summarise what the output holds: turns, learned text and lengths."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    back = read_back(format_conversations(conversations, os.path.join(folder, "byte_bpe_50k.json")))
    return back.select(
        "conv_id",
        "n_turns",
        F.sha2("turns_text", 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
