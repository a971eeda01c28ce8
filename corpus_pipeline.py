"""Prepare the documents of a folder as tokenized training text, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of
side tables; it works on all of them and returns documents with the same columns.
The last one returns token ids.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstate.llm import bpe, decontaminate, simhash, suffix_array, toxicity
from tickstate.llm.stored import stored
from tickstate.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the prediction threshold; null and empty texts stay."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "toxic"])
    model = toxicity.fit(spark, toxicity.labelled_sample(spark, docs, labels))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return toxicity.score_toxicity(rows, model).filter(F.col("score") < toxicity.PREDICT_AT).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group; null ids come last, and of rows with equal id and text, one stays."""
    key = "_row_key"
    named = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), F.xxhash64("text"))
    rows = docs.withColumn(key, named)
    groups = simhash.near_duplicates(spark, rows, id_col=key)
    first = groups.filter(F.col(key) == F.col("component_id")).select(key).distinct()
    return rows.join(first, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the 100-byte passages that earlier text holds; a character cut in two goes whole."""
    found = suffix_array.drop_repeated_bytes(spark, docs)

    @F.pandas_udf("string")
    def whole_characters(kept: pd.Series) -> pd.Series:
        return kept.map(lambda data: data.decode("utf-8", "ignore"), na_action="ignore")

    cut = F.col("n_removed") > 0
    text = F.when(cut, whole_characters(F.when(cut, F.col("kept")))).otherwise(F.col("row.text"))
    new = found.select("row", text.alias("text"))
    columns = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return new.select(*(columns.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    items = decontaminate.benchmark_items(read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))
    return decontaminate.without_leaks(docs, items)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, their number, and a digest of the text decoded from them."""
    coded = bpe.encode_decode(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    return coded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_text),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing what each one keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name)
    return docs
