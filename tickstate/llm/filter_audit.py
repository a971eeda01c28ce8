"""What each corpus filter removes alone, in every order, and on average over all orders.

Filters fail documents independently of each other, so the number of documents that each set
of filters (a coalition) removes settles everything else: a filter's step in some order is the
difference of two coalitions, and its Shapley value is the difference of two potentials.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstate.llm.stored import stored
from tickstate.tables import read_table

TEXT_FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
MARKUP = "[#$%&*|]"
_KINDS = ["documents", "good", "toxic"]


def with_text_failures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``failed``, the bits of the text filters that each text fails; null counts as empty.

    1: under 200 words; 2: under half of the words are different; 4: over 3 % of the characters are
    ASCII capitals; 8: holds a markup character. The texts are read once and split in the JVM.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    inner = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.split(inner, r"[\x20\x09-\x0D]+")
    counted = docs.withColumns({
        "_words": F.when(inner == "", 0).otherwise(F.size(words)),
        "_distinct": F.size(F.array_distinct(words)),
        "_capitals": F.regexp_count(text, F.lit("[A-Z]")),
        "_chars": F.char_length(text),
        "_markup": text.rlike(MARKUP),
    })
    fails = [
        F.col("_words") < MIN_WORDS,
        100 * F.col("_distinct") < MIN_DISTINCT_PERCENT * F.col("_words"),
        100 * F.col("_capitals") > MAX_CAPITALS_PERCENT * F.col("_chars"),
        F.col("_markup"),
    ]
    bits = sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))
    return counted.withColumn("failed", bits).drop("_words", "_distinct", "_capitals", "_chars", "_markup")


def count_failures(rows: DataFrame, copy_bit: int) -> DataFrame:
    """Documents, good ones and toxic ones per (part, set of failed filters).

    ``rows`` holds ``part``, ``doc_id``, ``digest`` (of the text), ``failed``, ``good`` and ``toxic``
    (0 or 1). A document also fails ``copy_bit`` if one with a smaller id has the same digest,
    whatever its part. Null ids come after all others and are equal among themselves, as are
    repeated ids. Copies are counted before they meet, so a text that fills a third of all rows
    costs no more than a few rows.
    """
    kind = ["digest", "part", "failed", "good", "toxic"]
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")
    per_doc = rows.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("_n"))
    per_text = per_doc.groupBy(*kind).agg(
        F.sum("_n").alias("_n"), F.min(F.struct(key.alias("key"), F.col("_n").alias("n"))).alias("_first"),
    )
    first = per_text.groupBy("digest").agg(F.min("_first.key").alias("_key"), F.sum("_n").alias("_all"))
    copied = first.filter(F.col("_all") > 1).select("digest", "_key")
    marked = per_text.join(copied, "digest", "left")
    originals = F.when(F.col("_key").isNull(), F.col("_n")).when(F.col("_first.key") == F.col("_key"), F.col("_first.n")).otherwise(0)
    split = F.array(
        F.struct(F.col("failed").alias("failed"), originals.alias("n")),
        F.struct(F.col("failed").bitwiseOR(F.lit(copy_bit)).alias("failed"), (F.col("_n") - originals).alias("n")),
    )
    both = marked.select("part", "good", "toxic", F.inline(split))
    return both.groupBy("part", "failed").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
    )


def coalition_removals(counts: DataFrame, filters: str) -> DataFrame:
    """Per part, ``removed``: for each coalition of filters, as bits, how many documents it removes.

    The array's position is the coalition's number; 0 removes nothing. ``total`` holds all documents.
    """
    coalitions = F.explode(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1))).alias("coalition")
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    sums = counts.select("*", coalitions).groupBy("part", "coalition").agg(
        *(F.coalesce(F.sum(F.when(hit, F.col(k))), F.lit(0)).alias(k) for k in _KINDS), F.sum("documents").alias("total"),
    )
    return sums.groupBy("part").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("coalition", *_KINDS))), lambda c: F.struct(*(c[k].alias(k) for k in _KINDS))).alias("removed"),
        F.max("total").alias("total"),
    )


def potentials(removed: Column, n_filters: int) -> Column:
    """The Hart-Mas-Colell potential of every coalition, times the factorial of ``n_filters``.

    A coalition's potential is its own value plus the potentials of the coalitions that lack one of
    its members, divided by its size. Members have smaller numbers than their coalition, so one pass
    in ascending order finds them all; the factor keeps every potential a whole number.
    """
    def extend(known: Column, coalition: Column) -> Column:
        without = [
            F.when(coalition.bitwiseAND(F.lit(1 << i)) != 0, F.get(known, coalition.bitwiseXOR(F.lit(1 << i)))).otherwise(F.lit(0))
            for i in range(n_filters)
        ]
        whole = F.get(removed, coalition)["documents"] * factorial(n_filters) + sum(without, F.lit(0))
        return F.concat(known, F.array(F.call_function("div", whole, F.bit_count(coalition))))

    start = F.array(F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << n_filters) - 1)), start, extend)


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step, from the output of :func:`count_failures`.

    ``filters`` has one letter per bit of ``failed``. ``removed``, ``good_lost`` and ``toxic_lost`` count
    what the step removes, ``redundant`` what its filter fails but an earlier step removed,
    ``unique_fails`` what no other filter would remove, and ``kept`` what is left after the step.
    ``shapley`` is the filter's removals summed over all orders. No documents, no rows.
    """
    everything = (1 << len(filters)) - 1
    games = coalition_removals(counts, filters)
    games = games.withColumn("_potential", potentials(F.col("removed"), len(filters)))
    orders = F.explode(F.array(*(F.lit("".join(p)) for p in permutations(filters)))).alias("filter_order")
    steps = games.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    place = {i: F.instr("filter_order", letter) for i, letter in enumerate(filters)}
    bits = lambda chosen: sum((F.when(chosen(p), 1 << i).otherwise(0) for i, p in place.items()), F.lit(0))
    steps = steps.withColumns({"_before": bits(lambda p: p < F.col("step")), "_own": bits(lambda p: p == F.col("step"))})
    value = lambda coalition, kind="documents": F.get("removed", coalition)[kind]
    after = F.col("_before") + F.col("_own")
    gain = lambda kind: value(after, kind) - value(F.col("_before"), kind)
    rest = F.lit(everything) - F.col("_own")
    return steps.select(
        "part", "filter_order", "step",
        (F.col("total") - value(after)).alias("kept"),
        gain("documents").alias("removed"),
        (value(F.col("_own")) - gain("documents")).alias("redundant"),
        (value(F.lit(everything)) - value(rest)).alias("unique_fails"),
        gain("good").alias("good_lost"),
        gain("toxic").alias("toxic_lost"),
        (F.get("_potential", F.lit(everything)) - F.get("_potential", rest)).alias("shapley"),
    )


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the four text filters and the copy filter over ``docs``, per language.

    ``docs`` holds doc_id, text and lang, ``labels`` doc_id, quality and toxic; other columns are not
    read. A null language counts as the empty one, a null text as an empty one; documents
    without a label are neither good nor toxic, and one with several labels has the greatest of each.
    What the texts fail is stored, so they are read once.
    """
    rows = with_text_failures(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part")))
    rows = rows.select("doc_id", "part", "failed", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    rows = stored(docs.sparkSession, rows, "filter_failures")
    marks = labels.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"),
    )
    known = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    return audit_orders(count_failures(known, 1 << TEXT_FILTERS.index("E")), TEXT_FILTERS)


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How five filters of the folder's documents overlap, in every order of applying them."""
    return audit_text_filters(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
