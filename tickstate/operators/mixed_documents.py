"""Raw stock documents whose field types differ, and a dimension kept current from their changes.

A schema would turn every value of an unexpected type into null. Here the fields stay JSON variants
until each is read by its own type, and whatever is unusual is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstate.sinks.tables import write_keyed_table
from tickstate.sinks.upsert import BATCH_COLUMN, finished_batch_ids

TEXT_FIELDS = ["symbol", "CompanyName"]
NUMBER_FIELDS = {"LastPrice": "double", "Volume": "long"}
FIELDS = [*TEXT_FIELDS, *NUMBER_FIELDS]
# A number as text: optional sign, digits, optional dot and digits, spaces around it.
PLAIN_NUMBER = r"\A *([+-]?[0-9]+(?:\.[0-9]+)?) *\z"
WHOLE_NUMBER = r"\A *([+-]?[0-9]+)(?:\.0+)? *\z"
WRAPPERS = ["$numberDecimal", "$numberLong"]


def parse_object(text: str) -> Column:
    """A JSON variant of text that is exactly one JSON object, else null.

    Spark's parser ignores what follows the first value. Text that also parses inside brackets and inside
    braces has nothing there.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    inside = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    one = F.try_variant_get(listed, "$[1]", "variant").isNull() & inside.isNotNull()
    return F.when(one & F.schema_of_variant(F.try_variant_get(listed, "$[0]", "variant")).startswith("OBJECT<"), F.try_parse_json(text))


def _number(raw: Column, kind: Column, target: str) -> Column:
    """A number, a plain number in text, or such text in a typed wrapper; null if it does not fit ``target``."""
    text = F.when(kind == "STRING", F.try_variant_get(raw, "$", "string"))
    for name in WRAPPERS:
        text = text.when(kind == f"OBJECT<`{name}`: STRING>", F.try_variant_get(raw, f"$['{name}']", "string"))
    is_number = kind.rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
    double = F.when(is_number, F.try_variant_get(raw, "$", "double")).otherwise(F.regexp_extract(text, PLAIN_NUMBER, 1).try_cast("double"))
    if target == "double":
        return F.when(F.abs(double) < float("inf"), double)
    digits = F.when(is_number & (kind != "DOUBLE"), F.try_variant_get(raw, "$", "string")).otherwise(text)
    exact = F.regexp_extract(digits, WHOLE_NUMBER, 1).try_cast("long")
    return F.when(kind == "DOUBLE", F.when(double == F.floor(double), double.try_cast("long"))).otherwise(exact)


def read_fields(changes: DataFrame, text: str = "fields") -> DataFrame:
    """``changes`` with the four stock fields in their usual types, and what was unusual about them.

    ``is_object`` tells whether the text is one JSON object, ``present`` names the fields that it has, nulls included, and
    ``odd`` holds name and raw JSON of every value that is of another type than usual or could not be read. A text
    that is no object is odd as a whole, under its column's name; a null text holds nothing.
    """
    raw = {f: F.try_variant_get("_object", f"$.{f}", "variant") for f in FIELDS}
    parsed = changes.withColumn("_object", parse_object(text)).withColumns({f"_{f}": v for f, v in raw.items()})
    parsed = parsed.withColumns({f"_kind_{f}": F.schema_of_variant(f"_{f}") for f in FIELDS})
    values = {f: F.when(F.col(f"_kind_{f}") == "STRING", F.try_variant_get(f"_{f}", "$", "string")) for f in TEXT_FIELDS}
    values |= {f: _number(F.col(f"_{f}"), F.col(f"_kind_{f}"), target) for f, target in NUMBER_FIELDS.items()}
    parsed = parsed.withColumns(values)
    usual = lambda f: F.col(f"_kind_{f}").rlike(r"\ASTRING\z" if f in TEXT_FIELDS else r"\A(BIGINT|DECIMAL|DOUBLE)")
    is_odd = lambda f: (F.col(f"_kind_{f}") != "VOID") & (F.col(f).isNull() | ~usual(f))
    odd = [F.when(is_odd(f), F.struct(F.lit(f).alias("field"), F.to_json(f"_{f}").alias("raw"))) for f in FIELDS]
    whole = F.when(F.col(text).isNotNull() & F.col("_object").isNull(), F.struct(F.lit(text).alias("field"), F.col(text).alias("raw")))
    not_null = lambda found: F.filter(F.array(*found), lambda x: x.isNotNull())
    return parsed.withColumns({
        "is_object": F.col("_object").isNotNull(),
        "present": not_null([F.when(F.col(f"_{f}").isNotNull(), F.lit(f)) for f in FIELDS]),
        "odd": F.array_sort(not_null([whole, *odd])),
    }).drop("_object", *(f"_{f}" for f in FIELDS), *(f"_kind_{f}" for f in FIELDS))


def odd_values(read: DataFrame) -> DataFrame:
    """One row per odd value of the output of :func:`read_fields`: ``change_no, field, raw``."""
    return read.select("change_no", F.inline("odd"))


def apply_changes(dimension: DataFrame, changes: DataFrame) -> DataFrame:
    """The ``dimension`` after all ``changes``, in order of ``change_no``, each number counting once.

    An insert stores a whole document in place of any other, an update sets the fields that it has if the document exists,
    and a delete removes it. So each field's last writer decides, and the last insert or delete decides whether
    the document exists. Both are maxima, which combine before the shuffle: no document's
    changes are ever sorted or gathered. Other operations, and fields that are no object, do nothing.
    """
    stored = dimension.select("_id", F.lit(None).cast("long").alias("change_no"), F.lit("insert").alias("op"), *FIELDS, F.array(*map(F.lit, FIELDS)).alias("present"))
    valid = F.col("is_object") & F.col("op").isin("insert", "update") | (F.col("op") == "delete")
    steps = stored.unionByName(read_fields(changes).filter(valid).select(*stored.columns))
    # A stored document counts as inserted before all changes: null is less than any number.
    at = lambda chosen, value: F.max(F.when(chosen, F.struct("change_no", value)))
    writes = lambda f: (F.col("op") == "insert") | (F.col("op") == "update") & F.array_contains("present", f)
    last = steps.groupBy("_id").agg(at(F.col("op") != "update", "op").alias("_last"), *(at(writes(f), f).alias(f) for f in FIELDS))
    return last.filter("_last.op = 'insert'").select("_id", *(F.col(f)[f].alias(f) for f in FIELDS))


def update_dimension(spark: SparkSession, target: str, changes: DataFrame) -> int | None:
    """Apply the changes that the table in ``target`` does not have yet; returns the last change it then holds.

    Each state of the dimension is a folder named for its last change, so a run goes on where the one before it ended, and
    one that failed half-way is done again. Start a table by writing the documents with :func:`start_dimension`.
    """
    done = finished_batch_ids(spark, target)[-1]
    new = changes.filter(F.col("change_no") > done)
    last = new.agg(F.max("change_no")).first()[0]
    if last is None:
        return done
    write_keyed_table(apply_changes(read_dimension(spark, target), new), f"{target}/{BATCH_COLUMN}={last}", "_id")
    return last


def start_dimension(documents: DataFrame, target: str) -> None:
    """Store ``documents`` as the state before any change."""
    write_keyed_table(documents.select("_id", *FIELDS), f"{target}/{BATCH_COLUMN}=0", "_id")


def read_dimension(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete state of the dimension."""
    return spark.read.parquet(f"{target}/{BATCH_COLUMN}={finished_batch_ids(spark, target)[-1]}")
