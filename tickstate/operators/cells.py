"""Wide-column cells: newest versions, row extraction, reports, history, maps and profiles.

Cells are rows of ``row_key, family, qualifier, version, value`` (bytes for the key
and value). Every operator aggregates with map-side combining, so a row or cell with
very many versions costs no more than a small one after the exchange.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstate.functions import bytes_to_text, is_valid_text, shortest_decimal
from tickstate.functions.numbers import shortest_scientific
from tickstate.operators.ordered import with_previous

CELL_KEY = ["row_key", "family", "qualifier"]
# The two cells of an employee row that the report shows, with their labels.
EMPLOYEE_CELLS = [("personal", "name"), ("personal", "registerts")]


def distinct_cells(cells: DataFrame) -> DataFrame:
    """Stored cells with exported repeats counted once; the key becomes UTF-8 text."""
    return cells.select(bytes_to_text("row_key").alias("row_key"), "family", "qualifier", "version", "value").distinct()


def newest_cells(cells: DataFrame) -> DataFrame:
    """The greatest version of every (row_key, family, qualifier), value as UTF-8 text."""
    newest = distinct_cells(cells).groupBy(*CELL_KEY).agg(F.max(F.struct("version", "value")).alias("_n"))
    return newest.select(*CELL_KEY, F.col("_n.version").alias("version"), bytes_to_text("_n.value").alias("value"))


def extract_cells(cells: DataFrame, wanted: Sequence[tuple[str, str]] = EMPLOYEE_CELLS,
                  names: Sequence[str] | None = None) -> DataFrame:
    """One row per row key with the newest value of each wanted ``(family, qualifier)``.

    Rows that hold none of the wanted cells are kept with NULLs, because the
    aggregation is conditional rather than a filter before grouping.
    """
    names = list(names or [q for _, q in wanted])
    rows = cells.select(bytes_to_text("row_key").alias("row_key"), "family", "qualifier", "version", "value")
    aggs = [
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.struct("version", "value"))).alias(f"_{i}")
        for i, (fam, qual) in enumerate(wanted)
    ]
    out = rows.groupBy("row_key").agg(*aggs)
    return out.select("row_key", *[bytes_to_text(f"_{i}.value").alias(n) for i, n in enumerate(names)])


def report_lines(extracted: DataFrame, wanted: Sequence[tuple[str, str]] = EMPLOYEE_CELLS,
                 names: Sequence[str] | None = None) -> DataFrame:
    """``Rowkey:<key>`` then ``<family>.<qualifier>:<value>`` per wanted cell, TAB-separated; absent cells print ``null``."""
    names = list(names or [q for _, q in wanted])
    parts = [F.concat(F.lit("Rowkey:"), F.col("row_key"))]
    for (fam, qual), n in zip(wanted, names):
        parts.append(F.concat(F.lit(f"{fam}.{qual}:"), F.coalesce(F.col(n), F.lit("null"))))
    return extracted.select("row_key", F.concat_ws("\t", *parts).alias("line"))


def version_history(cells: DataFrame, slice_width: int = 86_400_000) -> DataFrame:
    """Every stored version with ``valid_to``, the next greater version of the same cell.

    The next version is found as the previous one in descending order, sliced by
    ``slice_width`` of version so a cell with a huge history is spread over tasks.
    """
    d = distinct_cells(cells).withColumn("_neg", -F.col("version"))
    paired = with_previous(d, CELL_KEY, "_neg", F.floor(F.col("_neg") / F.lit(slice_width)))
    return paired.select(
        *CELL_KEY, "version", bytes_to_text("value").alias("value"), (-F.col("prev__neg")).alias("valid_to"),
        F.col("prev__neg").isNull().alias("is_current"),
    )


def cells_to_map(newest: DataFrame) -> DataFrame:
    """Each row's current cells as a map from ``family:qualifier`` to value text."""
    entry = F.struct(F.concat_ws(":", "family", "qualifier"), F.col("value"))
    out = newest.groupBy("row_key").agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))
    return out.select("row_key", "cells", F.size("cells").cast("int").alias("n_cells"))


def qualifier_profile(cells: DataFrame) -> DataFrame:
    """Per column (family, qualifier): rows carrying it, versions, empty and non-UTF-8 values, version range."""
    d = distinct_cells(cells)
    per_cell = d.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.sum((F.octet_length("value") == 0).cast("long")).alias("_empty"),
        F.sum((~is_valid_text("value")).cast("long")).alias("_bad"),
        F.min("version").alias("_first"), F.max("version").alias("_last"),
    )
    return per_cell.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("row_keys"), F.sum("_versions").alias("cells"), F.max("_versions").alias("max_versions"),
        F.sum("_empty").alias("empty_values"), F.sum("_bad").alias("bad_utf8"),
        F.min("_first").alias("first_version"), F.max("_last").alias("last_version"),
    )


def table_to_cells(table: DataFrame, key: str, family: str, version: int, columns: Sequence[str]) -> DataFrame:
    """One cell per non-NULL column value of a keyed table.

    The qualifier is the column name in upper case; doubles are written as their
    shortest plain decimal, so pivoting the cells back restores the table exactly.
    """
    doubles = [c for c in columns if dict(table.dtypes)[c] in ("double", "float")]
    staged = table.select(key, *columns, *[shortest_scientific(c).alias(f"_sci_{c}") for c in doubles])
    as_text = [
        (shortest_decimal(c, f"_sci_{c}") if c in doubles else F.col(c).cast("string")).alias(c.upper())
        for c in columns
    ]
    wide = staged.select(F.col(key).alias("_key"), *as_text)
    long = wide.unpivot(["_key"], [c.upper() for c in columns], "qualifier", "_text").filter(F.col("_text").isNotNull())
    return long.select(
        F.col("_key").cast("binary").alias("row_key"), F.lit(family).alias("family"), "qualifier",
        F.lit(version).cast("long").alias("version"), F.col("_text").cast("binary").alias("value"),
    )


def cells_of_wide_rows(table: DataFrame, columns: Mapping[str, tuple[str, str]], key: str = "row_key") -> DataFrame:
    """Cells of a wide table as live connectors deliver it: a row per key and a binary column per cell.

    ``columns`` gives the family and qualifier of each cell column. A NULL is no cell, an empty
    value is one. Such tables hold only newest values, so ``version`` is 0. Columns are taken
    by position, because qualifiers may differ in case alone or hold dots.
    """
    plain = table.toDF(*[f"_{i}" for i in range(len(table.columns))])
    cells = [
        F.struct(F.lit(columns[c][0]).alias("family"), F.lit(columns[c][1]).alias("qualifier"),
                 F.lit(0).cast("long").alias("version"), F.col(f"_{i}").cast("binary").alias("value"))
        for i, c in enumerate(table.columns) if c in columns
    ]
    rows = plain.select(F.col(f"_{table.columns.index(key)}").alias("row_key"), F.explode(F.array(*cells)).alias("_cell"))
    return rows.select("row_key", "_cell.*").filter(F.col("value").isNotNull())
