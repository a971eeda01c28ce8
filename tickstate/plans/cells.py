"""Wide-column jobs over the employee cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstate.operators import cells as ops
from tickstate.sinks.tables import write_table, write_text
from tickstate.sources.cells import read_cells
from tickstate.tables import new_work_dir, read_table, table_path

# Cell form of the keyed state table: column family and the version stamped on every cell.
STATE_CELL_FAMILY = "0"
STATE_CELL_VERSION = 1772409600000
STATE_VALUE_COLUMNS = ["stock_code", "stock_name", "last_price", "timestamp"]


def employee_cells(spark: SparkSession, base: str) -> DataFrame:
    return read_cells(spark, table_path(base, "emp_cells"))


def wide_column_newest_cells(spark: SparkSession, base: str) -> DataFrame:
    """The newest version of every cell of the wide-column table."""
    return ops.newest_cells(employee_cells(spark, base))


def extract_cells(spark: SparkSession, base: str) -> DataFrame:
    """One row per employee with the newest personal name and registration time."""
    return ops.extract_cells(employee_cells(spark, base))


def employee_cell_report(spark: SparkSession, base: str) -> DataFrame:
    """Write one labelled text line per employee row and return the lines with their keys."""
    lines = ops.report_lines(ops.extract_cells(employee_cells(spark, base)))
    out = new_work_dir(spark, "employee_cell_report")
    keyed = spark.read.parquet(write_table(lines, f"{out}/keyed"))
    write_text(keyed, f"{out}/report")
    return keyed


def cells_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every stored cell version with the range during which it was current."""
    return ops.version_history(employee_cells(spark, base))


def cells_to_map(spark: SparkSession, base: str) -> DataFrame:
    """Each wide-column row flattened into one map of its current cells."""
    return ops.cells_to_map(ops.newest_cells(employee_cells(spark, base)))


def cells_qualifier_profile(spark: SparkSession, base: str) -> DataFrame:
    """How many rows carry each column, with versions, empty and non-UTF-8 values."""
    return ops.qualifier_profile(employee_cells(spark, base))


def table_to_cells(spark: SparkSession, base: str) -> DataFrame:
    """Write the keyed state table in cell form, one cell per non-NULL value, and return the cells."""
    state = read_table(spark, base, "stock_state")
    cells = ops.table_to_cells(state, "rowkey", STATE_CELL_FAMILY, STATE_CELL_VERSION, STATE_VALUE_COLUMNS)
    return spark.read.parquet(write_table(cells, new_work_dir(spark, "table_to_cells")))
