"""Wide-column and quote CSV jobs checked against SQL, plus round trips and edge cases."""

import pytest
from conftest import  rows_of

from tickstate.plans import cells


def test_report_lines_edge_cases(spark):
    from tickstate.operators.cells import extract_cells, report_lines

    # Made-up employee cells: several name versions, a row without the wanted cells, a repeated cell.
    rows = [("e1", "personal", "name", 1, "Ann"), ("e1", "personal", "name", 2, "Anna"),
            ("e1", "personal", "registerts", 1, "1605242152"), ("e2", "personal", "name", 1, "Bo"),
            ("e3", "work", "name", 1, "Ops"), ("e3", "work", "name", 1, "Ops")]
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version long, value string")
    df = df.selectExpr("cast(row_key as binary) row_key", "family", "qualifier", "version", "cast(value as binary) value")
    got = {r["line"] for r in report_lines(extract_cells(df)).collect()}
    assert got == {
        "Rowkey:e1\tpersonal.name:Anna\tpersonal.registerts:1605242152",
        "Rowkey:e2\tpersonal.name:Bo\tpersonal.registerts:null",
        "Rowkey:e3\tpersonal.name:null\tpersonal.registerts:null",
    }


def test_table_to_cells_round_trip(spark, odd):
    from pyspark.sql import functions as F

    out = cells.table_to_cells(spark, odd)
    back = out.groupBy(F.col("row_key").cast("string").alias("rowkey")).pivot(
        "qualifier", ["STOCK_CODE", "STOCK_NAME", "LAST_PRICE", "TIMESTAMP"]
    ).agg(F.first(F.col("value").cast("string")))
    back = back.select("rowkey", F.col("STOCK_CODE").alias("stock_code"), F.col("STOCK_NAME").alias("stock_name"),
                       F.col("LAST_PRICE").cast("double").alias("last_price"), F.col("TIMESTAMP").alias("timestamp"))
    # A row whose value columns are all NULL has no cells, so only rows with a value come back.
    state = spark.read.parquet(f"{odd}/stock_state.parquet")
    with_value = state.filter("coalesce(stock_code, stock_name, cast(last_price as string), timestamp) is not null")
    assert rows_of(back) == rows_of(with_value)
    texts = {r[0] for r in out.filter("qualifier = 'LAST_PRICE'").selectExpr("cast(value as string)").collect()}
    assert all("." in t and "E" not in t for t in texts)


def test_report_text_dataset_holds_every_line(spark, small):
    import glob
    import os

    keyed = cells.employee_cell_report(spark, small)
    folder = keyed.inputFiles()[0].split("/keyed/")[0].replace("file://", "").replace("file:", "")
    text = spark.read.text(os.path.join(folder, "report"))
    assert glob.glob(os.path.join(folder, "report", "part-*"))
    assert sorted(r[0] for r in text.collect()) == sorted(r["line"] for r in keyed.collect())
