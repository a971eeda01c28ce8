"""Price, listing, reconciliation, repair and live upsert jobs checked against SQL."""

import pytest

from tickstate.plans import  feed


def test_wide_rows_feed_the_cell_report(spark):
    from tickstate.operators.cells import cells_of_wide_rows, extract_cells, newest_cells

    # Made-up wide rows: columns that differ in case alone, an empty value and a missing one.
    wide = spark.createDataFrame([(b"e1", b"Ann", b"", b"x"), (b"e2", None, b"7", None)], "row_key binary, a binary, b binary, c binary")
    wide = wide.toDF("row_key", "personal:name", "personal:registerts", "personal:Name")
    columns = {c: tuple(c.split(":")) for c in wide.columns[1:]}
    cells = cells_of_wide_rows(wide, columns)
    assert newest_cells(cells).count() == 4
    assert {tuple(r) for r in extract_cells(cells).collect()} == {("e1", "Ann", ""), ("e2", None, "7")}
