"""The keyed-state backfill and its building blocks, checked against SQL over the same tables."""

import pytest
from conftest import assert_same_rows, duckdb_rows, rows_of

from tickstate.plans import feed, feed_sql


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_backfill_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of(feed.feed_state_backfill(spark, base)), duckdb_rows(feed_sql.FEED_STATE_BACKFILL_SQL, base))


def test_decode_matches_sql(spark, odd):
    assert_same_rows(rows_of(feed.decoded(spark, odd)), duckdb_rows(feed_sql.DECODE_MESSAGES_SQL, odd))


def test_enriched_rows_match_sql(spark, odd):
    assert_same_rows(rows_of(feed.enriched_state_rows(spark, odd)), duckdb_rows(feed_sql.ENRICHED_STATE_ROWS_SQL, odd))


def test_state_history_matches_sql_and_backfill(spark, odd):
    history = feed.state_history(spark, odd)
    assert_same_rows(rows_of(history), duckdb_rows(feed_sql.STATE_HISTORY_SQL, odd))
    current = history.filter("is_current").select("rowkey", "stock_code", "stock_name", "last_price", "timestamp")
    assert_same_rows(rows_of(current), duckdb_rows(feed_sql.FEED_STATE_BACKFILL_SQL, odd))
    sliced = feed.state_history(spark, odd, slice_width=7)
    assert rows_of(sliced) == rows_of(history)
