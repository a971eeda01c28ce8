"""State-table, dimension, quarantine and publishing jobs checked against SQL."""

import pytest
from conftest import assert_same_rows, duckdb_rows, rows_of

from tickstate.plans import feed, state, state_sql

CASES = [
    (state.state_merge_upsert, "STATE_MERGE_UPSERT_SQL"),
    (state.state_snapshot_diff, "STATE_SNAPSHOT_DIFF_SQL"),
    (state.state_stale_keys, "STATE_STALE_KEYS_SQL"),
    (state.state_refresh_prices, "STATE_REFRESH_PRICES_SQL"),
    (state.state_key_audit, "STATE_KEY_AUDIT_SQL"),
    (feed.dimension_dedup, "DIMENSION_DEDUP_SQL"),
    (feed.dimension_validate, "DIMENSION_VALIDATE_SQL"),
    (feed.unknown_symbol_counts, "UNKNOWN_SYMBOL_COUNTS_SQL"),
    (feed.enrichment_match_rate, "ENRICHMENT_MATCH_RATE_SQL"),
    (feed.feed_quarantine_malformed, "FEED_QUARANTINE_MALFORMED_SQL"),
    (feed.feed_reencode_clean, "FEED_REENCODE_CLEAN_SQL"),
    (feed.requests_publish, "REQUESTS_PUBLISH_SQL"),
    (state.client_symbol_churn, "CLIENT_SYMBOL_CHURN_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_state_jobs_match_sql(spark, odd, job, sql):
    assert_same_rows(rows_of(job(spark, odd)), duckdb_rows(getattr(state_sql, sql), odd))


def test_merge_is_idempotent(spark, odd):
    from tickstate.operators.state import merge_state

    current = spark.read.parquet(f"{odd}/stock_state.parquet")
    updates = feed.state_from_messages(feed.feed(spark, odd), feed.dimension(spark, odd))
    once = merge_state(current, updates)
    assert rows_of(merge_state(once, updates)) == rows_of(once)


def test_reencoded_messages_decode_back(spark, odd):
    from tickstate.operators.messages import decode_messages

    out = feed.feed_reencode_clean(spark, odd)
    back = decode_messages(out.withColumn("topic", out["partition"]))
    assert back.filter("source_ip is null or epoch_ms is null or stock_code = ''").count() == 0
    assert back.count() == out.count()


def test_publish_fails_when_the_target_exists(spark, tmp_path):
    from tickstate.sinks.publish import publish

    msgs = spark.createDataFrame([(b"10.0.0.1", b"0101.HK,1000")], "key binary, value binary")
    path = publish(msgs, path=str(tmp_path / "topic"))
    with pytest.raises(Exception):
        publish(msgs, path=path)
    assert spark.read.parquet(path).count() == 1
