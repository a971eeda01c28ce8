"""Feed analytics jobs checked against SQL over the same tables."""

import pytest
from conftest import assert_same_rows, duckdb_rows, rows_of

from tickstate.plans import activity, activity_sql

CASES = [
    ("requests_per_symbol_daily", "REQUESTS_PER_SYMBOL_DAILY_SQL"),
    ("requests_per_client_daily", "REQUESTS_PER_CLIENT_DAILY_SQL"),
    ("top_symbols_per_day", "TOP_SYMBOLS_PER_DAY_SQL"),
    ("hot_client_share", "HOT_CLIENT_SHARE_SQL"),
    ("delivery_delay_stats", "DELIVERY_DELAY_STATS_SQL"),
    ("late_message_report", "LATE_MESSAGE_REPORT_SQL"),
    ("client_symbol_activity", "CLIENT_SYMBOL_ACTIVITY_SQL"),
    ("feed_minute_throughput", "FEED_MINUTE_THROUGHPUT_SQL"),
    ("client_watchlists", "CLIENT_WATCHLISTS_SQL"),
    ("partition_offset_health", "PARTITION_OFFSET_HEALTH_SQL"),
    ("requests_per_channel_daily", "REQUESTS_PER_CHANNEL_DAILY_SQL"),
    ("symbol_hourly_profile", "SYMBOL_HOURLY_PROFILE_SQL"),
    ("producer_retry_report", "PRODUCER_RETRY_REPORT_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_activity_matches_sql(spark, odd, job, sql):
    assert_same_rows(rows_of(getattr(activity, job)(spark, odd)), duckdb_rows(getattr(activity_sql, sql), odd))


def test_sliced_health_matches_unsliced(spark, odd):
    from tickstate.operators.activity import partition_health

    fm = spark.read.parquet(f"{odd}/feed_messages.parquet")
    assert rows_of(partition_health(fm, slice_width=97)) == rows_of(partition_health(fm))


def test_exact_percentiles_with_narrow_buckets(spark):
    from tickstate.operators.ordered import nearest_rank_percentiles

    values = [(g, v) for g in range(3) for v in [5, -3, 7, 7, 100, 2, 0, 9, 11, -40][: 4 + 3 * g]]
    df = spark.createDataFrame(values, "g int, v long")
    got = {r["g"]: (r["messages"], r["p50"], r["p99"]) for r in nearest_rank_percentiles(df, "g", "v", [50, 99], bucket_width=3).collect()}
    for g in range(3):
        vs = sorted(v for gg, v in values if gg == g)
        n = len(vs)
        assert got[g] == (n, vs[(n * 50 + 99) // 100 - 1], vs[(n * 99 + 99) // 100 - 1])
