"""Request-log jobs against SQL, and approximate jobs against their exact answers and error bounds."""

from collections import defaultdict

from conftest import assert_same_rows, duckdb_rows, rows_of

from tickstate.plans import activity, activity_sql


def test_requests_dedup(spark, odd):
    got = activity.requests_dedup(spark, odd)
    assert_same_rows(rows_of(got), duckdb_rows(activity_sql.REQUESTS_DEDUP_SQL, odd))
    assert got.count() == got.select("request_id").distinct().count()


def test_latest_request(spark, odd):
    assert_same_rows(rows_of(activity.latest_request_per_client_symbol(spark, odd)),
                     duckdb_rows(activity_sql.LATEST_REQUEST_PER_CLIENT_SYMBOL_SQL, odd))


def test_heavy_hitters_exact(spark, odd):
    assert_same_rows(rows_of(activity.heavy_hitter_symbols_approx(spark, odd)),
                     duckdb_rows(activity_sql.HEAVY_HITTER_SYMBOLS_SQL, odd))


def test_distinct_clients_within_bounds(spark, medium):
    exact = {r[0]: r[1] for r in duckdb_rows(activity_sql.EXACT_DISTINCT_CLIENTS_SQL, medium)}
    est = {r["stock_code"]: r["clients_est"] for r in activity.distinct_clients_per_symbol_approx(spark, medium).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15


def test_delay_quantiles_within_rank_bound(spark, medium):
    values = defaultdict(list)
    for (p, d), n in duckdb_rows(activity_sql.EXACT_DELAY_RANKS_SQL, medium).items():
        values[p].extend([d] * n)
    for r in activity.delay_quantiles_approx(spark, medium).collect():
        vs = sorted(values[r["partition"]])
        n = len(vs)
        assert r["messages"] == n
        for q, est in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"]), (0.99, r["p99_ms"])):
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n
