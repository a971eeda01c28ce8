"""Documents as of a time, claims on symbols, audiences and suggestions."""

from collections import defaultdict

import numpy as np
import pytest
from conftest import assert_same_rows, duckdb_rows, rows_of
from pyspark.sql import functions as F

from tickstate.operators import intervals, sessions, versions
from tickstate.plans import activity, history, history_sql

CASES = [
    (history.enrich_as_of_document_time, history_sql.ENRICH_AS_OF_DOCUMENT_TIME_SQL),
    (history.symbol_claim_overlaps, history_sql.SYMBOL_CLAIM_OVERLAPS_SQL),
    (activity.stock_peak_audience, history_sql.STOCK_PEAK_AUDIENCE_SQL),
    (activity.channel_delivery_report, history_sql.CHANNEL_DELIVERY_REPORT_SQL),
    (history.price_move_alerts, history_sql.PRICE_MOVE_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, small, job, sql):
    for folder in (odd, small):
        assert_same_rows(rows_of(job(spark, folder)), duckdb_rows(sql, folder))


@pytest.fixture(scope="module")
def changing(spark):
    """Made-up versions of eight documents that keep taking each other's three symbols."""
    rng = np.random.default_rng(6)
    rows = {(f"d{d}", int(t)): (["A", "B", "C", None][rng.integers(4)], float(i)) for i, (d, t) in enumerate(zip(rng.integers(0, 8, 150), rng.integers(0, 400_000, 150)))}
    df = spark.createDataFrame([(i, t, *v) for (i, t), v in rows.items()], "_id string, t long, symbol string, LastPrice double")
    df = df.withColumns({"UpdatedAt": F.timestamp_micros("t"), "CompanyName": F.lit("x"), "Volume": F.lit(1)})
    held = []
    for doc in {i for i, _ in rows}:
        times = sorted(t for i, t in rows if i == doc)
        held += [(doc, a, b, *rows[doc, a]) for a, b in zip(times, [*times[1:], float("inf")])]
    return df.unionByName(df.limit(9)), held


def test_messages_take_the_version_of_their_time(spark, changing):
    history_rows, held = changing
    asked = [(s, m) for s in ["A", "B", "C", "D", None] for m in [None, -5, *range(0, 420, 3), 1 << 62]]
    messages = spark.createDataFrame(asked, "stock_code string, epoch_ms long")
    expected = {}
    for symbol, m in asked:
        fits = [(a, doc, price) for doc, a, b, s, price in held if symbol and m is not None and s == symbol and a <= m * 1000 < b]
        expected[symbol, m] = max(fits)[2] if fits else None
    for width in (7, 1_000_000):
        found = versions.enrich_as_of(messages, history_rows, slice_millis=width).collect()
        assert len(found) == len(asked) and {(r["stock_code"], r["epoch_ms"]): r["LastPrice"] for r in found} == expected


def test_claims_overlap_once(spark, changing):
    history_rows, held = changing
    claims = defaultdict(list)
    for doc, a, b, symbol, _ in sorted(held):
        if claims[doc] and claims[doc][-1][2:] == (a, symbol):
            claims[doc][-1] = (claims[doc][-1][0], claims[doc][-1][1], b, symbol)
        else:
            claims[doc].append((doc, a, b, symbol))
    flat = [c for found in claims.values() for c in found if c[3]]
    expected = sorted((x[0], y[0], x[3], max(x[1], y[1]), min(x[2], y[2])) for x in flat for y in flat
                      if x[0] < y[0] and x[3] == y[3] and max(x[1], y[1]) < min(x[2], y[2]))
    found = versions.claim_overlaps(versions.symbol_claims(versions.version_periods(history_rows, [], slice_micros=5_000)))
    got = sorted((r["first_id"], r["second_id"], r["symbol"], r["since"], float("inf") if r["until"] is None else r["until"]) for r in found.collect())
    assert got == expected and got


def test_points_meet_the_intervals_around_them(spark):
    rng = np.random.default_rng(2)
    spans = [(int(k), i, int(a), None if n == 0 else int(a + n - 1)) for i, (k, a, n) in enumerate(zip(rng.integers(0, 3, 80), rng.integers(-50, 50, 80), rng.integers(0, 60, 80)))]
    points = [(k, p) for k in range(4) for p in [-(1 << 61), *range(-60, 130, 7), 1 << 61]]
    left, right = spark.createDataFrame(points, "k int, at long"), spark.createDataFrame(spans, "k int, span int, a long, b long")
    expected = sorted((p, s[1]) for k, p in points for s in spans if s[0] == k and s[2] <= p and (s[3] is None or p < s[3]))
    for buckets in (1, 7, 1000):
        found = intervals.points_in_intervals(left, right, "k", "at", "a", "b", buckets)
        assert sorted((r["at"], r["span"]) for r in found.collect()) == expected
    assert intervals.points_in_intervals(left, right.limit(0), "k", "at", "a", "b").count() == 0


def test_spans_that_touch_share_a_moment(spark):
    spans = spark.createDataFrame([("a", 0, 5), ("a", 5, 9), ("a", 6, 6), ("a", 20, 21), ("b", 3, 3)], "k string, begins long, ends long")
    found = {r["k"]: (r["visits"], r["peak"], r["peak_at"].microsecond) for r in sessions.peak_overlap(spans, "k").collect()}
    assert found == {"a": (4, 2, 5), "b": (1, 1, 3)}


def _exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_audience_moves_visits_and_changes_once(spark, small):
    assert _exchanges(activity.stock_peak_audience(spark, small)) <= 4


def test_visits_go_on_across_slices(spark):
    times = [0, 1799, 3599, 5399, 7200, 7200, 9001]
    rows = spark.createDataFrame([("c", "s", t) for t in times], "source_ip string, stock_code string, t long")
    found = sessions.visits(rows.withColumn("timestamp", F.timestamp_seconds("t")))
    assert sorted((r["begins"] // 10**6, r["ends"] // 10**6) for r in found.collect()) == [(0, 5399), (7200, 7200), (9001, 9001)]
