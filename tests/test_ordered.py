"""The sliced order operators against brute-force Python on random inputs."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickstate.operators.ordered import nearest_rank_percentiles, with_previous

keys = st.sampled_from(["hot", "a", "b"])
values = st.integers(min_value=-10_000, max_value=10_000)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(keys, values), min_size=1, max_size=60, unique=True), st.integers(1, 5000))
def test_previous_value_per_key(spark, rows, width):
    df = spark.createDataFrame(rows, "k string, v long")
    got = {(r["k"], r["v"]): r["prev_v"] for r in with_previous(df, ["k"], "v", F.floor(F.col("v") / width)).collect()}
    for k in {k for k, _ in rows}:
        vs = sorted(v for kk, v in rows if kk == k)
        for i, v in enumerate(vs):
            assert got[(k, v)] == (vs[i - 1] if i else None)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(keys, values), min_size=1, max_size=80), st.integers(1, 3000))
def test_nearest_rank_percentiles(spark, rows, width):
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r["k"]: r for r in nearest_rank_percentiles(df, "k", "v", [1, 50, 90, 100], bucket_width=width).collect()}
    for k in {k for k, _ in rows}:
        vs = sorted(v for kk, v in rows if kk == k)
        n = len(vs)
        r = got[k]
        assert (r["messages"], r["min"], r["max"]) == (n, vs[0], vs[-1])
        for p in (1, 50, 90, 100):
            assert r[f"p{p}"] == vs[(n * p + 99) // 100 - 1]


def test_event_session_starts_agree_with_sessions(spark, odd):
    from tickstate.operators.sessions import sessions, with_session_start
    from tickstate.plans.activity import counted

    events = counted(spark, odd).filter("source_ip is not null")
    tagged = with_session_start(events, slice_seconds=600)
    per_start = tagged.groupBy("source_ip", "session_start").agg(
        F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("messages"),
        F.count_distinct("stock_code").alias("symbols"),
    )
    assert tagged.count() == events.count()
    got = sorted(map(tuple, per_start.collect()), key=repr)
    assert got == sorted(map(tuple, sessions(events).select(*per_start.columns).collect()), key=repr)
