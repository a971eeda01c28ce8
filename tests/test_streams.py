"""Streaming jobs: each drained stream equals its batch counterpart, under any split into
batches, across restarts and replays."""

import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows, duckdb_rows, rows_of
from pyspark.sql import functions as F

from tickstate.operators.enrich import STATE_COLUMNS
from tickstate.plans import activity, activity_sql, feed, feed_sql, history_sql, streams
from tickstate.sinks.upsert import connector_sink
from tickstate.sources.messages import ENVELOPE, read_message_stream
from tickstate.streaming import deliveries, enrich_upsert, feeds, lateness, sessions, windows
from tickstate.streaming.runner import run_to_end


def split_feed(folder, base, parts):
    """Write the feed as ``parts`` files of consecutive offsets, one after another."""
    table = pq.read_table(os.path.join(base, "feed_messages.parquet")).sort_by([("offset", "ascending")])
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return folder


def test_enrich_upsert_stream_matches_backfill(spark, odd):
    assert_same_rows(rows_of(streams.feed_enrich_upsert_stream(spark, odd)), duckdb_rows(feed_sql.FEED_STATE_BACKFILL_SQL, odd))


def test_enrich_upsert_in_batches_restart_and_replay(spark, odd, tmp_path):
    src = split_feed(str(tmp_path / "feed"), odd, 4)
    work = str(tmp_path / "work")
    target = streams.run_enrich_upsert(spark, src, odd, work, max_files_per_trigger=1)
    expected = duckdb_rows(feed_sql.FEED_STATE_BACKFILL_SQL, odd)
    assert_same_rows(rows_of(enrich_upsert.read_enriched_state(spark, target)), expected)
    from tickstate.sinks.upsert import batch_ids

    assert len(batch_ids(spark, target)) == 4
    # A restart with the same checkpoint finds nothing new.
    streams.run_enrich_upsert(spark, src, odd, work, max_files_per_trigger=1)
    assert len(batch_ids(spark, target)) == 4
    # Replaying batch 2 rewrites its folder and changes nothing.
    batch = spark.read.parquet(os.path.join(src, "part-002.parquet"))
    from tickstate.operators.enrich import ARRIVAL_ORDER
    from tickstate.operators.latest import desc_nulls_last
    from tickstate.sinks.upsert import write_batch

    write_batch(enrich_upsert.enriched_state_batch(batch, feed.dimension(spark, odd)), target, 2, ["rowkey"],
                desc_nulls_last(*ARRIVAL_ORDER))
    assert_same_rows(rows_of(enrich_upsert.read_enriched_state(spark, target)), expected)
    # Compaction gives the same rows, and the old target stays readable.
    compacted = streams.compacted_state(spark, target, str(tmp_path / "compact"))
    assert_same_rows(rows_of(compacted), expected)
    assert_same_rows(rows_of(enrich_upsert.read_enriched_state(spark, target)), expected)


def test_a_batch_is_sorted_once_and_a_snapshot_not_at_all(spark, tmp_path):
    from tickstate.sinks import upsert

    order, read = [F.col("n").desc()], lambda at: upsert.read_state(spark, str(tmp_path / at), ["k"], order)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    for i in range(2):
        upsert.write_batch(spark.range(6).selectExpr(f"cast(id % 3 + {i} as string) k", f"id + {i} n"), str(tmp_path / "old"), i, ["k"], order)
    assert plan(read("old")).count("Sort [") == 1
    upsert.compact(spark, str(tmp_path / "old"), str(tmp_path / "new"), ["k"], order)
    assert rows_of(read("new")) == rows_of(read("old")) == {("0", 3): 1, ("1", 4): 1, ("2", 5): 1, ("3", 6): 1}
    assert "Sort [" not in plan(read("new")) and "Exchange" not in plan(read("new"))


def test_new_checkpoint_rejected_for_used_target(spark, odd, tmp_path):
    src = split_feed(str(tmp_path / "feed"), odd, 2)
    target = streams.run_enrich_upsert(spark, src, odd, str(tmp_path / "a"), max_files_per_trigger=1)
    stream = read_message_stream(spark, src)
    with pytest.raises(ValueError):
        enrich_upsert.start_enrich_upsert(stream, lambda: feed.dimension(spark, odd), target, str(tmp_path / "new_ck"))


def test_foreach_batch_rows_once(spark, odd, tmp_path):
    src = split_feed(str(tmp_path / "feed"), odd, 3)
    stream = read_message_stream(spark, src, max_files_per_trigger=1)
    run_to_end(feeds.start_decoded_batches(stream, str(tmp_path / "b"), str(tmp_path / "ck")))
    out = feeds.read_batches(spark, str(tmp_path / "b"))
    assert sorted(r[0] for r in out.select("batch_id").distinct().collect()) == [0, 1, 2]
    assert_same_rows(rows_of(out.drop("batch_id")), duckdb_rows(feed_sql.DECODE_MESSAGES_SQL, odd))


def test_landing_and_dedup_streams(spark, odd):
    from pyspark.sql import functions as F

    from tickstate.functions import utc_date

    landed = streams.feed_raw_landing_stream(spark, odd)
    raw = spark.read.parquet(f"{odd}/feed_messages.parquet")
    assert rows_of(landed) == rows_of(raw.withColumn("day", utc_date("timestamp")))
    assert landed.filter(F.col("day") != F.to_date(F.col("timestamp"))).count() == 0
    distinct = streams.feed_dedup_stream(spark, odd)
    assert rows_of(distinct) == rows_of(raw.drop("timestampType").distinct())


@pytest.mark.parametrize("slide,window", [(None, "1 minute"), ("1 minute", "5 minutes")])
def test_symbol_counts_stream_in_batches(spark, odd, tmp_path, slide, window):
    src = split_feed(str(tmp_path / "feed"), odd, 3)
    stream = read_message_stream(spark, src, max_files_per_trigger=1)
    run_to_end(windows.start_symbol_counts(stream, str(tmp_path / "c"), str(tmp_path / "ck"), window=window, slide=slide))
    got = windows.read_symbol_counts(spark, str(tmp_path / "c"))
    compacted = windows.read_symbol_counts(spark, windows.compact_symbol_counts(spark, str(tmp_path / "c"), str(tmp_path / "c2")))
    assert rows_of(compacted) == rows_of(got)
    from tickstate.plans import streams_sql

    sql = streams_sql.SYMBOL_COUNTS_SLIDING_STREAM_SQL if slide else streams_sql.SYMBOL_COUNTS_TUMBLING_STREAM_SQL
    assert_same_rows(rows_of(got), duckdb_rows(sql, odd))


def test_sessions_are_appended_once_in_any_batches(spark, odd, tmp_path):
    expected = duckdb_rows(activity_sql.CLIENT_SESSIONS_SQL, odd)
    assert_same_rows(rows_of(activity.client_sessions(spark, odd)), expected)
    raw = spark.read.parquet(f"{odd}/feed_messages.parquet")
    # Batches of neighbouring offsets, and batches that hold messages of the whole week each.
    by_offset = split_feed(str(tmp_path / "feed"), odd, 3)
    mixed = str(tmp_path / "mixed")
    for i in range(3):
        raw.filter(f"pmod(offset, 3) = {i}").coalesce(1).write.mode("append").parquet(mixed)
    for n, src in enumerate((by_offset, mixed)):
        stream = read_message_stream(spark, src, max_files_per_trigger=1)
        assert_same_rows(rows_of(streams.run_client_sessions(spark, stream, str(tmp_path / f"work{n}"))), expected)


def test_sessions_close_while_the_stream_runs(spark, tmp_path):
    # Made-up messages of one client: two sessions, then another client's message a day later.
    feed_dir, day = tmp_path / "feed", datetime(2026, 3, 2, tzinfo=timezone.utc)
    times = [[0, 30, 61], [60 * 24], [60 * 24 + 1]]
    stream = lambda: read_message_stream(spark, str(feed_dir), max_files_per_trigger=1)
    seen = []
    for i, minutes in enumerate(times):
        rows = [(bytearray(b"b" if i else b"a"), bytearray(b"S,1"), "t", 0, m, day + timedelta(minutes=m), 0) for m in minutes]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(str(feed_dir))
        run_to_end(sessions.start_client_sessions(stream(), str(tmp_path / "s"), str(tmp_path / "ck"), watermark_delay="1 hour"))
        seen.append(spark.read.schema(sessions.SESSIONS).parquet(str(tmp_path / "s")).orderBy("session_start").select("source_ip", "messages").collect())
    assert seen == [[], [("a", 2), ("a", 1)], [("a", 2), ("a", 1)]]


def test_open_sessions_are_carried_over_batches_in_files(spark, tmp_path):
    # Made-up messages of one client, two minutes in each batch: a session of five hours, a redelivered copy, and a new session.
    day, seen = datetime(2026, 3, 2, tzinfo=timezone.utc), []
    for batch in [[0, 30], [60, 90], [90, 120], [150, 180], [210, 240], [270, 300], [500, 501], [700, 701]]:
        rows = [(bytearray(b"a"), bytearray(f"S{m % 60},1".encode()), "t", 0, m, day + timedelta(minutes=m), 0) for m in batch]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        stream = read_message_stream(spark, str(tmp_path / "feed"))
        run_to_end(sessions.start_client_sessions(stream, str(tmp_path / "s"), str(tmp_path / "ck"), watermark_delay="1 hour"))
        found = sessions.read_client_sessions(spark, str(tmp_path / "s")).orderBy("session_start").collect()
        seen.append([((r["session_end"] - r["session_start"]).seconds // 60, r["messages"], r["symbols"]) for r in found])
    assert seen == [[]] * 6 + [[(300, 11, 2)], [(300, 11, 2), (1, 2, 2)]]
    assert not (tmp_path / "ck/state").exists()  # nothing is held in memory between batches


def test_undelivered_requests_are_reported_as_their_time_passes(spark, tmp_path):
    # Made-up requests (id, minute) and messages (minute of the request, record minute); the clocks are an hour apart at most.
    day, seen = datetime(2026, 3, 2, tzinfo=timezone.utc), []
    at = lambda minute: day + timedelta(minutes=minute)
    for log, sent in [([(1, 0), (2, 5)], [(0, 60)]), ([(3, 100), (2, 5)], [(7, 130)]), ([(4, 300)], [(100, 161), (300, 300)]), ([(5, 600)], [(600, 600)])]:
        rows = [(i, "a", "S", at(m), "web", None) for i, m in log]
        spark.createDataFrame(rows, streams.REQUEST_LOG).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        rows = [(bytearray(b"a"), bytearray(f"S,{int(at(m).timestamp() * 1000)}".encode()), "t", 0, r, at(r), 0) for m, r in sent]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(str(tmp_path / "sent"))
        requests = read_message_stream(spark, str(tmp_path / "log"), schema=streams.REQUEST_LOG)
        run_to_end(deliveries.start_undelivered_report(requests, read_message_stream(spark, str(tmp_path / "sent")), str(tmp_path / "lost"),
                                                       str(tmp_path / "ck"), watermark_delay="30 minutes"))
        seen.append(sorted(r["request_id"] for r in deliveries.read_undelivered_requests(spark, str(tmp_path / "lost")).collect()))
    assert seen == [[], [2], [2, 3], [2, 3]]
    assert not (tmp_path / "ck/state").exists()  # nothing is held in memory between batches


def test_undelivered_requests_in_any_batches(spark, odd, small, tmp_path):
    for folder in (odd, small):
        assert_same_rows(rows_of(streams.undelivered_requests_stream(spark, folder)), duckdb_rows(history_sql.UNDELIVERED_REQUESTS_SQL, folder))
    for table, key in (("quote_requests", "request_id"), ("gateway_messages", "offset")):
        rows = spark.read.parquet(f"{odd}/{table}.parquet")
        for i in range(3):
            rows.filter(f"pmod({key}, 3) = {i}").coalesce(1).write.mode("append").parquet(str(tmp_path / table))
    log = read_message_stream(spark, str(tmp_path / "quote_requests"), schema=streams.REQUEST_LOG, max_files_per_trigger=1)
    sent = read_message_stream(spark, str(tmp_path / "gateway_messages"), max_files_per_trigger=1)
    assert_same_rows(rows_of(streams.run_undelivered_report(spark, log, sent, str(tmp_path / "w"))), duckdb_rows(history_sql.UNDELIVERED_REQUESTS_SQL, odd))


def test_late_messages_have_their_own_table(spark, odd, tmp_path):
    expected = duckdb_rows(history_sql.FEED_LATE_CAPTURE_SQL, odd)
    assert_same_rows(rows_of(streams.feed_late_capture_stream(spark, odd)), expected)
    src = split_feed(str(tmp_path / "feed"), odd, 4)
    for _ in range(2):  # the second run finds nothing new
        stream = read_message_stream(spark, src, max_files_per_trigger=1)
        run_to_end(lateness.start_late_capture(stream, str(tmp_path / "t"), str(tmp_path / "ck")))
        rows = lateness.read_on_time_and_late(spark, str(tmp_path / "t"))
        assert_same_rows(rows_of(rows.drop("late").selectExpr("*", "false late")), expected)
    assert 0 < rows.filter("late").count() < rows.count()


def test_a_message_from_the_future_makes_no_other_late(spark, tmp_path):
    # Made-up messages: offset, event minute and record minute.
    day = datetime(2026, 3, 2, tzinfo=timezone.utc)
    for batch in [[(1, 60, 60), (2, 9000, 61)], [(3, 50, 62), (4, 49, 62), (5, 70, 71)], [(6, 59, 71)]]:
        rows = [(bytearray(b"a"), bytearray(f"S,{int((day + timedelta(minutes=e)).timestamp() * 1000)}".encode()), "t", 0, o, day + timedelta(minutes=r), 0) for o, e, r in batch]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        run_to_end(lateness.start_late_capture(read_message_stream(spark, str(tmp_path / "feed")), str(tmp_path / "t"), str(tmp_path / "ck")))
    late = lateness.read_on_time_and_late(spark, str(tmp_path / "t")).filter("late").collect()
    assert sorted(r["offset"] for r in late) == [4, 6]


def test_a_database_gets_each_touched_key_once_and_never_an_older_row(spark, odd, tmp_path):
    src = split_feed(str(tmp_path / "feed"), odd, 4)
    os.utime(os.path.join(src, "part-001.parquet"), (2_000_000, 2_000_000))  # the second quarter comes last
    handed, write = [], connector_sink("parquet", {"path": str(tmp_path / "db")})

    def sink(rows, batch_id):
        write(rows.selectExpr("*", f"{batch_id} AS batch_id"), batch_id)
        handed.append(batch_id)

    for _ in range(2):  # the second run finds nothing new
        stream = read_message_stream(spark, src, max_files_per_trigger=1)
        run_to_end(enrich_upsert.start_state_updates(stream, lambda: feed.dimension(spark, odd), sink, str(tmp_path / "ck")))
    rows = spark.read.parquet(str(tmp_path / "db"))
    assert handed == [0, 1, 2, 3] and rows.groupBy("rowkey", "batch_id").count().filter("count > 1").count() == 0
    last = rows.withColumn("n", F.expr("row_number() over (partition by rowkey order by batch_id desc)")).filter("n = 1")
    assert_same_rows(rows_of(last.select(*STATE_COLUMNS)), duckdb_rows(feed_sql.FEED_STATE_BACKFILL_SQL, odd))


def test_requests_publish_stream(spark, odd):
    from tickstate.plans import state_sql

    assert_same_rows(rows_of(streams.requests_publish_stream(spark, odd)), duckdb_rows(state_sql.REQUESTS_PUBLISH_SQL, odd))


def test_upserts_continue_on_a_compacted_target(spark, odd, tmp_path):
    full = split_feed(str(tmp_path / "all"), odd, 4)
    src = tmp_path / "feed"
    src.mkdir()
    for i in range(2):
        os.link(os.path.join(full, f"part-{i:03d}.parquet"), src / f"part-{i:03d}.parquet")
    work = str(tmp_path / "work")
    target = streams.run_enrich_upsert(spark, str(src), odd, work, max_files_per_trigger=1)
    new_target = enrich_upsert.compact_enriched_state(spark, target, str(tmp_path / "compacted"))
    for i in range(2, 4):
        os.link(os.path.join(full, f"part-{i:03d}.parquet"), src / f"part-{i:03d}.parquet")
    stream = read_message_stream(spark, str(src), max_files_per_trigger=1)
    query = enrich_upsert.start_enrich_upsert(stream, lambda: feed.dimension(spark, odd), new_target, f"{work}/checkpoint")
    run_to_end(query)
    from tickstate.sinks.upsert import batch_ids

    assert batch_ids(spark, new_target) == [1, 2, 3]
    assert_same_rows(rows_of(enrich_upsert.read_enriched_state(spark, new_target)),
                     duckdb_rows(feed_sql.FEED_STATE_BACKFILL_SQL, odd))


def test_dimension_is_reloaded_for_every_batch(spark, odd, tmp_path):
    from pyspark.sql import functions as F

    full = split_feed(str(tmp_path / "all"), odd, 2)
    src = tmp_path / "feed"
    src.mkdir()
    os.link(os.path.join(full, "part-000.parquet"), src / "part-000.parquet")
    dim_path = str(tmp_path / "dim")
    feed.dimension(spark, odd).write.parquet(dim_path)

    def load():
        return spark.read.parquet(dim_path)

    work = str(tmp_path / "work")
    target = f"{work}/state"
    run_to_end(enrich_upsert.start_enrich_upsert(read_message_stream(spark, str(src), max_files_per_trigger=1), load,
                                                 target, f"{work}/checkpoint"))
    first = {r["rowkey"]: r["last_price"] for r in enrich_upsert.read_enriched_state(spark, target).collect()}
    # Every price changes before the second file arrives.
    feed.dimension(spark, odd).withColumn("LastPrice", F.col("LastPrice") + 1000).write.mode("overwrite").parquet(dim_path)
    os.link(os.path.join(full, "part-001.parquet"), src / "part-001.parquet")
    run_to_end(enrich_upsert.start_enrich_upsert(read_message_stream(spark, str(src), max_files_per_trigger=1), load,
                                                 target, f"{work}/checkpoint"))
    second_batch = spark.read.parquet(f"{target}/batch_id=1").select("rowkey").distinct()
    touched = {r[0] for r in second_batch.collect()}
    after = {r["rowkey"]: r["last_price"] for r in enrich_upsert.read_enriched_state(spark, target).collect()}
    for key, price in after.items():
        if key in touched:
            assert price is None or price >= 1000
        else:
            assert price == first[key]
    assert touched and set(first) - touched


def test_landing_and_dedup_survive_a_restart(spark, odd, tmp_path):
    full = split_feed(str(tmp_path / "all"), odd, 4)
    src = tmp_path / "feed"
    src.mkdir()
    raw = spark.read.parquet(f"{odd}/feed_messages.parquet")

    def run():
        stream = read_message_stream(spark, str(src), max_files_per_trigger=1)
        run_to_end(feeds.start_raw_landing(stream, str(tmp_path / "landed"), str(tmp_path / "ck_land")))
        stream = read_message_stream(spark, str(src), max_files_per_trigger=1)
        run_to_end(feeds.start_dedup(stream, str(tmp_path / "distinct"), str(tmp_path / "ck_dedup")))

    for i in range(2):
        os.link(os.path.join(full, f"part-{i:03d}.parquet"), src / f"part-{i:03d}.parquet")
    run()
    run()
    for i in range(2, 4):
        os.link(os.path.join(full, f"part-{i:03d}.parquet"), src / f"part-{i:03d}.parquet")
    run()
    landed = spark.read.parquet(str(tmp_path / "landed")).drop("day")
    assert rows_of(landed.select(*raw.columns)) == rows_of(raw)
    distinct = spark.read.parquet(str(tmp_path / "distinct"))
    assert rows_of(distinct) == rows_of(raw.drop("timestampType").distinct())


def test_bounded_state_variants_match_when_the_delay_covers_the_data(spark, odd, tmp_path):
    src = split_feed(str(tmp_path / "feed"), odd, 3)
    raw = spark.read.parquet(f"{odd}/feed_messages.parquet")
    stream = read_message_stream(spark, src, max_files_per_trigger=1)
    run_to_end(feeds.start_dedup(stream, str(tmp_path / "d"), str(tmp_path / "ck_d"), watermark_delay="30 days"))
    assert rows_of(spark.read.parquet(str(tmp_path / "d"))) == rows_of(raw.drop("timestampType").distinct())
    exact_stream = read_message_stream(spark, src, max_files_per_trigger=1)
    run_to_end(windows.start_symbol_counts(exact_stream, str(tmp_path / "c1"), str(tmp_path / "ck_c1")))
    bounded_stream = read_message_stream(spark, src, max_files_per_trigger=1)
    run_to_end(windows.start_symbol_counts(bounded_stream, str(tmp_path / "c2"), str(tmp_path / "ck_c2"),
                                           watermark_delay="30 days"))
    assert rows_of(windows.read_symbol_counts(spark, str(tmp_path / "c2"))) == rows_of(
        windows.read_symbol_counts(spark, str(tmp_path / "c1")))


@pytest.mark.parametrize("job,sql", [
    ("feed_dedup_stream", "FEED_DEDUP_STREAM_SQL"),
    ("feed_raw_landing_stream", "FEED_RAW_LANDING_STREAM_SQL"),
    ("symbol_counts_tumbling_stream", "SYMBOL_COUNTS_TUMBLING_STREAM_SQL"),
    ("symbol_counts_sliding_stream", "SYMBOL_COUNTS_SLIDING_STREAM_SQL"),
])
def test_stream_jobs_match_sql(spark, odd, job, sql):
    from tickstate.plans import streams_sql

    assert_same_rows(rows_of(getattr(streams, job)(spark, odd)), duckdb_rows(getattr(streams_sql, sql), odd))


def test_landing_does_not_sort(spark, small, monkeypatch):
    name, held = "spark.sql.maxConcurrentOutputFileWriters", []
    monkeypatch.setattr(streams, "run_to_end", lambda query: (held.append(int(spark.conf.get(name))), run_to_end(query)))
    before = spark.conf.get(name)
    assert streams.feed_raw_landing_stream(spark, small).count() == spark.read.parquet(f"{small}/feed_messages.parquet").count()
    assert held == [16] and spark.conf.get(name) == before
