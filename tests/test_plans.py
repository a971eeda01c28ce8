"""Physical plans keep the properties that matter on large inputs."""

import contextlib
import io
import re

from tickstate.plans import activity, feed


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_backfill_shuffles_once_and_stays_in_the_jvm(spark, small):
    plan = plan_text(feed.state_from_messages(feed.feed(spark, small), feed.dimension(spark, small)))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert not re.search(r"EvalPython|FlatMapGroupsInPandas|MapInPandas", plan)
    feed_scan = next(line for line in plan.splitlines() if "feed_messages.parquet" in line)
    assert "ReadSchema: struct<key:binary,value:binary,partition:int,offset:bigint>" in feed_scan
    dim_scan = next(line for line in plan.splitlines() if "stock_docs.parquet" in line)
    assert "Volume" not in dim_scan and "PushedFilters: [IsNotNull(symbol)]" in dim_scan
    assert "BroadcastHashJoin" in plan


def test_as_of_cutoff_reaches_the_scan(spark, small):
    plan = plan_text(feed.state_as_of(spark, small))
    scan = next(line for line in plan.splitlines() if "feed_messages.parquet" in line)
    assert re.search(r"PushedFilters: \[IsNotNull\(timestamp\), LessThan\(timestamp,", scan)


def test_counted_messages_deduplicate_narrow_rows(spark, small):
    plan = plan_text(activity.counted(spark, small))
    scan = next(line for line in plan.splitlines() if "feed_messages.parquet" in line)
    assert "timestampType" not in scan
    assert "HashAggregate" in plan and "SortAggregate" not in plan
