"""DuckDB SQL that states what the drained streaming jobs hold."""

from __future__ import annotations

from tickstate.plans.activity_sql import COUNTED_CTE


def _window_counts_sql(minutes: int) -> str:
    """Counts per (window_start, stock_code) for windows of ``minutes`` starting at every whole UTC minute."""
    return "WITH" + COUNTED_CTE + f""",
ev AS (SELECT stock_code, floor(epoch_ms / 60000) AS minute_no FROM counted
       WHERE epoch_ms IS NOT NULL AND floor(epoch_ms / 1000) BETWEEN -62135596800 AND 253402300799),
w AS (SELECT stock_code, minute_no - k AS start_no FROM ev, range({minutes}) r(k))
SELECT to_timestamp(start_no * 60) AS window_start, to_timestamp((start_no + {minutes}) * 60) AS window_end,
       stock_code, count(*) AS messages
FROM w GROUP BY start_no, stock_code"""


SYMBOL_COUNTS_TUMBLING_STREAM_SQL = _window_counts_sql(1)

SYMBOL_COUNTS_SLIDING_STREAM_SQL = _window_counts_sql(5)

FEED_DEDUP_STREAM_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM feed_messages"""

FEED_RAW_LANDING_STREAM_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType,
       CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day
FROM feed_messages"""
