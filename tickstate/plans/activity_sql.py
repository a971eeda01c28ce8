"""DuckDB SQL that states what the feed analytics jobs return."""

from __future__ import annotations

from tickstate.plans.feed_sql import DECODED_MESSAGES_CTE

COUNTED_CTE = DECODED_MESSAGES_CTE + """,
counted AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", source_ip, stock_code, epoch_ms
  FROM decoded WHERE length(stock_code) > 0
)"""

DELAYS_CTE = COUNTED_CTE + """,
delays AS (
  SELECT *, epoch_us("timestamp") // 1000 AS record_ms, epoch_us("timestamp") // 1000 - epoch_ms AS delay_ms
  FROM counted WHERE epoch_ms IS NOT NULL
)"""

REQUESTS_PER_SYMBOL_DAILY_SQL = "WITH" + COUNTED_CTE + """
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, stock_code, count(*) AS messages, count(DISTINCT source_ip) AS clients
FROM counted GROUP BY 1, 2"""

REQUESTS_PER_CLIENT_DAILY_SQL = "WITH" + COUNTED_CTE + """
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, source_ip, count(*) AS messages, count(DISTINCT stock_code) AS symbols
FROM counted GROUP BY 1, 2"""

TOP_SYMBOLS_PER_DAY_SQL = "WITH" + COUNTED_CTE + """,
daily AS (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, stock_code, count(*) AS messages FROM counted GROUP BY 1, 2)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY messages DESC, stock_code) AS INTEGER) AS rank,
       stock_code, messages
FROM daily QUALIFY rank <= 10"""

HOT_CLIENT_SHARE_SQL = "WITH" + COUNTED_CTE + """
SELECT source_ip, count(*) AS messages, count(*) / (SELECT count(*) FROM counted) AS share
FROM counted WHERE source_ip IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM counted)"""

DELIVERY_DELAY_STATS_SQL = "WITH" + DELAYS_CTE + """,
ranked AS (
  SELECT "partition", delay_ms, row_number() OVER (PARTITION BY "partition" ORDER BY delay_ms) AS pos,
         count(*) OVER (PARTITION BY "partition") AS n
  FROM delays
)
SELECT "partition", any_value(n) AS messages, min(delay_ms) AS min_delay_ms,
       min(CASE WHEN pos = (n * 50 + 99) // 100 THEN delay_ms END) AS p50_delay_ms,
       min(CASE WHEN pos = (n * 99 + 99) // 100 THEN delay_ms END) AS p99_delay_ms,
       max(delay_ms) AS max_delay_ms
FROM ranked GROUP BY 1"""

LATE_MESSAGE_REPORT_SQL = "WITH" + DELAYS_CTE + """
SELECT topic, "partition", "offset", source_ip, stock_code, epoch_ms, record_ms, delay_ms
FROM delays WHERE delay_ms > 3600000"""

CLIENT_SYMBOL_ACTIVITY_SQL = "WITH" + COUNTED_CTE + """
SELECT coalesce(source_ip, '') || '|' || coalesce(stock_code, '') AS rowkey, count(*) AS messages,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       CAST(count(DISTINCT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS distinct_days
FROM counted GROUP BY 1"""

FEED_MINUTE_THROUGHPUT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", date_trunc('minute', "timestamp") AS minute,
                  coalesce(octet_length(value), 0) AS bytes, key IS NULL AS null_key FROM feed_messages)
SELECT minute, "partition", count(*) AS messages, CAST(sum(bytes) AS BIGINT) AS value_bytes,
       CAST(sum(CASE WHEN null_key THEN 1 ELSE 0 END) AS BIGINT) AS null_keys
FROM d GROUP BY 1, 2"""

CLIENT_WATCHLISTS_SQL = "WITH" + COUNTED_CTE + """
SELECT source_ip, list_sort(list(DISTINCT stock_code)) AS symbols, CAST(count(DISTINCT stock_code) AS INTEGER) AS n_symbols,
       count(*) AS messages
FROM counted WHERE source_ip IS NOT NULL GROUP BY 1"""

PARTITION_OFFSET_HEALTH_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM feed_messages),
p AS (SELECT *, lag("offset") OVER w AS prev_offset, lag("timestamp") OVER w AS prev_ts
      FROM d WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")),
s AS (SELECT topic, "partition", count(*) AS distinct_offsets,
             coalesce(sum(CASE WHEN "offset" - prev_offset - 1 < 1000000 THEN "offset" - prev_offset - 1 END), 0) AS gaps,
             count(CASE WHEN "timestamp" < prev_ts THEN 1 END) AS backwards
      FROM p GROUP BY 1, 2),
c AS (SELECT topic, "partition", count(*) AS rows, min("offset") AS min_offset, max("offset") AS max_offset,
             min("timestamp") AS first_ts, max("timestamp") AS last_ts FROM feed_messages GROUP BY 1, 2)
SELECT c.topic, c."partition", rows, distinct_offsets, rows - distinct_offsets AS redelivered, min_offset, max_offset,
       CAST(gaps AS BIGINT) AS gaps, first_ts, last_ts, backwards
FROM c JOIN s USING (topic, "partition")"""

CLIENT_SESSIONS_SQL = "WITH" + COUNTED_CTE + """,
c AS (SELECT * FROM counted WHERE source_ip IS NOT NULL),
t AS (SELECT DISTINCT source_ip, "timestamp" FROM c),
f AS (SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                      OR "timestamp" - lag("timestamp") OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
      FROM t WINDOW w AS (PARTITION BY source_ip ORDER BY "timestamp")),
g AS (SELECT *, sum(new_session) OVER (PARTITION BY source_ip ORDER BY "timestamp") AS sid FROM f),
s AS (SELECT source_ip, sid, min("timestamp") AS session_start FROM g GROUP BY 1, 2),
e AS (SELECT c.*, s.session_start FROM c JOIN g USING (source_ip, "timestamp") JOIN s USING (source_ip, sid))
SELECT source_ip, session_start, max("timestamp") AS session_end, count(*) AS messages, count(DISTINCT stock_code) AS symbols
FROM e GROUP BY 1, 2"""

REQUESTS_DEDUP_SQL = """
SELECT request_id, source_ip, stock_code, requested_at, channel, user_agent, count(*) AS copies
FROM quote_requests GROUP BY ALL"""

LATEST_REQUEST_PER_CLIENT_SYMBOL_SQL = """
SELECT source_ip, stock_code, arg_max(request_id, (requested_at, request_id)) AS request_id, max(requested_at) AS requested_at,
       arg_max({'c': channel}, (requested_at, request_id)).c AS channel, count(*) AS requests
FROM quote_requests GROUP BY source_ip, stock_code"""

HEAVY_HITTER_SYMBOLS_SQL = "WITH" + COUNTED_CTE + """,
d AS (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, stock_code, count(*) AS messages_est FROM counted GROUP BY 1, 2)
SELECT day, stock_code, messages_est FROM d
WHERE messages_est >= 0.01 * (SELECT count(*) FROM counted c WHERE CAST(c."timestamp" AT TIME ZONE 'UTC' AS DATE) = d.day)"""

EXACT_DISTINCT_CLIENTS_SQL = "WITH" + COUNTED_CTE + """
SELECT stock_code, count(DISTINCT source_ip) AS clients FROM counted WHERE source_ip IS NOT NULL GROUP BY 1"""

EXACT_DELAY_RANKS_SQL = "WITH" + DELAYS_CTE + """
SELECT "partition", delay_ms FROM delays"""

REQUESTS_PER_CHANNEL_DAILY_SQL = """
WITH d AS (SELECT DISTINCT request_id, source_ip, stock_code, requested_at, channel FROM quote_requests)
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, channel, count(*) AS requests, count(DISTINCT source_ip) AS clients,
       count(DISTINCT stock_code) AS symbols
FROM d GROUP BY 1, 2"""

SYMBOL_HOURLY_PROFILE_SQL = "WITH" + COUNTED_CTE + """,
h AS (SELECT stock_code, CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS messages FROM counted GROUP BY 1, 2)
SELECT stock_code, hour, messages, messages / sum(messages) OVER (PARTITION BY stock_code) AS share FROM h"""

PRODUCER_RETRY_REPORT_SQL = "WITH" + DECODED_MESSAGES_CTE + """,
sends AS (
  SELECT topic, "partition", key, value, count(DISTINCT "offset") AS sends
  FROM decoded WHERE epoch_ms IS NOT NULL GROUP BY topic, "partition", key, value
)
SELECT topic, "partition", count(*) AS payloads, count(*) FILTER (WHERE sends > 1) AS retried_payloads,
       CAST(sum(sends - 1) AS BIGINT) AS extra_sends, max(sends) AS max_sends
FROM sends GROUP BY 1, 2"""


FEED_LOG_RECONCILIATION_SQL = "WITH" + DECODED_MESSAGES_CTE + """,
found AS (
  SELECT DISTINCT source_ip, coalesce(stock_code, '') AS code, epoch_us(requested_at) // 1000 AS ms, 1 AS l, 0 AS d FROM quote_requests
  UNION ALL
  SELECT DISTINCT source_ip, coalesce(stock_code, ''), epoch_ms, 0, 1 FROM decoded
  WHERE epoch_ms BETWEEN -62135596800000 AND 253402300799999
), r AS (SELECT source_ip, code, ms, sum(l) AS l, sum(d) AS d FROM found GROUP BY ALL)
SELECT DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER) AS day, source_ip, CAST(sum(l) AS BIGINT) AS logged,
       CAST(sum(d) AS BIGINT) AS delivered, CAST(sum(l * d) AS BIGINT) AS matched
FROM r GROUP BY 1, 2"""
