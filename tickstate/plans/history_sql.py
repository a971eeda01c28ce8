"""DuckDB SQL that states what the jobs on document history return."""

from __future__ import annotations

from tickstate.plans.activity_sql import COUNTED_CTE
from tickstate.plans.feed_sql import DECODED_MESSAGES_CTE

ENRICH_AS_OF_DOCUMENT_TIME_SQL = "WITH" + DECODED_MESSAGES_CTE + """,
v AS (SELECT *, lead(UpdatedAt) OVER (PARTITION BY _id ORDER BY UpdatedAt) AS until
      FROM (SELECT DISTINCT _id, symbol, CompanyName, LastPrice, Volume, UpdatedAt FROM stock_docs_history)),
t AS (SELECT DISTINCT stock_code, epoch_ms FROM decoded WHERE stock_code IS NOT NULL AND epoch_ms IS NOT NULL),
m AS (SELECT t.stock_code, t.epoch_ms, v.*, row_number() OVER (PARTITION BY t.stock_code, t.epoch_ms ORDER BY UpdatedAt DESC, _id DESC) AS n
      FROM t JOIN v ON v.symbol = t.stock_code AND CAST(t.epoch_ms AS HUGEINT) * 1000 >= epoch_us(UpdatedAt)
                   AND (until IS NULL OR CAST(t.epoch_ms AS HUGEINT) * 1000 < epoch_us(until)))
SELECT source_ip, stock_code, epoch_ms, "partition", "offset", CompanyName, LastPrice, Volume, UpdatedAt
FROM decoded LEFT JOIN (FROM m WHERE n = 1) USING (stock_code, epoch_ms)"""

SYMBOL_CLAIM_OVERLAPS_SQL = "WITH" + COUNTED_CTE + """,
v AS (SELECT *, lead(UpdatedAt) OVER w AS until, CASE WHEN symbol IS DISTINCT FROM lag(symbol) OVER w THEN 1 ELSE 0 END AS turn
      FROM (SELECT DISTINCT _id, symbol, UpdatedAt FROM stock_docs_history) WINDOW w AS (PARTITION BY _id ORDER BY UpdatedAt)),
r AS (SELECT *, sum(turn) OVER (PARTITION BY _id ORDER BY UpdatedAt) AS run FROM v WHERE symbol IS NOT NULL),
c AS (SELECT _id, symbol, min(UpdatedAt) AS a, CASE WHEN count(until) = count(*) THEN max(until) END AS b FROM r GROUP BY _id, symbol, run),
o AS (SELECT x._id AS first_id, y._id AS second_id, x.symbol, greatest(x.a, y.a) AS overlap_from, least(x.b, y.b) AS overlap_to
      FROM c x JOIN c y ON x.symbol = y.symbol AND x._id < y._id AND (x.b IS NULL OR y.a < x.b) AND (y.b IS NULL OR x.a < y.b))
SELECT o.*, (SELECT count(*) FROM counted m WHERE m.stock_code = o.symbol AND CAST(epoch_ms AS HUGEINT) * 1000 >= epoch_us(overlap_from)
             AND (overlap_to IS NULL OR CAST(epoch_ms AS HUGEINT) * 1000 < epoch_us(overlap_to))) AS messages
FROM o"""

STOCK_PEAK_AUDIENCE_SQL = "WITH" + COUNTED_CTE + """,
f AS (SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
      FROM (SELECT DISTINCT source_ip, stock_code, "timestamp" FROM counted WHERE source_ip IS NOT NULL)
      WINDOW w AS (PARTITION BY source_ip, stock_code ORDER BY "timestamp")),
g AS (SELECT *, sum(fresh) OVER (PARTITION BY source_ip, stock_code ORDER BY "timestamp") AS nth FROM f),
s AS (SELECT source_ip, stock_code, min("timestamp") AS a, max("timestamp") AS b FROM g GROUP BY source_ip, stock_code, nth),
p AS (SELECT x.stock_code, x.a, count(*) AS clients
      FROM (SELECT DISTINCT stock_code, a FROM s) x JOIN s y ON x.stock_code = y.stock_code AND x.a BETWEEN y.a AND y.b GROUP BY 1, 2)
SELECT stock_code, (SELECT count(*) FROM s WHERE s.stock_code = p.stock_code) AS visits, clients AS peak_clients, a AS peak_at
FROM p QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY clients DESC, a) = 1"""

_DELIVERIES_CTE = DECODED_MESSAGES_CTE.replace("feed_messages", "gateway_messages") + """,
sent AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", source_ip, stock_code, epoch_ms FROM decoded),
log AS (SELECT DISTINCT request_id, source_ip, stock_code, requested_at, channel, epoch_us(requested_at) // 1000 AS ms FROM quote_requests)"""

UNDELIVERED_REQUESTS_SQL = "WITH" + _DELIVERIES_CTE + """
SELECT request_id, source_ip, stock_code, requested_at, channel FROM log
WHERE NOT EXISTS (FROM sent WHERE sent.source_ip IS NOT DISTINCT FROM log.source_ip AND sent.stock_code = coalesce(log.stock_code, '')
                  AND epoch_ms = ms AND "timestamp" BETWEEN requested_at AND requested_at + INTERVAL 1 HOUR)"""

FEED_LATE_CAPTURE_SQL = "WITH" + COUNTED_CTE + """
SELECT topic, "partition", "offset", source_ip, stock_code, epoch_ms, "timestamp" AS record_time, false AS late
FROM counted WHERE epoch_ms >= -62135596800000 AND epoch_ms < 253402300800000"""

REQUEST_DEMAND_CUBE_SQL = """
WITH log AS (SELECT DISTINCT request_id, source_ip, stock_code, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, channel FROM quote_requests)
SELECT day, channel, stock_code, grouping(day) = 1 AS all_days, grouping(channel) = 1 AS all_channels, grouping(stock_code) = 1 AS all_stocks,
       count(*) AS requests, count(DISTINCT source_ip) AS clients
FROM log GROUP BY CUBE (day, channel, stock_code)"""

CHANNEL_DELIVERY_REPORT_SQL = "WITH" + _DELIVERIES_CTE + """,
m AS (SELECT source_ip, stock_code, epoch_ms, count(*) AS sent, min(epoch_us("timestamp") // 1000 - epoch_ms) AS delay
      FROM sent WHERE epoch_ms IS NOT NULL GROUP BY ALL),
j AS (SELECT log.*, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, m.sent, m.delay,
             row_number() OVER (PARTITION BY log.source_ip, coalesce(log.stock_code, ''), ms, channel) AS nth
      FROM log LEFT JOIN m ON m.source_ip IS NOT DISTINCT FROM log.source_ip AND m.stock_code = coalesce(log.stock_code, '') AND m.epoch_ms = ms)
SELECT day, channel, count(*) AS requests, count(sent) AS delivered, CAST(coalesce(sum(sent) FILTER (nth = 1), 0) AS BIGINT) AS messages,
       list_sort(list(delay) FILTER (delay IS NOT NULL))[(count(delay) * 50 + 99) // 100] AS p50_delay_ms,
       list_sort(list(delay) FILTER (delay IS NOT NULL))[(count(delay) * 99 + 99) // 100] AS p99_delay_ms
FROM j GROUP BY day, channel"""

PRICE_MOVE_ALERTS_SQL = """
WITH s AS (SELECT *, TRY_CAST("timestamp" || '+00' AS TIMESTAMPTZ) AS asked_at FROM stock_state WHERE last_price > 0 AND isfinite(last_price)),
m AS (SELECT rowkey, stock_code, last_price AS old_price, LastPrice AS new_price, (LastPrice - last_price) / last_price AS move, UpdatedAt AS moved_at, _id
      FROM s JOIN stock_docs_history h ON h.symbol = stock_code AND UpdatedAt > asked_at WHERE isfinite(LastPrice))
SELECT rowkey, stock_code, old_price, new_price, move, moved_at FROM m WHERE move >= 0.05 OR move <= -0.05
QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY moved_at, _id) = 1"""
