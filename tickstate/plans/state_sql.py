"""DuckDB SQL that states what the state-table, dimension and publishing jobs return."""

from __future__ import annotations

from tickstate.plans.feed_sql import ARRIVAL_ORDER_SQL, DECODED_MESSAGES_CTE, ENRICHED_STATE_ROWS_CTE, utf8_valid_sql

FEED_STATE_CTE = ENRICHED_STATE_ROWS_CTE + f""",
feed_state AS (
  SELECT rowkey, stock_code, stock_name, last_price, "timestamp" FROM enriched
  QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY {ARRIVAL_ORDER_SQL}) = 1
)"""

MERGED_CTE = FEED_STATE_CTE + """,
merged AS (
  SELECT * FROM feed_state
  UNION ALL
  SELECT rowkey, stock_code, stock_name, last_price, "timestamp" FROM stock_state
  WHERE rowkey NOT IN (SELECT rowkey FROM feed_state)
)"""

STATE_MERGE_UPSERT_SQL = "WITH" + MERGED_CTE + "\nSELECT * FROM merged"

STATE_SNAPSHOT_DIFF_SQL = "WITH" + MERGED_CTE + """
SELECT m.rowkey,
       CASE WHEN s.rowkey IS NULL THEN 'inserted'
            WHEN m.stock_code IS NOT DISTINCT FROM s.stock_code AND m.stock_name IS NOT DISTINCT FROM s.stock_name
             AND m.last_price IS NOT DISTINCT FROM s.last_price AND m."timestamp" IS NOT DISTINCT FROM s."timestamp"
            THEN 'unchanged' ELSE 'updated' END AS change,
       s."timestamp" AS old_timestamp, m."timestamp" AS new_timestamp
FROM merged m LEFT JOIN stock_state s ON m.rowkey = s.rowkey"""

STATE_STALE_KEYS_SQL = "WITH" + FEED_STATE_CTE + """
SELECT rowkey, stock_code, "timestamp",
       CAST(floor((epoch(TIMESTAMPTZ '2026-03-07 00:00:00+00')
                   - epoch(CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS TIMESTAMP))) / 86400) AS INTEGER)
         * CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 1 END
         AS age_days
FROM stock_state WHERE rowkey NOT IN (SELECT rowkey FROM feed_state)"""

STATE_REFRESH_PRICES_SQL = """
WITH best AS (
  SELECT symbol, CompanyName, LastPrice FROM stock_docs WHERE symbol IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY CompanyName DESC NULLS LAST, LastPrice DESC NULLS LAST) = 1
)
SELECT s.rowkey, s.stock_code, b.CompanyName AS stock_name, b.LastPrice AS last_price, s."timestamp",
       NOT (s.stock_name IS NOT DISTINCT FROM b.CompanyName AND s.last_price IS NOT DISTINCT FROM b.LastPrice) AS changed
FROM stock_state s LEFT JOIN best b ON s.stock_code = b.symbol"""

STATE_KEY_AUDIT_SQL = """
WITH p AS (
  SELECT rowkey, stock_code, "timestamp",
         CASE WHEN strpos(rowkey, '|') > 0 THEN regexp_extract(rowkey, '^(?s:(.*))\\|[^|]*$', 1) ELSE rowkey END AS ip_part,
         CASE WHEN strpos(rowkey, '|') > 0 THEN regexp_extract(rowkey, '\\|([^|]*)$', 1) END AS symbol_part
  FROM stock_state
), c AS (
  SELECT rowkey, ip_part, symbol_part,
         list_sort(list_filter([CASE WHEN ip_part = '' THEN 'empty_ip' END,
                                CASE WHEN coalesce(symbol_part, '') = '' THEN 'empty_symbol' END,
                                CASE WHEN symbol_part IS DISTINCT FROM stock_code THEN 'code_mismatch' END,
                                CASE WHEN "timestamp" IS NULL THEN 'no_time' END], lambda x: x IS NOT NULL)) AS problems
  FROM p
)
SELECT * FROM c WHERE len(problems) > 0"""

DIMENSION_DEDUP_SQL = """
SELECT symbol AS Symbol, CompanyName, LastPrice, Volume, UpdatedAt, count(*) OVER (PARTITION BY symbol) AS docs
FROM stock_docs WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY UpdatedAt DESC NULLS LAST, _id DESC) = 1"""

DIMENSION_VALIDATE_SQL = """
WITH c AS (
  SELECT _id, symbol,
         list_sort(list_filter([CASE WHEN symbol IS NULL THEN 'null_symbol' END,
                                CASE WHEN symbol IS NOT NULL AND NOT regexp_full_match(symbol, '[0-9]{4}\\.HK') THEN 'bad_symbol' END,
                                CASE WHEN symbol IS NOT NULL AND count(*) OVER (PARTITION BY symbol) > 1 THEN 'repeated_symbol' END,
                                CASE WHEN CompanyName IS NULL THEN 'null_name' END,
                                CASE WHEN LastPrice IS NULL THEN 'null_price' END,
                                CASE WHEN Volume IS NULL THEN 'null_volume' END], lambda x: x IS NOT NULL)) AS problems
  FROM stock_docs
)
SELECT * FROM c WHERE len(problems) > 0"""

UNKNOWN_SYMBOL_COUNTS_SQL = "WITH" + DECODED_MESSAGES_CTE + """,
d AS (SELECT DISTINCT topic, "partition", "offset", source_ip, stock_code FROM decoded)
SELECT stock_code, count(*) AS messages, count(DISTINCT source_ip) AS clients
FROM d WHERE stock_code IS NOT NULL
  AND stock_code NOT IN (SELECT symbol FROM stock_docs WHERE symbol IS NOT NULL)
GROUP BY 1"""

ENRICHMENT_MATCH_RATE_SQL = "WITH" + DECODED_MESSAGES_CTE + """,
counted AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", source_ip, stock_code FROM decoded
            WHERE length(stock_code) > 0)
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE stock_code IN (SELECT symbol FROM stock_docs WHERE symbol IS NOT NULL)) AS matched,
       matched / messages AS match_rate
FROM counted GROUP BY 1"""

FEED_QUARANTINE_MALFORMED_SQL = "WITH" + DECODED_MESSAGES_CTE + f"""
SELECT topic, "partition", "offset", source_ip, stock_code, epoch_ms,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN coalesce(length(stock_code), 0) = 0 THEN 'no_symbol'
            WHEN field1 IS NULL THEN 'no_time'
            WHEN epoch_ms IS NULL THEN 'bad_time'
            WHEN NOT (floor(epoch_ms / 1000.0) BETWEEN -62135596800 AND 253402300799) THEN 'time_out_of_range'
            WHEN key IS NULL THEN 'null_key'
            WHEN NOT ({utf8_valid_sql('key')}) OR NOT ({utf8_valid_sql('value')}) THEN 'bad_utf8'
       END AS reason
FROM decoded"""

FEED_REENCODE_CLEAN_SQL = "WITH" + DECODED_MESSAGES_CTE + """,
d AS (SELECT DISTINCT topic, "partition", "offset", source_ip, stock_code, epoch_ms FROM decoded)
SELECT "partition", "offset", encode(source_ip) AS key, encode(stock_code || ',' || CAST(epoch_ms AS VARCHAR)) AS value
FROM d WHERE length(source_ip) > 0 AND length(stock_code) > 0
  AND CAST(trunc(epoch_ms / 1000.0) AS BIGINT) BETWEEN -62135596800 AND 253402300799"""

REQUESTS_PUBLISH_SQL = """
SELECT request_id, encode(source_ip) AS key,
       encode(coalesce(stock_code, '') || ',' || CAST(epoch_us(requested_at) // 1000 AS VARCHAR)) AS value
FROM quote_requests"""

CLIENT_SYMBOL_CHURN_SQL = "WITH" + FEED_STATE_CTE + """,
both_keys AS (
  SELECT coalesce(s.rowkey, f.rowkey) AS k, s.rowkey IS NOT NULL AS old, f.rowkey IS NOT NULL AS new
  FROM (SELECT rowkey FROM stock_state) s FULL JOIN (SELECT rowkey FROM feed_state) f ON s.rowkey = f.rowkey
)
SELECT CASE WHEN strpos(k, '|') > 0 THEN regexp_extract(k, '^(?s:(.*))\\|[^|]*$', 1) ELSE k END AS source_ip,
       count(*) FILTER (WHERE old AND new) AS kept, count(*) FILTER (WHERE NOT old) AS added,
       count(*) FILTER (WHERE NOT new) AS dropped
FROM both_keys GROUP BY 1"""


STOCK_LISTING_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT _id, UpdatedAt, symbol, CompanyName FROM stock_docs_history),
b AS (SELECT *, row_number() OVER w AS n, lag(symbol) OVER w AS old_symbol, lag(CompanyName) OVER w AS old_name
      FROM v WINDOW w AS (PARTITION BY _id ORDER BY UpdatedAt)),
c AS (SELECT *, CASE WHEN n = 1 THEN 'listed' WHEN symbol IS NULL AND old_symbol IS NOT NULL THEN 'delisted'
                     WHEN symbol IS DISTINCT FROM old_symbol THEN 'moved'
                     WHEN CompanyName IS DISTINCT FROM old_name THEN 'renamed' END AS change FROM b),
s AS (SELECT *, lead(n) OVER w AS next_n, lead(UpdatedAt) OVER w AS valid_to
      FROM c WHERE change IS NOT NULL WINDOW w AS (PARTITION BY _id ORDER BY UpdatedAt)),
m AS (SELECT _id, count(*) AS total FROM v GROUP BY 1)
SELECT _id, UpdatedAt AS valid_from, valid_to, symbol, CompanyName, coalesce(next_n, total + 1) - n AS versions, change
FROM s JOIN m USING (_id)"""


FEED_REPAIR_REPLAY_SQL = "WITH" + DECODED_MESSAGES_CTE + """,
m AS (
  SELECT DISTINCT topic, "partition", "offset", key, stock_code, epoch_ms,
         translate(trim(stock_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code,
         TRY_CAST(NULLIF(regexp_extract(trim(field1, ' '), '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1), '') AS BIGINT) AS ms
  FROM decoded
), s AS (SELECT DISTINCT symbol FROM stock_docs WHERE symbol IS NOT NULL)
SELECT topic, "partition", "offset", key, encode(code || ',' || CAST(ms AS VARCHAR)) AS value
FROM m WHERE (epoch_ms IS NULL OR stock_code NOT IN (FROM s)) AND code IN (FROM s) AND ms IS NOT NULL"""
