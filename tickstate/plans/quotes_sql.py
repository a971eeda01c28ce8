"""DuckDB SQL that states what the quote CSV jobs return."""

from __future__ import annotations

from tickstate.plans.feed_sql import ARRIVAL_ORDER_SQL, DECODED_MESSAGES_CTE, STATE_TIME_SQL

QUOTE_ROWS_CTE = """
cleaned AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^﻿', '')
              ELSE regexp_replace(line, '\\r$', '') END AS text
  FROM quote_files
),
split AS (
  SELECT file_name, line_no, list_transform(regexp_extract_all(',' || text, ',((?:[^",]|"[^"]*(?:"|$))*)', 1),
         lambda f: CASE WHEN regexp_full_match(f, '(?s)".*"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM cleaned WHERE line_no > 1 AND text <> '' AND text <> 'symbol,company_name,last_price,volume,trade_date'
),
quote_rows AS (
  SELECT file_name, line_no, nullif(fields[1], '') AS symbol, nullif(fields[2], '') AS company_name,
         nullif(fields[3], '') AS last_price, nullif(fields[4], '') AS volume, nullif(fields[5], '') AS trade_date
  FROM split
)"""

TYPED_CTE = QUOTE_ROWS_CTE + """,
typed AS (
  SELECT file_name, line_no, symbol,
         CASE WHEN regexp_full_match(last_price, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(last_price AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(volume, '[0-9]+') THEN TRY_CAST(volume AS BIGINT) END AS vol,
         CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trade_date AS DATE) END AS day,
         last_price, volume, trade_date
  FROM quote_rows
),
validated AS (
  SELECT file_name, line_no, symbol, price, vol, day,
         CASE WHEN symbol IS NULL OR volume IS NULL OR trade_date IS NULL THEN 'missing_field'
              WHEN last_price IS NOT NULL AND price IS NULL THEN 'bad_price'
              WHEN vol IS NULL THEN 'bad_volume'
              WHEN day IS NULL THEN 'bad_date' END AS reason
  FROM typed
)"""

QUOTE_CSV_READ_SQL = "WITH" + QUOTE_ROWS_CTE + "\nSELECT * FROM quote_rows"

QUOTE_CSV_TYPED_VALIDATE_SQL = "WITH" + TYPED_CTE + "\nSELECT * FROM validated"

QUOTE_CSV_LATEST_CLOSE_SQL = "WITH" + TYPED_CTE + """
SELECT symbol, max(day) AS trade_day, arg_max(price, (day, file_name, line_no)) AS last_price, count(*) AS rows
FROM validated WHERE reason IS NULL AND price IS NOT NULL GROUP BY 1"""

QUOTE_CSV_FILE_AUDIT_SQL = """
WITH c AS (
  SELECT file_name, line_no, line,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^﻿', '')
              ELSE regexp_replace(line, '\\r$', '') END AS text
  FROM quote_files
), f AS (
  SELECT *, text <> '' AND text <> 'symbol,company_name,last_price,volume,trade_date' AND line_no > 1 AS is_data,
         len(regexp_extract_all(',' || text, ',((?:[^",]|"[^"]*(?:"|$))*)', 1)) AS width
  FROM c
)
SELECT file_name,
       coalesce(bool_or(line_no = 1 AND text = 'symbol,company_name,last_price,volume,trade_date'), false) AS header_ok,
       count(*) AS lines, count(*) FILTER (WHERE text = '') AS blank,
       count(*) FILTER (WHERE line_no > 1 AND text = 'symbol,company_name,last_price,volume,trade_date') AS repeated_header,
       count(*) FILTER (WHERE is_data) AS data_rows, count(*) FILTER (WHERE is_data AND width <> 5) AS wrong_width,
       bool_or(suffix(line, chr(13))) AS crlf
FROM f GROUP BY 1"""


def _csv_text_sql(column: str) -> str:
    """Text after a CSV write and read with default options: edges up to space trimmed, empty read as NULL."""
    return f"""NULLIF(regexp_replace({column}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"""


TABLE_CSV_WRITE_SQL = f"""
SELECT {_csv_text_sql('rowkey')} AS rowkey, {_csv_text_sql('stock_code')} AS stock_code,
       {_csv_text_sql('stock_name')} AS stock_name, last_price, {_csv_text_sql('"timestamp"')} AS "timestamp"
FROM stock_state"""


def _feed_enrich_csv_prices_sql() -> str:
    return "WITH" + DECODED_MESSAGES_CTE + "," + TYPED_CTE + f""",
close AS (
  SELECT symbol, arg_max(price, (day, file_name, line_no)) AS last_price
  FROM validated WHERE reason IS NULL AND price IS NOT NULL GROUP BY 1
),
enriched AS (
  SELECT coalesce(source_ip, '') || '|' || coalesce(stock_code, '') AS rowkey, stock_code,
         CAST(NULL AS VARCHAR) AS stock_name, close.last_price, {STATE_TIME_SQL} AS "timestamp", "partition", "offset"
  FROM decoded LEFT JOIN close ON decoded.stock_code = close.symbol
)
SELECT rowkey, stock_code, stock_name, last_price, "timestamp" FROM enriched
QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY {ARRIVAL_ORDER_SQL}) = 1"""


FEED_ENRICH_CSV_PRICES_SQL = _feed_enrich_csv_prices_sql()


QUOTE_DAILY_BARS_SQL = "WITH" + TYPED_CTE + """,
bars AS (
  SELECT symbol, day, arg_min(price, (file_name, line_no)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (file_name, line_no)) AS close, count(*) AS quotes
  FROM validated WHERE reason IS NULL AND price IS NOT NULL GROUP BY 1, 2
), p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY day) AS prev_close FROM bars)
SELECT *, CASE WHEN prev_close <> 0 AND isfinite(close) AND isfinite(prev_close) THEN (close - prev_close) / prev_close END AS change
FROM p"""

PRICE_SOURCE_CHECK_SQL = "WITH" + TYPED_CTE + """,
c AS (
  SELECT symbol, arg_max(price, (day, file_name, line_no)) AS csv_price, max(day) AS trade_day
  FROM validated WHERE reason IS NULL AND price IS NOT NULL GROUP BY 1
), d AS (
  SELECT symbol, LastPrice AS doc_price, UpdatedAt AS updated_at FROM stock_docs WHERE symbol IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY UpdatedAt DESC NULLS LAST, _id DESC) = 1
)
SELECT symbol, doc_price, updated_at, csv_price, trade_day,
       CASE WHEN doc_price <> 0 AND isfinite(doc_price) AND isfinite(csv_price) THEN (csv_price - doc_price) / doc_price END AS change
FROM d FULL JOIN c USING (symbol)"""
