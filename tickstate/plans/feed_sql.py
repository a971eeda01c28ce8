"""DuckDB SQL that states what the feed jobs return, over tables registered as views.

Each constant is a complete query; the fragments above them are shared pieces.
"""

from __future__ import annotations

_H = "[0-9A-F]"
_C = "[89AB]" + _H
# Well-formed UTF-8 sequences, written as patterns over the hex digits of the bytes.
_VALID = [
    "[0-7]" + _H,
    "(?:C[2-9A-F]|D" + _H + ")" + _C,
    "E0[AB]" + _H + _C,
    "E[1-9A-CEF]" + _C + _C,
    "ED[89]" + _H + _C,
    "F0[9AB]" + _H + _C + _C,
    "F[1-3]" + _C + _C + _C,
    "F48" + _H + _C + _C,
]
# Maximal prefixes of well-formed sequences; each is replaced by one U+FFFD.
_PREFIXES = [
    "F0[9AB]" + _H + _C,
    "F[1-3]" + _C + _C,
    "F48" + _H + _C,
    "E0[AB]" + _H,
    "E[1-9A-CEF]" + _C,
    "ED[89]" + _H,
    "F0[9AB]" + _H,
    "F[1-3]" + _C,
    "F48" + _H,
]
_TOKEN = "(?:" + "|".join(_VALID + _PREFIXES + [_H + _H]) + ")"
_VALID_TOKEN = "(?:" + "|".join(_VALID) + ")"


def utf8_text_sql(column: str) -> str:
    """DuckDB expression: bytes as UTF-8 text with each maximal invalid subpart replaced by U+FFFD."""
    return (
        f"CASE WHEN {column} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all(hex({column}), '{_TOKEN}'), "
        f"lambda t: CASE WHEN regexp_full_match(t, '{_VALID_TOKEN}') THEN decode(unhex(t)) ELSE '�' END), '') END"
    )


def utf8_valid_sql(column: str) -> str:
    """DuckDB expression: true when the bytes are valid UTF-8."""
    return f"regexp_full_match(hex({column}), '(?:{_VALID_TOKEN})*')"


DECODED_MESSAGES_CTE = f"""
decoded AS (
  SELECT topic, "partition", "offset", "timestamp", key, value,
         source_ip, fields[1] AS stock_code, fields[2] AS field1,
         TRY_CAST(NULLIF(regexp_extract(fields[2], '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1), '') AS BIGINT) AS epoch_ms
  FROM (SELECT *, {utf8_text_sql('key')} AS source_ip,
               string_split({utf8_text_sql('value')}, ',') AS fields
        FROM feed_messages)
)"""

STATE_TIME_SQL = """CASE WHEN CAST(trunc(epoch_ms / 1000.0) AS BIGINT) BETWEEN -62135596800 AND 253402300799
     THEN strftime(make_timestamp(CAST(trunc(epoch_ms / 1000.0) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') END"""

ENRICHED_STATE_ROWS_CTE = DECODED_MESSAGES_CTE + f""",
enriched AS (
  SELECT coalesce(source_ip, '') || '|' || coalesce(stock_code, '') AS rowkey, stock_code,
         d.CompanyName AS stock_name, d.LastPrice AS last_price,
         {STATE_TIME_SQL} AS "timestamp", "partition", "offset", epoch_ms
  FROM decoded LEFT JOIN stock_docs d ON decoded.stock_code = d.symbol
)"""

ARRIVAL_ORDER_SQL = '"offset" DESC, "partition" DESC, stock_name DESC NULLS LAST, last_price DESC NULLS LAST, "timestamp" DESC NULLS LAST'

DECODE_MESSAGES_SQL = "WITH" + DECODED_MESSAGES_CTE + """
SELECT source_ip, stock_code, epoch_ms, epoch_ms / 1000.0 AS ts, "partition", "offset" FROM decoded"""

ENRICHED_STATE_ROWS_SQL = "WITH" + ENRICHED_STATE_ROWS_CTE + """
SELECT rowkey, stock_code, stock_name, last_price, "timestamp", "partition", "offset" FROM enriched"""

FEED_STATE_BACKFILL_SQL = "WITH" + ENRICHED_STATE_ROWS_CTE + f"""
SELECT rowkey, stock_code, stock_name, last_price, "timestamp" FROM enriched
QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY {ARRIVAL_ORDER_SQL}) = 1"""

LATEST_BY_EVENT_TIME_SQL = "WITH" + ENRICHED_STATE_ROWS_CTE + f"""
SELECT rowkey, stock_code, stock_name, last_price, "timestamp", epoch_ms FROM enriched
QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY epoch_ms DESC NULLS LAST, {ARRIVAL_ORDER_SQL}) = 1"""

STATE_AS_OF_SQL = FEED_STATE_BACKFILL_SQL.replace(
    "FROM feed_messages)", "FROM feed_messages WHERE \"timestamp\" < TIMESTAMPTZ '2026-03-04 00:00:00+00')"
)

ENRICH_JOIN_SQL = "WITH" + DECODED_MESSAGES_CTE + """
SELECT source_ip, stock_code, epoch_ms / 1000.0 AS ts, "partition", "offset",
       d.CompanyName, d.LastPrice, d.Volume
FROM decoded LEFT JOIN stock_docs d ON decoded.stock_code = d.symbol"""

DIMENSION_LOAD_SQL = "SELECT symbol AS Symbol, CompanyName, LastPrice, Volume FROM stock_docs"

STATE_HISTORY_SQL = "WITH" + ENRICHED_STATE_ROWS_CTE + """,
per_message AS (
  SELECT * FROM enriched
  QUALIFY row_number() OVER (PARTITION BY rowkey, "partition", "offset"
                             ORDER BY stock_name DESC NULLS LAST, last_price DESC NULLS LAST, "timestamp" DESC NULLS LAST) = 1
)
SELECT rowkey, stock_code, stock_name, last_price, "timestamp", "partition", "offset",
       row_number() OVER (PARTITION BY rowkey ORDER BY "offset", "partition") AS version,
       row_number() OVER (PARTITION BY rowkey ORDER BY "offset", "partition") = count(*) OVER (PARTITION BY rowkey) AS is_current
FROM per_message"""
