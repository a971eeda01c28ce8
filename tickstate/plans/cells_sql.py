"""DuckDB SQL that states what the wide-column jobs return."""

from __future__ import annotations

from tickstate.plans.feed_sql import utf8_text_sql, utf8_valid_sql

DISTINCT_CELLS_CTE = f"""
cells AS (
  SELECT DISTINCT {utf8_text_sql('row_key')} AS row_key, family, qualifier, version, value FROM emp_cells
)"""

NEWEST_CTE = DISTINCT_CELLS_CTE + f""",
newest AS (
  SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS raw FROM cells GROUP BY 1, 2, 3
)"""

WIDE_COLUMN_NEWEST_CELLS_SQL = "WITH" + NEWEST_CTE + f"""
SELECT row_key, family, qualifier, version, {utf8_text_sql('raw')} AS value FROM newest"""

EXTRACT_CELLS_SQL = "WITH" + NEWEST_CTE + f""",
keys AS (SELECT DISTINCT row_key FROM cells)
SELECT k.row_key, {utf8_text_sql('n.raw')} AS name, {utf8_text_sql('r.raw')} AS registerts
FROM keys k
LEFT JOIN newest n ON n.row_key = k.row_key AND n.family = 'personal' AND n.qualifier = 'name'
LEFT JOIN newest r ON r.row_key = k.row_key AND r.family = 'personal' AND r.qualifier = 'registerts'"""

EMPLOYEE_CELL_REPORT_SQL = "WITH e AS (" + EXTRACT_CELLS_SQL.replace("WITH", "WITH", 1) + """)
SELECT row_key, 'Rowkey:' || row_key || chr(9) || 'personal.name:' || coalesce(name, 'null')
       || chr(9) || 'personal.registerts:' || coalesce(registerts, 'null') AS line
FROM e"""

CELLS_VERSION_HISTORY_SQL = "WITH" + DISTINCT_CELLS_CTE + f"""
SELECT row_key, family, qualifier, version, {utf8_text_sql('value')} AS value,
       lead(version) OVER w AS valid_to, lead(version) OVER w IS NULL AS is_current
FROM cells WINDOW w AS (PARTITION BY row_key, family, qualifier ORDER BY version)"""

CELLS_TO_MAP_SQL = "WITH" + NEWEST_CTE + f"""
SELECT row_key, map_from_entries(list(struct_pack(k := family || ':' || qualifier, v := {utf8_text_sql('raw')}))) AS cells,
       CAST(count(*) AS INTEGER) AS n_cells
FROM newest GROUP BY 1"""

CELLS_QUALIFIER_PROFILE_SQL = "WITH" + DISTINCT_CELLS_CTE + f""",
per_cell AS (
  SELECT row_key, family, qualifier, count(*) AS versions,
         count(*) FILTER (WHERE octet_length(value) = 0) AS empty, count(*) FILTER (WHERE NOT {utf8_valid_sql('value')}) AS bad,
         min(version) AS first_v, max(version) AS last_v
  FROM cells GROUP BY 1, 2, 3
)
SELECT family, qualifier, count(*) AS row_keys, CAST(sum(versions) AS BIGINT) AS cells, max(versions) AS max_versions,
       CAST(sum(empty) AS BIGINT) AS empty_values, CAST(sum(bad) AS BIGINT) AS bad_utf8,
       min(first_v) AS first_version, max(last_v) AS last_version
FROM per_cell GROUP BY 1, 2"""

TABLE_TO_CELLS_SQL = """
WITH v AS (
  SELECT rowkey, 'STOCK_CODE' AS qualifier, stock_code AS text FROM stock_state
  UNION ALL SELECT rowkey, 'STOCK_NAME', stock_name FROM stock_state
  UNION ALL SELECT rowkey, 'LAST_PRICE', CAST(last_price AS VARCHAR) FROM stock_state
  UNION ALL SELECT rowkey, 'TIMESTAMP', "timestamp" FROM stock_state
)
SELECT encode(rowkey) AS row_key, '0' AS family, qualifier, CAST(1772409600000 AS BIGINT) AS version, encode(text) AS value
FROM v WHERE text IS NOT NULL"""
