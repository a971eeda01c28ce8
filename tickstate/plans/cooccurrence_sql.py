"""DuckDB SQL that states what the co-occurrence jobs return."""

from __future__ import annotations

from tickstate.plans.activity_sql import COUNTED_CTE

BASKETS_CTE = COUNTED_CTE + """,
baskets AS (SELECT DISTINCT source_ip, stock_code FROM counted WHERE source_ip IS NOT NULL)"""

SYMBOL_PAIR_COOCCURRENCE_SQL = "WITH" + BASKETS_CTE + """
SELECT a.stock_code AS symbol_a, b.stock_code AS symbol_b, count(*) AS clients
FROM baskets a JOIN baskets b ON a.source_ip = b.source_ip AND a.stock_code < b.stock_code
GROUP BY 1, 2 HAVING count(*) >= 10"""

SYMBOL_COOCCURRENCE_COMPONENTS_SQL = "WITH RECURSIVE" + BASKETS_CTE.replace("\ncounted AS", "\ncounted AS", 1) + """,
pairs AS (
  SELECT a.stock_code AS x, b.stock_code AS y FROM baskets a JOIN baskets b
    ON a.source_ip = b.source_ip AND a.stock_code < b.stock_code
  GROUP BY 1, 2 HAVING count(*) >= 10
),
edges AS (SELECT x AS src, y AS dst FROM pairs UNION SELECT y, x FROM pairs),
reach(v, r) AS (SELECT src, src FROM edges UNION SELECT reach.v, edges.dst FROM reach JOIN edges ON reach.r = edges.src),
comp AS (SELECT v AS symbol, min(r) AS component FROM reach GROUP BY 1)
SELECT symbol, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""

SYMBOL_ASSOCIATION_RULES_SQL = "WITH" + BASKETS_CTE + """,
n AS (SELECT count(DISTINCT source_ip) AS n FROM baskets),
k AS (SELECT (n * 5 + 99) // 100 AS k FROM n),
s1 AS (SELECT [stock_code] AS items, count(*) AS freq FROM baskets GROUP BY stock_code HAVING count(*) >= (SELECT k FROM k)),
f1 AS (SELECT b.* FROM baskets b WHERE [stock_code] IN (SELECT items FROM s1)),
s2 AS (SELECT [a.stock_code, b.stock_code] AS items, count(*) AS freq FROM f1 a JOIN f1 b
         ON a.source_ip = b.source_ip AND a.stock_code < b.stock_code
       GROUP BY a.stock_code, b.stock_code HAVING count(*) >= (SELECT k FROM k)),
s3 AS (SELECT [a.stock_code, b.stock_code, c.stock_code] AS items, count(*) AS freq FROM f1 a
         JOIN f1 b ON a.source_ip = b.source_ip AND a.stock_code < b.stock_code
         JOIN f1 c ON a.source_ip = c.source_ip AND b.stock_code < c.stock_code
       WHERE [a.stock_code, b.stock_code] IN (SELECT items FROM s2)
       GROUP BY a.stock_code, b.stock_code, c.stock_code HAVING count(*) >= (SELECT k FROM k)),
sets AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3),
split AS (SELECT s.items, s.freq, y.consequent, list_filter(s.items, lambda e: e <> y.consequent) AS antecedent
          FROM sets s, unnest(s.items) AS y(consequent) WHERE len(s.items) >= 2)
SELECT sp.antecedent, sp.consequent, sp.freq / a.freq AS confidence, sp.freq / (SELECT n FROM n) AS support,
       (sp.freq / a.freq) / (y.freq / (SELECT n FROM n)) AS lift
FROM split sp JOIN sets a ON a.items = sp.antecedent JOIN s1 y ON y.items = [sp.consequent]
WHERE sp.freq / a.freq >= 0.5"""
