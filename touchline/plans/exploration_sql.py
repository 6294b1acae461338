"""DuckDB SQL stating what the explaining reports hold, used as tests."""

from __future__ import annotations

from touchline.plans.history_sql import HIT_HISTORY_SQL
from touchline.plans.standard_sql import CHANNEL_SQL, FINISH_MS, LOOKBACK_MS, START_MS, path_ctes

JOURNEY_TREE_SQL = f"""WITH {path_ctes(converters_only=False)},
b AS (SELECT array_to_string(steps[1:i], '=>') AS beginning, converted, converted AND i = len(steps) AS closed
      FROM (SELECT steps, converted, unnest(range(1, len(steps) + 1)) AS i FROM paths))
SELECT beginning, count(*), count(*) FILTER (WHERE converted), count(*) FILTER (WHERE closed), count(*) FILTER (WHERE converted) / count(*)
FROM b GROUP BY 1"""

LOOKBACK_COVERAGE_SQL = f"""WITH {path_ctes(source=HIT_HISTORY_SQL)},
p AS (SELECT row_number() OVER () AS id, times FROM paths WHERE converted),
x AS (SELECT id, CAST(unnest(times) AS BIGINT) AS ts FROM p),
d AS (SELECT unnest(range(0, (SELECT max(CAST(ceil(greatest(0, {START_MS} - ts) / 86400000) AS BIGINT)) FROM x) + 1)) AS days),
l AS (SELECT days, id, count(*) FILTER (WHERE ts < {START_MS} - days * 86400000) AS lost FROM d, x GROUP BY ALL)
SELECT days, count(*) FILTER (WHERE lost = 0), count(*) FILTER (WHERE lost = 0) / count(*), CAST(sum(lost) AS BIGINT) FROM l GROUP BY 1"""


def _closed(name: str, condition: str) -> str:
    return f"""{name} AS (SELECT ClientID, closer, string_agg(channel, '=>' ORDER BY p) AS path FROM (
  SELECT *, min(CASE WHEN conv THEN p END) OVER (PARTITION BY ClientID ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS closer
  FROM t WHERE {condition}) WHERE closer IS NOT NULL GROUP BY ALL)"""


PRODUCT_PATH_SHIFT_SQL = f"""WITH h AS (
  SELECT ClientID, HitTimeStamp AS ts, COALESCE(goal = 5, false) AS conv, {CHANNEL_SQL} AS channel, ga_location FROM hits
  WHERE ProjectID = 2 AND ClientID IS NOT NULL AND src IN ('adriver', 'bq', 'seizmik') AND (goal IS NULL OR goal IN (5, -1))
    AND HitTimeStamp >= {LOOKBACK_MS} AND HitTimeStamp < {FINISH_MS}),
t AS (SELECT *, row_number() OVER (PARTITION BY ClientID ORDER BY ts, conv, channel, ga_location NULLS FIRST) AS p FROM h),
{_closed("everything", "true")}, {_closed("section", "ga_location = 'cards'")}
SELECT e.path, s.path, count(*) FROM everything e JOIN t ON t.ClientID = e.ClientID AND t.p = e.closer AND t.ts >= {START_MS}
LEFT JOIN section s ON s.ClientID = e.ClientID AND s.closer = e.closer GROUP BY ALL"""
