"""DuckDB SQL stating the history of published reports: every day's report anew, then runs of equal counts."""

from __future__ import annotations

from touchline.plans.standard_sql import path_ctes

_EVERY_DAY = """SELECT h.* REPLACE (h.ClientID || '@' || d.day AS ClientID) FROM hits h JOIN (
  SELECT CAST(unnest(generate_series(min(loaded_at)::DATE + 1, max(loaded_at)::DATE + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM hits) d
  ON h.loaded_at < d.day::TIMESTAMPTZ WHERE h.ProjectID = 2"""

PUBLISHED_REPORT_HISTORY_SQL = f"""WITH {path_ctes(source=_EVERY_DAY)},
c AS (SELECT user_path, CAST(right(ClientID, 10) AS DATE) AS day, count(*) AS n FROM paths WHERE converted GROUP BY ALL),
r AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY user_path, n ORDER BY day) AS INTEGER) AS run FROM c)
SELECT user_path, min(day), CASE WHEN max(day) < (SELECT max(loaded_at)::DATE + 1 FROM hits) THEN max(day) + 1 END, n
FROM r GROUP BY user_path, n, run"""
