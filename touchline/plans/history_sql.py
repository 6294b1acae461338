"""DuckDB SQL stating what the hit history holds, used as tests."""

from __future__ import annotations

from touchline.plans.standard_sql import ARCHIVE_GOAL_SQL, HIT_COLUMNS_SQL

USABLE_SQL = """ClientID IS NOT NULL AND ProjectID IS NOT NULL AND HitTimeStamp IS NOT NULL
  AND src IN ('adriver', 'seizmik', 'ga', 'bq') AND NOT (src = 'adriver' AND adr_profile IS NULL)
  AND NOT (src IN ('ga', 'bq') AND ga_sourcemedium IS NULL)"""

HIT_HISTORY_SQL = f"""WITH current AS (
  SELECT hit_id, {HIT_COLUMNS_SQL} FROM hits WHERE {USABLE_SQL}
  QUALIFY row_number() OVER (PARTITION BY hit_id ORDER BY loaded_at) = 1),
archive AS (
  SELECT DISTINCT ProjectID, ClientID, HitTimeStamp, ga_sourcemedium, utm_source, utm_medium, CAST(NULL AS VARCHAR) AS adr_typenum,
         CAST(NULL AS VARCHAR) AS adr_profile, ga_location, {ARCHIVE_GOAL_SQL} AS goal, src FROM hit_archive)
SELECT *, 'hits' AS origin FROM current
UNION ALL
SELECT NULL, *, 'hit_archive' FROM archive a WHERE {USABLE_SQL} AND NOT EXISTS (
  SELECT 1 FROM current c WHERE c.ProjectID = a.ProjectID AND c.ClientID = a.ClientID AND c.HitTimeStamp = a.HitTimeStamp
    AND c.ga_sourcemedium IS NOT DISTINCT FROM a.ga_sourcemedium AND c.ga_location IS NOT DISTINCT FROM a.ga_location
    AND c.goal IS NOT DISTINCT FROM a.goal AND c.src = a.src)"""
