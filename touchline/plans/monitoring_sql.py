"""DuckDB SQL stating what the feed monitoring reports return, used as tests.

Views ``hits`` and ``hit_archive`` hold the raw tables.
"""

from __future__ import annotations

from touchline.plans.standard_sql import STACKED_SQL

PERIOD_START_MS = 1735689600000  # 2025-01-01
PERIOD_END_MS = 1746057600000  # 2025-05-01

HIT_QUARANTINE_SQL = """WITH r AS (
  SELECT hit_id, loaded_at, list_filter([
    CASE WHEN ClientID IS NULL THEN 'no_client' END,
    CASE WHEN src = 'adriver' AND adr_profile IS NULL THEN 'no_profile' END,
    CASE WHEN ProjectID IS NULL THEN 'no_project' END,
    CASE WHEN src IN ('ga', 'bq') AND ga_sourcemedium IS NULL THEN 'no_sourcemedium' END,
    CASE WHEN HitTimeStamp IS NULL THEN 'no_time' END,
    CASE WHEN src IS NULL OR src NOT IN ('adriver', 'seizmik', 'ga', 'bq') THEN 'unknown_src' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM hits)
SELECT hit_id, loaded_at, list_sort(reasons) AS reasons FROM r WHERE len(reasons) > 0"""

DUPLICATE_HITS_SQL = """SELECT hit_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT loaded_at) AS BIGINT) AS deliveries,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM hits GROUP BY hit_id HAVING count(*) > 1"""

LATE_HITS_SQL = f"""SELECT CAST(DATE '1970-01-01' + CAST(floor(HitTimeStamp / 86400000) AS INTEGER) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE epoch_us(loaded_at) > (HitTimeStamp + 86400000) * 1000) AS BIGINT) AS late_rows,
       max(epoch_us(loaded_at) // 1000 - HitTimeStamp) AS max_delay_ms
FROM hits WHERE HitTimeStamp >= {PERIOD_START_MS} AND HitTimeStamp < {PERIOD_END_MS}
GROUP BY 1"""

HEAVY_CLIENTS_SQL = """WITH c AS (SELECT ClientID, count(*) AS rows FROM hits WHERE ClientID IS NOT NULL GROUP BY ClientID)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, ClientID) AS INTEGER) AS rank, ClientID, CAST(rows AS BIGINT) AS rows,
       CAST(rows AS DOUBLE) / (SELECT count(*) FROM hits) AS share
FROM c ORDER BY rows DESC, ClientID LIMIT 20"""

SOURCE_MIX_SQL = """SELECT ProjectID, src, CAST(DATE '1970-01-01' + CAST(floor(HitTimeStamp / 86400000) AS INTEGER) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS hits
FROM hits GROUP BY ALL"""

GOAL_MIX_SQL = f"""SELECT origin, ProjectID, goal, CAST(count(*) AS BIGINT) AS rows FROM ({STACKED_SQL}) s GROUP BY ALL"""

CONVERSIONS_BY_DAY_SQL = f"""SELECT ProjectID, goal, CAST(DATE '1970-01-01' + CAST(floor(HitTimeStamp / 86400000) AS INTEGER) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT ClientID) AS BIGINT) AS clients
FROM hits WHERE ProjectID IS NOT NULL AND goal IS NOT NULL AND goal <> -1
  AND HitTimeStamp >= {PERIOD_START_MS} AND HitTimeStamp < {PERIOD_END_MS}
GROUP BY ALL"""

ARCHIVE_OVERLAP_SQL = f"""WITH s AS ({STACKED_SQL}),
a AS (SELECT ProjectID, ClientID, HitTimeStamp, ga_sourcemedium, ga_location, goal, src, count(*) AS n
      FROM s WHERE origin = 'hits' GROUP BY ALL),
b AS (SELECT ProjectID, ClientID, HitTimeStamp, ga_sourcemedium, ga_location, goal, src, count(*) AS n
      FROM s WHERE origin = 'hit_archive' GROUP BY ALL)
SELECT a.ProjectID, a.ClientID, a.HitTimeStamp, a.ga_sourcemedium, a.ga_location, a.goal, a.src,
       CAST(a.n AS BIGINT) AS rows_hits, CAST(b.n AS BIGINT) AS rows_archive
FROM a JOIN b ON a.ProjectID IS NOT DISTINCT FROM b.ProjectID AND a.ClientID IS NOT DISTINCT FROM b.ClientID
  AND a.HitTimeStamp IS NOT DISTINCT FROM b.HitTimeStamp AND a.ga_sourcemedium IS NOT DISTINCT FROM b.ga_sourcemedium
  AND a.ga_location IS NOT DISTINCT FROM b.ga_location AND a.goal IS NOT DISTINCT FROM b.goal
  AND a.src IS NOT DISTINCT FROM b.src"""

DAILY_COHORT_SIZES_SQL = """WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-03-01', DATE '2025-04-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT CAST(DATE '1970-01-01' + CAST(floor(HitTimeStamp / 86400000) AS INTEGER) AS DATE) AS day,
             count(DISTINCT ClientID) AS n
      FROM hits WHERE ProjectID = 2 AND src IN ('adriver', 'bq', 'seizmik') AND goal = 5 AND ClientID IS NOT NULL
        AND HitTimeStamp >= 1740787200000 AND HitTimeStamp < 1743465600000 GROUP BY 1)
SELECT days.day, CAST(COALESCE(c.n, 0) AS BIGINT) AS clients FROM days LEFT JOIN c USING (day)"""

