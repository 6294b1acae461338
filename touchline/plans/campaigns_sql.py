"""DuckDB SQL stating what the campaign reports hold, used as tests."""

from __future__ import annotations

from touchline.plans.history_sql import USABLE_SQL

_SEASON = "HitTimeStamp >= 1735689600000 AND HitTimeStamp < 1746057600000"
_CLAIMS = "SELECT * FROM ad_conversions QUALIFY row_number() OVER (PARTITION BY hit_id ORDER BY loaded_at) = 1"
_MONTH = "strftime(make_timestamp(HitTimeStamp * 1000), '%Y-%m')"

AD_CAMPAIGN_REPORT_SQL = f"""WITH once AS (
  SELECT * FROM hits WHERE {USABLE_SQL} QUALIFY row_number() OVER (PARTITION BY hit_id ORDER BY loaded_at) = 1),
h AS (SELECT *, {_MONTH} AS month FROM once WHERE src = 'adriver' AND {_SEASON}),
c AS (SELECT *, {_MONTH} AS month FROM ({_CLAIMS})
      WHERE src = 'adriver' AND ProjectID IS NOT NULL AND adr_profile IS NOT NULL AND {_SEASON}),
k AS (SELECT ProjectID, adr_profile, month FROM h UNION SELECT ProjectID, adr_profile, month FROM c)
SELECT ProjectID, adr_profile, month,
  (SELECT count(*) FROM h WHERE h.ProjectID = k.ProjectID AND h.adr_profile = k.adr_profile AND h.month = k.month AND adr_typenum IS NOT DISTINCT FROM '0'),
  (SELECT count(*) FROM h WHERE h.ProjectID = k.ProjectID AND h.adr_profile = k.adr_profile AND h.month = k.month AND adr_typenum IS DISTINCT FROM '0'),
  (SELECT count(DISTINCT ClientID) FROM h WHERE h.ProjectID = k.ProjectID AND h.adr_profile = k.adr_profile AND h.month = k.month),
  (SELECT count(DISTINCT ClientID) FROM h WHERE h.ProjectID = k.ProjectID AND h.adr_profile = k.adr_profile AND h.month = k.month
     AND (ProjectID, month, ClientID) IN (SELECT (ProjectID, month, ClientID) FROM h GROUP BY ProjectID, month, ClientID HAVING count(DISTINCT adr_profile) = 1)),
  (SELECT count(*) FROM c WHERE c.ProjectID = k.ProjectID AND c.adr_profile = k.adr_profile AND c.month = k.month AND adr_typenum IS NOT DISTINCT FROM '0'),
  (SELECT count(*) FROM c WHERE c.ProjectID = k.ProjectID AND c.adr_profile = k.adr_profile AND c.month = k.month AND adr_typenum IS DISTINCT FROM '0')
FROM k"""

AD_CLAIM_AUDIT_SQL = f"""WITH c AS ({_CLAIMS}),
j AS (
  SELECT c.hit_id, h.HitTimeStamp AS ts, c.HitTimeStamp AS claimed,
         h.src = c.src AND (h.goal IS NULL OR h.goal = -1) AND h.HitTimeStamp <= c.HitTimeStamp AS contact,
         h.adr_profile = c.adr_profile AS same_profile, h.src IN ('ga', 'bq') AND h.goal = c.goal AS site
  FROM c JOIN hits h ON h.ProjectID = c.ProjectID AND h.ClientID = c.ClientID
  WHERE h.HitTimeStamp IS NOT NULL AND c.HitTimeStamp IS NOT NULL),
a AS (SELECT hit_id, max(ts) FILTER (WHERE contact) AS contact_ms, max(ts) FILTER (WHERE contact AND same_profile) AS profile_contact_ms,
             min({{'d': abs(ts - claimed), 'ts': ts}}) FILTER (WHERE site) AS site FROM j GROUP BY 1)
SELECT c.hit_id, ProjectID, ClientID, src, adr_profile, goal, HitTimeStamp, contact_ms, profile_contact_ms, site.ts FROM c LEFT JOIN a ON a.hit_id = c.hit_id"""

CONVERSION_SURVIVAL_SQL = f"""WITH t AS (
  SELECT * FROM hits WHERE ProjectID IS NOT NULL AND ClientID IS NOT NULL AND src IN ('adriver', 'bq', 'seizmik')
    AND (goal IS NULL OR goal IN (-1, 5)) AND {_SEASON}),
c AS (SELECT ProjectID, ClientID, first(src ORDER BY HitTimeStamp, src) AS entry_src, min(HitTimeStamp) AS entered,
             min(HitTimeStamp) FILTER (WHERE goal = 5) AS converted_at FROM t GROUP BY 1, 2),
d AS (SELECT *, (COALESCE(converted_at, 1746057600000) - entered) // 86400000 AS day FROM c),
r AS (SELECT a.ProjectID, a.entry_src, a.day, count(*) AS at_risk, count(converted_at) FILTER (WHERE b.day = a.day) AS converted
      FROM (SELECT DISTINCT ProjectID, entry_src, day FROM d) a
      JOIN d b ON b.ProjectID = a.ProjectID AND b.entry_src = a.entry_src AND b.day >= a.day GROUP BY ALL)
SELECT *, product(1 - converted / at_risk) OVER (PARTITION BY ProjectID, entry_src ORDER BY day) FROM r"""
