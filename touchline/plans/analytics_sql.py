"""DuckDB SQL stating what the path analytics return, used as tests.

Built on the path CTEs of :mod:`touchline.plans.standard_sql`; views ``hits``
and ``hit_archive`` hold the raw tables.
"""

from __future__ import annotations

from touchline.plans.standard_sql import LOOKBACK_MS, FINISH_MS, START_MS, counts_sql, path_ctes

_PATHS = path_ctes()

PATH_LENGTH_DISTRIBUTION_SQL = f"""WITH {_PATHS}
SELECT CAST(len(steps) AS BIGINT) AS steps, CAST(count(*) AS BIGINT) AS paths, CAST(count(DISTINCT ClientID) AS BIGINT) AS clients
FROM paths WHERE converted GROUP BY 1"""

TIME_TO_CONVERSION_BY_PATH_SQL = f"""WITH {_PATHS}
SELECT user_path, CAST(count(*) AS BIGINT) AS conversions,
       min(times[len(times)] - times[1]) AS min_ms, max(times[len(times)] - times[1]) AS max_ms,
       CAST(sum(times[len(times)] - times[1]) AS DOUBLE) / count(*) AS avg_ms
FROM paths WHERE converted GROUP BY user_path"""

CLIENT_PATH_SUMMARY_SQL = f"""WITH {_PATHS}
SELECT ClientID, CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS conversions,
       CAST(sum(len(steps)) AS BIGINT) AS touches,
       CAST(COALESCE(sum(len(steps)) FILTER (WHERE NOT converted), 0) AS BIGINT) AS tail_touches,
       min(times[1]) AS first_ms,
       max(times[len(times)]) FILTER (WHERE converted) AS last_conversion_ms
FROM paths GROUP BY ClientID"""

CHANNEL_TOUCH_COUNTS_SQL = f"""WITH {_PATHS}, kept_rows AS (SELECT ClientID, channel, conv FROM kept)
SELECT channel, CAST(count(*) AS BIGINT) AS touches, CAST(count(*) FILTER (WHERE conv) AS BIGINT) AS conversions,
       CAST(count(DISTINCT ClientID) AS BIGINT) AS clients
FROM kept_rows GROUP BY channel"""

CHANNEL_TRANSITION_COUNTS_SQL = f"""WITH {_PATHS},
states AS (SELECT list_concat(['(start)'], steps, [CASE WHEN converted THEN '(conversion)' ELSE '(null)' END]) AS s FROM paths),
moves AS (SELECT s[i] AS from_state, s[i + 1] AS to_state FROM states, range(1, len(s)) r(i))
SELECT from_state, to_state, CAST(count(*) AS BIGINT) AS moves FROM moves GROUP BY ALL"""

FIRST_TOUCH_ATTRIBUTION_SQL = f"""WITH {_PATHS}
SELECT steps[1] AS channel, CAST(count(*) AS BIGINT) AS conversions FROM paths WHERE converted GROUP BY 1"""

LAST_TOUCH_ATTRIBUTION_SQL = f"""WITH {_PATHS}
SELECT steps[len(steps)] AS channel, CAST(count(*) AS BIGINT) AS conversions FROM paths WHERE converted GROUP BY 1"""

LINEAR_ATTRIBUTION_SQL = f"""WITH {_PATHS},
per_len AS (SELECT u.channel, len(steps) AS n, count(*) AS k FROM paths, unnest(steps) AS u(channel) WHERE converted GROUP BY ALL)
SELECT channel, round(sum(CAST(k AS DOUBLE) / n), 9) AS credit FROM per_len GROUP BY channel"""

_ALL_PROJECT_PATHS = f"""WITH t AS (
  SELECT ProjectID, ClientID, HitTimeStamp AS ts, (goal IS NOT NULL AND goal <> -1) AS conv,
         CASE src WHEN 'adriver' THEN (CASE WHEN adr_typenum = '0' THEN 'view' ELSE 'click' END)
              || ':' || COALESCE(utm_source, 'null') || ' / ' || COALESCE(utm_medium, 'null') || ':' || adr_profile
              WHEN 'seizmik' THEN 'seizmik_channel' ELSE ga_sourcemedium END AS channel
  FROM hits WHERE ProjectID IS NOT NULL AND src IN ('adriver', 'bq', 'seizmik')
    AND HitTimeStamp >= {LOOKBACK_MS} AND HitTimeStamp < {FINISH_MS}
    AND (goal IS NULL OR goal IN (5, -1)) AND ClientID IS NOT NULL),
cohort AS (SELECT DISTINCT ProjectID, ClientID FROM t WHERE conv AND ts >= {START_MS}),
pos AS (SELECT t.*, row_number() OVER (PARTITION BY ProjectID, ClientID ORDER BY ts, conv, channel) AS p
        FROM t JOIN cohort USING (ProjectID, ClientID)),
closing AS (SELECT *, min(CASE WHEN conv THEN p END) OVER (PARTITION BY ProjectID, ClientID ORDER BY p
              ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS closer FROM pos),
grouped AS (SELECT ProjectID, ClientID, max(CASE WHEN p = closer THEN ts END) AS closer_ts,
                   string_agg(channel, '=>' ORDER BY p) AS user_path
            FROM closing WHERE closer IS NOT NULL GROUP BY ProjectID, ClientID, closer)"""

ALL_PROJECTS_PATH_COUNTS_SQL = f"""{_ALL_PROJECT_PATHS}
SELECT ProjectID, user_path, CAST(count(*) AS BIGINT) AS count FROM grouped WHERE closer_ts >= {START_MS} GROUP BY ALL"""

TOP_PATHS_PER_PROJECT_SQL = f"""{_ALL_PROJECT_PATHS},
c AS (SELECT ProjectID, user_path, count(*) AS n FROM grouped WHERE closer_ts >= {START_MS} GROUP BY ALL),
r AS (SELECT ProjectID, CAST(row_number() OVER (PARTITION BY ProjectID ORDER BY n DESC, user_path) AS INTEGER) AS rank,
             user_path, CAST(n AS BIGINT) AS count FROM c)
SELECT * FROM r WHERE rank <= 10"""

# (month, first day, first day of next month) in epoch ms.
_MONTHS = [
    ("2025-01", 1735689600000, 1738368000000),
    ("2025-02", 1738368000000, 1740787200000),
    ("2025-03", 1740787200000, 1743465600000),
    ("2025-04", 1743465600000, 1746057600000),
]

MONTHLY_PATH_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS month, user_path, count FROM ({counts_sql(start=s, finish=f, upper=f)})" for m, s, f in _MONTHS
)

LATE_DATA_RESTATEMENT_SQL = f"""WITH first AS ({counts_sql(source="SELECT * FROM hits WHERE loaded_at < TIMESTAMPTZ '2025-04-02 00:00:00+00'")}),
final AS ({counts_sql()})
SELECT COALESCE(first.user_path, final.user_path) AS user_path,
       CAST(COALESCE(first.count, 0) AS BIGINT) AS count_first, CAST(COALESCE(final.count, 0) AS BIGINT) AS count_final,
       CAST(COALESCE(final.count, 0) - COALESCE(first.count, 0) AS BIGINT) AS change
FROM first FULL OUTER JOIN final ON first.user_path = final.user_path"""

ALL_PROJECTS_OUTCOME_REPORT_SQL = f"""WITH t AS (
  SELECT ProjectID, ClientID, HitTimeStamp AS ts, (goal IS NOT NULL AND goal <> -1) AS conv,
         CASE src WHEN 'adriver' THEN (CASE WHEN adr_typenum = '0' THEN 'view' ELSE 'click' END)
              || ':' || COALESCE(utm_source, 'null') || ' / ' || COALESCE(utm_medium, 'null') || ':' || adr_profile
              WHEN 'seizmik' THEN 'seizmik_channel' ELSE ga_sourcemedium END AS channel
  FROM hits WHERE ProjectID IS NOT NULL AND src IN ('adriver', 'bq', 'seizmik')
    AND HitTimeStamp >= {LOOKBACK_MS} AND HitTimeStamp < {FINISH_MS}
    AND (goal IS NULL OR goal IN (5, -1)) AND ClientID IS NOT NULL),
cohort AS (SELECT DISTINCT ProjectID, ClientID FROM t WHERE conv AND ts >= {START_MS}),
pos AS (SELECT t.*, row_number() OVER (PARTITION BY ProjectID, ClientID ORDER BY ts, conv, channel) AS p
        FROM t JOIN cohort USING (ProjectID, ClientID)),
closing AS (SELECT *, min(CASE WHEN conv THEN p END) OVER (PARTITION BY ProjectID, ClientID ORDER BY p
              ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS closer FROM pos),
grouped AS (SELECT ProjectID, ClientID, closer, max(CASE WHEN p = closer THEN ts END) AS closer_ts,
                   string_agg(channel, '=>' ORDER BY p) AS user_path
            FROM closing GROUP BY ProjectID, ClientID, closer),
kept AS (SELECT * FROM grouped WHERE closer IS NULL OR closer_ts >= {START_MS}),
outcomes AS (
  SELECT ProjectID, user_path AS paths,
         NULLIF(count(*) FILTER (WHERE closer IS NOT NULL), 0) AS t,
         NULLIF(count(*) FILTER (WHERE closer IS NULL), 0) AS f
  FROM kept GROUP BY ALL),
totals AS (SELECT ProjectID, sum(t) AS total FROM outcomes GROUP BY ProjectID)
SELECT ProjectID, paths, CAST(t AS BIGINT) AS "true", CAST(f AS BIGINT) AS "false",
       CAST(t AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM outcomes JOIN totals USING (ProjectID)"""

COHORT_RETENTION_SQL = """WITH c AS (
  SELECT DISTINCT ProjectID, ClientID, strftime(make_timestamp(HitTimeStamp * 1000), '%Y-%m') AS month FROM hits
  WHERE ProjectID IS NOT NULL AND ClientID IS NOT NULL AND src IN ('adriver', 'bq', 'seizmik') AND goal = 5),
m AS (SELECT unnest(['2025-01', '2025-02', '2025-03', '2025-04']) AS month)
SELECT a.ProjectID, a.month, m.month, CAST(count(*) AS BIGINT), CAST(count(b.ClientID) AS BIGINT), count(b.ClientID) / count(*)
FROM c a JOIN m ON m.month > a.month LEFT JOIN c b ON b.ProjectID = a.ProjectID AND b.ClientID = a.ClientID AND b.month = m.month
WHERE a.month IN (SELECT month FROM m) GROUP BY ALL"""

AD_FREQUENCY_RESPONSE_SQL = f"""WITH t AS (
  SELECT ProjectID, ClientID, HitTimeStamp AS ts, src, COALESCE(goal = 5, false) AS conv FROM hits
  WHERE ProjectID IS NOT NULL AND ClientID IS NOT NULL AND src IN ('adriver', 'bq', 'seizmik')
    AND (goal IS NULL OR goal IN (-1, 5)) AND HitTimeStamp >= {START_MS} AND HitTimeStamp < {FINISH_MS}),
f AS (SELECT ProjectID, ClientID, min(ts) FILTER (WHERE conv) AS first FROM t GROUP BY ALL),
n AS (SELECT ProjectID, ClientID, first, count(*) FILTER (WHERE src = 'adriver' AND NOT conv AND (first IS NULL OR ts <= first)) AS contacts
      FROM t JOIN f USING (ProjectID, ClientID) GROUP BY ALL)
SELECT ProjectID, CAST(contacts AS BIGINT), CAST(count(*) AS BIGINT), CAST(count(first) AS BIGINT), count(first) / count(*) FROM n GROUP BY 1, 2"""

_DEDUP_SOURCES = {
    "count_stored": "SELECT * FROM hits",
    "count_no_repeats": "SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY hit_id, loaded_at) = 1",
    "count_no_duplicates": "SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY hit_id ORDER BY loaded_at) = 1",
}
_DEDUP_UNION = " UNION ALL ".join(
    f"SELECT user_path, '{name}' AS version FROM (WITH {path_ctes(source=source)} SELECT user_path FROM paths WHERE converted)"
    for name, source in _DEDUP_SOURCES.items()
)
PATH_DEDUP_SENSITIVITY_SQL = f"""WITH v AS (
  SELECT user_path, {", ".join(f"CAST(count(*) FILTER (WHERE version = '{n}') AS BIGINT) AS {n}" for n in _DEDUP_SOURCES)}
  FROM ({_DEDUP_UNION}) GROUP BY 1)
SELECT *, count_stored - count_no_repeats, count_no_repeats - count_no_duplicates FROM v"""
