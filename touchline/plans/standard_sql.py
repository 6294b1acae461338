"""DuckDB SQL stating what the standard path queries return, used as tests.

Each constant is a complete query over views named ``hits``, ``hit_archive``
and ``run_requests``. The path queries are formulated differently from the
Spark plans: instead of running counts, every touch is grouped with the first
conversion at or after it in journey order, and the carry-in trim drops
touches ordered at or before the last conversion before the window.
"""

from __future__ import annotations

# Epoch milliseconds of the standard bounds (UTC midnights).
LOOKBACK_MS = 1561939200000  # 2019-07-01
START_MS = 1740787200000  # 2025-03-01
FINISH_MS = 1743465600000  # 2025-04-01

CHANNEL_SQL = """CASE src
  WHEN 'adriver' THEN (CASE WHEN adr_typenum = '0' THEN 'view' ELSE 'click' END)
       || ':' || COALESCE(utm_source, 'null') || ' / ' || COALESCE(utm_medium, 'null') || ':' || adr_profile
  WHEN 'seizmik' THEN 'seizmik_channel'
  WHEN 'ga' THEN ga_sourcemedium
  WHEN 'bq' THEN ga_sourcemedium END"""

ARCHIVE_GOAL_SQL = """CASE WHEN TRY_CAST(goal AS DECIMAL(38,18)) = floor(TRY_CAST(goal AS DECIMAL(38,18)))
  THEN CAST(TRY_CAST(goal AS DECIMAL(38,18)) AS BIGINT) END"""

HIT_COLUMNS_SQL = (
    "ProjectID, ClientID, HitTimeStamp, ga_sourcemedium, utm_source, utm_medium, "
    "adr_typenum, adr_profile, ga_location, goal, src"
)

STACKED_SQL = f"""SELECT {HIT_COLUMNS_SQL}, 'hits' AS origin FROM hits
UNION ALL
SELECT ProjectID, ClientID, HitTimeStamp, ga_sourcemedium, utm_source, utm_medium,
       CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), ga_location, {ARCHIVE_GOAL_SQL}, src, 'hit_archive'
FROM hit_archive"""


def _in(values) -> str:
    return ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)


def path_ctes(
    *,
    source: str = "SELECT * FROM hits",
    project: int = 2,
    goals=(5,),
    sources=("adriver", "bq", "seizmik"),
    lower: int = LOOKBACK_MS,
    upper: int | None = FINISH_MS,
    start: int = START_MS,
    finish: int = FINISH_MS,
    product: str | None = None,
    converters_only: bool = True,
) -> str:
    """CTEs ending in ``paths(ClientID, path_no, steps, times, user_path,
    timeline, converted)`` for one run."""
    member = "conv AND " if converters_only else ""
    upper_cond = f"AND HitTimeStamp < {upper}" if upper is not None else ""
    product_cond = f"AND ga_location = '{product}'" if product is not None else ""
    return f"""raw AS ({source}),
t AS (
  SELECT ClientID, HitTimeStamp AS ts, (goal IS NOT NULL AND goal <> -1) AS conv, {CHANNEL_SQL} AS channel
  FROM raw
  WHERE ProjectID = {project} AND src IN ({_in(sources)})
    AND HitTimeStamp >= {lower} {upper_cond} {product_cond}
    AND (goal IS NULL OR goal IN ({_in(goals)}, -1)) AND ClientID IS NOT NULL
),
cohort AS (SELECT DISTINCT ClientID FROM t WHERE {member}ts >= {start} AND ts < {finish}),
pos AS (
  SELECT *, row_number() OVER (PARTITION BY ClientID ORDER BY ts, conv, channel) AS p
  FROM t WHERE ClientID IN (SELECT ClientID FROM cohort)
),
closing AS (
  SELECT *, min(CASE WHEN conv THEN p END) OVER (
      PARTITION BY ClientID ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS closer
  FROM pos
),
cut AS (SELECT ClientID, max(CASE WHEN conv AND ts < {start} THEN p END) AS cut_p FROM pos GROUP BY ClientID),
kept AS (
  SELECT closing.* FROM closing JOIN cut USING (ClientID) WHERE cut_p IS NULL OR p > cut_p
),
grouped AS (
  SELECT ClientID, closer IS NOT NULL AS converted, min(p) AS first_p,
         list(channel ORDER BY p) AS steps, list(ts ORDER BY p) AS times,
         string_agg(channel, '=>' ORDER BY p) AS user_path,
         string_agg(CAST(ts AS VARCHAR), '=>' ORDER BY p) AS timeline
  FROM kept GROUP BY ClientID, closer
),
paths AS (
  SELECT ClientID, CAST(row_number() OVER (PARTITION BY ClientID ORDER BY first_p) - 1 AS BIGINT) AS path_no,
         steps, times, user_path, timeline, converted
  FROM grouped
)"""


def details_sql(**run) -> str:
    return f"WITH {path_ctes(**run)}\nSELECT ClientID, user_path, timeline FROM paths WHERE converted"


def counts_sql(**run) -> str:
    return (
        f"WITH {path_ctes(**run)}\n"
        "SELECT user_path, CAST(count(*) AS BIGINT) AS count FROM paths WHERE converted GROUP BY user_path"
    )


def outcomes_sql(**run) -> str:
    return f"""WITH {path_ctes(**run)},
total AS (SELECT count(*) AS n FROM paths WHERE converted)
SELECT user_path AS paths,
       CAST(NULLIF(count(*) FILTER (WHERE converted), 0) AS BIGINT) AS "true",
       CAST(NULLIF(count(*) FILTER (WHERE NOT converted), 0) AS BIGINT) AS "false",
       CAST(NULLIF(count(*) FILTER (WHERE converted), 0) AS DOUBLE) / CAST((SELECT n FROM total) AS DOUBLE) AS share
FROM paths GROUP BY user_path"""


HITS_CONFORMED_SQL = STACKED_SQL

LABEL_CHANNELS_SQL = f"""SELECT hit_id, loaded_at, src, {CHANNEL_SQL} AS channel
FROM hits WHERE src IN ('adriver', 'seizmik', 'ga', 'bq')"""

TOUCHES_SQL = f"""SELECT ClientID, HitTimeStamp, COALESCE(goal, -1) AS goal,
       COALESCE(goal, -1) <> -1 AS is_conversion, {CHANNEL_SQL} AS channel
FROM hits
WHERE ProjectID = 2 AND src IN ('adriver', 'bq', 'seizmik')
  AND HitTimeStamp >= {LOOKBACK_MS} AND HitTimeStamp < {FINISH_MS}
  AND (goal IS NULL OR goal IN (5, -1))"""

CONVERTING_CLIENTS_SQL = f"""SELECT DISTINCT ClientID FROM hits
WHERE ProjectID = 2 AND src IN ('adriver', 'bq', 'seizmik') AND goal = 5
  AND HitTimeStamp >= {START_MS} AND HitTimeStamp < {FINISH_MS} AND ClientID IS NOT NULL"""

COHORT_SIZE_SQL = f"""SELECT CAST(count(DISTINCT ClientID) AS BIGINT) AS clients, CAST(count(*) AS BIGINT) AS conversions
FROM hits
WHERE ProjectID = 2 AND src IN ('adriver', 'bq', 'seizmik') AND goal = 5
  AND HitTimeStamp >= {START_MS} AND HitTimeStamp < {FINISH_MS} AND ClientID IS NOT NULL"""

COHORT_HITS_SQL = f"""SELECT * FROM ({TOUCHES_SQL}) t
WHERE ClientID IN ({CONVERTING_CLIENTS_SQL})"""

ORDER_TOUCHES_SQL = f"""SELECT ClientID,
       CAST(row_number() OVER (PARTITION BY ClientID ORDER BY HitTimeStamp, is_conversion, channel) AS BIGINT) AS step,
       HitTimeStamp, is_conversion, channel
FROM ({COHORT_HITS_SQL}) c"""

TRIM_TO_OPEN_JOURNEY_SQL = f"""WITH o AS ({ORDER_TOUCHES_SQL}),
cut AS (SELECT ClientID, max(CASE WHEN is_conversion AND HitTimeStamp < {START_MS} THEN step END) AS cut_step
        FROM o GROUP BY ClientID)
SELECT o.ClientID, o.step, o.HitTimeStamp, o.is_conversion, o.channel
FROM o JOIN cut USING (ClientID) WHERE cut_step IS NULL OR step > cut_step"""

CLIENT_JOURNEYS_SQL = f"""SELECT ClientID,
       list({{'HitTimeStamp': HitTimeStamp, 'is_conversion': is_conversion, 'channel': channel}} ORDER BY step) AS journey
FROM ({ORDER_TOUCHES_SQL}) o GROUP BY ClientID"""

JOURNEY_CHANNELS_SQL = f"""SELECT ClientID, list(channel ORDER BY step) AS channels,
       list(is_conversion ORDER BY step) AS conversions
FROM ({ORDER_TOUCHES_SQL}) o GROUP BY ClientID"""

JOURNEY_TIMESTAMPS_SQL = f"""SELECT ClientID, list(CAST(HitTimeStamp AS VARCHAR) ORDER BY step) AS times
FROM ({ORDER_TOUCHES_SQL}) o GROUP BY ClientID"""

CONVERTING_PATHS_SQL = f"WITH {path_ctes()}\nSELECT ClientID, path_no, steps, times, converted FROM paths"

NON_CONVERTING_PATHS_SQL = f"WITH {path_ctes()}\nSELECT ClientID, user_path, timeline FROM paths WHERE NOT converted"

PATH_OUTCOME_PIVOT_SQL = f"""WITH {path_ctes()}
SELECT user_path AS paths,
       CAST(NULLIF(count(*) FILTER (WHERE converted), 0) AS BIGINT) AS "true",
       CAST(NULLIF(count(*) FILTER (WHERE NOT converted), 0) AS BIGINT) AS "false"
FROM paths GROUP BY user_path"""

TOTAL_CONVERSIONS_SQL = f"""WITH {path_ctes()}
SELECT CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS conversions, CAST(count(*) AS BIGINT) AS paths FROM paths"""

CHAIN_PATH_DETAILS_SQL = details_sql()
CHAIN_REPORT_SQL = counts_sql()
CHAIN_REPORT_BY_PRODUCT_SQL = counts_sql(product="cards")
MULTI_GOAL_CHAIN_REPORT_SQL = counts_sql(goals=(5, 7))
DEDUPLICATED_CHAIN_REPORT_SQL = counts_sql(
    source=f"SELECT {HIT_COLUMNS_SQL} FROM (SELECT *, row_number() OVER (PARTITION BY hit_id) AS copy_no FROM hits) WHERE copy_no = 1"
)

OUTCOME_ARGS = dict(source=STACKED_SQL, sources=("adriver", "bq"), lower=START_MS, upper=None)
OUTCOME_REPORT_SQL = outcomes_sql(**OUTCOME_ARGS)
OUTCOME_REPORT_CLIPPED_SQL = outcomes_sql(**{**OUTCOME_ARGS, "upper": FINISH_MS})
OUTCOME_REPORT_LOOKBACK_SQL = outcomes_sql()
OUTCOME_REPORT_WINDOW_ONLY_SQL = outcomes_sql(lower=START_MS)

TRIM_TO_WINDOW_START_SQL = f"""WITH raw AS ({STACKED_SQL})
SELECT ClientID, HitTimeStamp, COALESCE(goal, -1) <> -1 AS is_conversion, {CHANNEL_SQL} AS channel
FROM raw
WHERE ProjectID = 2 AND src IN ('adriver', 'bq') AND HitTimeStamp >= {START_MS}
  AND (goal IS NULL OR goal IN (5, -1))
  AND ClientID IN (SELECT ClientID FROM raw WHERE ProjectID = 2 AND src IN ('adriver', 'bq') AND goal = 5
                   AND HitTimeStamp >= {START_MS} AND HitTimeStamp < {FINISH_MS} AND ClientID IS NOT NULL)"""

MODE_COMPARISON_SQL = f"""WITH chain AS ({counts_sql(sources=("adriver", "bq"))}),
outc AS ({counts_sql(sources=("adriver", "bq"), lower=START_MS, upper=None)})
SELECT COALESCE(chain.user_path, outc.user_path) AS user_path,
       CAST(COALESCE(chain.count, 0) AS BIGINT) AS chain_count,
       CAST(COALESCE(outc.count, 0) AS BIGINT) AS outcome_count,
       CAST(COALESCE(outc.count, 0) - COALESCE(chain.count, 0) AS BIGINT) AS diff
FROM chain FULL OUTER JOIN outc ON chain.user_path = outc.user_path"""
