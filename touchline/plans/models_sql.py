"""DuckDB SQL stating what the exact model queries return, used as tests."""

from __future__ import annotations

from touchline.plans.standard_sql import TOUCHES_SQL, path_ctes

NEXT_CHANNEL_PREDICTION_SQL = f"""
WITH t AS ({TOUCHES_SQL}),
pos AS (SELECT *, row_number() OVER (PARTITION BY ClientID ORDER BY HitTimeStamp, is_conversion, channel) AS p
        FROM t WHERE ClientID IS NOT NULL),
seen AS (SELECT ClientID, p, lag(channel) OVER j AS c2, channel AS c1, lead(channel) OVER j AS nxt
         FROM pos WINDOW j AS (PARTITION BY ClientID ORDER BY p)),
contexts AS (SELECT ClientID, nxt, unnest([[], [c1], CASE WHEN c2 IS NOT NULL THEN [c2, c1] END]) AS context FROM seen),
moves AS (SELECT context, nxt, count(*) AS n FROM contexts WHERE nxt IS NOT NULL AND context IS NOT NULL GROUP BY ALL),
tree AS (SELECT context, arg_max(nxt, {{'n': n, 'x': nxt}}) AS next_channel, max(n) / sum(n) AS probability
         FROM moves GROUP BY context HAVING sum(n) >= 50 OR len(context) = 0)
SELECT ClientID, context, next_channel, probability FROM contexts JOIN tree USING (context) WHERE nxt IS NULL
QUALIFY row_number() OVER (PARTITION BY ClientID ORDER BY len(context) DESC) = 1"""

SHAPLEY_CHANNEL_ATTRIBUTION_SQL = f"""WITH {path_ctes()},
sets AS (SELECT list_distinct(steps) AS s FROM paths WHERE converted),
per AS (SELECT u.channel, len(s) AS n, count(*) AS k FROM sets, unnest(s) AS u(channel) GROUP BY ALL)
SELECT channel, round(sum(CAST(k AS DOUBLE) / n), 9) AS shapley_value FROM per GROUP BY channel"""
