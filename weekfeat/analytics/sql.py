"""DuckDB reference SQL for this package's exact queries."""

from weekfeat.sources.sql import FLAT_SOURCES_CTE, LAST_PRINT_WEEK, MEASURE_AGGREGATES

_PAIR_JOIN_CONDITION = "f.user_id = p.user_id AND f.value_prop = p.value_prop"
_CLICK_RATE_AGGREGATES = "count(*) AS showings, count(*) FILTER (tapped) AS clicked, avg(tapped::INTEGER) AS click_rate"

WEEKLY_FUNNEL = f"""
WITH {FLAT_SOURCES_CTE},
totals AS (SELECT week_start, user_id, value_prop, {MEASURE_AGGREGATES} FROM keyed f GROUP BY ALL)
SELECT week_start, value_prop, count(DISTINCT user_id) AS viewers,
       count(DISTINCT user_id) FILTER (taps > 0) AS tappers,
       count(DISTINCT user_id) FILTER (taps > 0 AND payments > 0) AS payers
FROM totals WHERE views > 0 GROUP BY GROUPING SETS ((week_start, value_prop), (week_start))
"""

POSITION_CLICK_RATES = f"""
WITH {FLAT_SOURCES_CTE},
shown AS (
    SELECT DISTINCT day, position, value_prop, user_id,
           EXISTS (FROM flat_taps f WHERE {_PAIR_JOIN_CONDITION} AND f.day = p.day AND f.position = p.position) AS tapped
    FROM keyed p WHERE dataset = 'prints' AND position IS NOT NULL)
SELECT ['cell', 'category', 'slot', 'all'][grouping(value_prop, position) + 1] AS grain, value_prop, position,
       {_CLICK_RATE_AGGREGATES}
FROM shown GROUP BY CUBE (value_prop, position) HAVING count(*) > 0
"""

HISTORY_CLICK_RATES = f"""
WITH {FLAT_SOURCES_CTE},
shown AS (
    SELECT DISTINCT day, week_start, value_prop, user_id,
           EXISTS (FROM flat_taps f WHERE {_PAIR_JOIN_CONDITION} AND f.day = p.day) AS tapped
    FROM keyed p WHERE dataset = 'prints'),
with_history AS (
    SELECT p.day, p.value_prop, p.user_id, p.tapped, {MEASURE_AGGREGATES}
    FROM shown p LEFT JOIN facts f ON {_PAIR_JOIN_CONDITION} AND f.day BETWEEN p.week_start - 21 AND p.week_start - 1
    GROUP BY ALL)
SELECT least(views, 10)::INTEGER AS prior_views, taps > 0 AS tapped_before, payments > 0 AS paid_before,
       {_CLICK_RATE_AGGREGATES}
FROM with_history GROUP BY ALL
"""

ATTRIBUTED_PAYMENTS = f"""
WITH {FLAT_SOURCES_CTE},
touched AS (
    SELECT p.id, p.day, p.value_prop, p.amount,
           max(f.day) FILTER (f.dataset = 'taps') AS tap_day, max(f.day) FILTER (f.dataset = 'prints') AS view_day
    FROM (SELECT *, row_number() OVER () AS id FROM flat_pays) p
    LEFT JOIN (SELECT DISTINCT dataset, day, user_id, value_prop FROM facts) f
      ON {_PAIR_JOIN_CONDITION} AND f.day BETWEEN p.day - 21 AND p.day
    GROUP BY ALL)
SELECT value_prop,
       CASE WHEN tap_day IS NOT NULL THEN 'tap' WHEN view_day IS NOT NULL THEN 'view' ELSE 'none' END AS touch,
       (day - coalesce(tap_day, view_day))::INTEGER AS days_since, count(*) AS payments,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS spend
FROM touched GROUP BY ALL
"""

TOP_CATEGORIES = f"""
WITH {FLAT_SOURCES_CTE},
totals AS (
    SELECT user_id, value_prop, {MEASURE_AGGREGATES}
    FROM keyed f WHERE {LAST_PRINT_WEEK} - day BETWEEN 1 AND 21 GROUP BY ALL)
SELECT user_id, row_number() OVER best_first::INTEGER AS place, value_prop, views, taps, payments, spend
FROM totals
WINDOW best_first AS (PARTITION BY user_id ORDER BY spend DESC, payments DESC, taps DESC, views DESC, value_prop)
QUALIFY place <= 4
"""
