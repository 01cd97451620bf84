"""DuckDB reference SQL for the expected results of this package's queries."""

from weekfeat.sources.sql import FLAT_SOURCES_CTE, LAST_PRINT_WEEK, MEASURE_AGGREGATES

# CTEs that select each source's history weeks, and its rows in those weeks, from a relation named ``seen``.
HISTORY_CTES = """
last_four AS (
    SELECT * FROM (SELECT DISTINCT dataset, week_start FROM seen)
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY week_start DESC NULLS LAST) <= 4),
history_weeks AS (
    SELECT * FROM last_four
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY week_start NULLS FIRST) <= 3),
history AS (SELECT * FROM seen JOIN history_weeks USING (dataset, week_start))"""

_VIEW_AND_TAP_AGGREGATES = """
    count(*) FILTER (f.dataset = 'prints') AS cantidad_vistas,
    count(*) FILTER (f.dataset = 'taps') AS cantidad_taps"""
_PAYMENT_AGGREGATES = """
    count(*) FILTER (f.dataset = 'pays') AS cantidad_pagos,
    coalesce(trunc(sum(f.amount)), 0)::BIGINT AS total_pagos"""
_PUBLISHED_AGGREGATES = f"{_VIEW_AND_TAP_AGGREGATES}, {_PAYMENT_AGGREGATES}"
_PUBLISHED_AGGREGATES_WITH_FLAG = f"{_VIEW_AND_TAP_AGGREGATES}, cantidad_taps > 0 AS hizo_click, {_PAYMENT_AGGREGATES}"
_PAIR_JOIN_CONDITION = "f.user_id = p.user_id AND f.value_prop = p.value_prop"
_PRINT_COLUMNS = "p.day, p.position, p.value_prop, p.user_id"
_CLICKED_CONDITION = (
    f"EXISTS (SELECT 1 FROM flat_taps f WHERE {_PAIR_JOIN_CONDITION} AND f.day = p.day)"
)
_PRINTED_WEEKS_CTE = """
printed AS (
    SELECT week_start, user_id, value_prop, count(*) AS print_count
    FROM keyed WHERE dataset = 'prints' GROUP BY ALL)"""


def build_feature_table_sql(source_sql: str, columns: str = _PRINT_COLUMNS) -> str:
    """Build the feature table query over the rows selected by ``source_sql``."""
    return f"""
WITH {FLAT_SOURCES_CTE}, seen AS ({source_sql}), {HISTORY_CTES},
p AS (
    SELECT *, row_number() OVER () AS id FROM seen
    WHERE dataset = 'prints' AND week_start = (SELECT max(week_start) FROM seen WHERE dataset = 'prints'))
SELECT {columns}, {_PUBLISHED_AGGREGATES_WITH_FLAG}
FROM p LEFT JOIN history f ON {_PAIR_JOIN_CONDITION}
GROUP BY p.id, {columns}
"""


def _build_print_history_sql(anchor_column: str) -> str:
    return f"""
WITH {FLAT_SOURCES_CTE},
figures AS (
    SELECT p.day, p.user_id, p.value_prop, {_PUBLISHED_AGGREGATES}
    FROM (SELECT DISTINCT day, week_start, user_id, value_prop FROM flat_prints) p
    LEFT JOIN facts f ON {_PAIR_JOIN_CONDITION} AND f.day BETWEEN p.{anchor_column} - 21 AND p.{anchor_column} - 1
    GROUP BY ALL)
SELECT {_PRINT_COLUMNS}, cantidad_vistas, cantidad_taps, cantidad_pagos, total_pagos
FROM flat_prints p JOIN figures f
  ON f.day IS NOT DISTINCT FROM p.day AND f.user_id IS NOT DISTINCT FROM p.user_id
 AND f.value_prop IS NOT DISTINCT FROM p.value_prop
"""


LAST_WEEK_PRINTS = f"""
WITH {FLAT_SOURCES_CTE}
SELECT {_PRINT_COLUMNS} FROM flat_prints p WHERE week_start = {LAST_PRINT_WEEK}
"""

HISTORY_ROWS = f"""
WITH {FLAT_SOURCES_CTE}, seen AS (FROM facts), {HISTORY_CTES}
SELECT dataset, week_start, day, position, value_prop, user_id, total FROM history
"""

HISTORY_TOTALS = f"""
WITH {FLAT_SOURCES_CTE}, seen AS (FROM facts), {HISTORY_CTES}
SELECT user_id, value_prop, {_PUBLISHED_AGGREGATES} FROM history f GROUP BY ALL
"""

FEATURES_AT_CUTOFF = build_feature_table_sql(
    "FROM facts WHERE day <= DATE '2024-12-11'"
)

ALIGNED_FEATURES = f"""
WITH {FLAT_SOURCES_CTE},
latest AS (
    SELECT *, row_number() OVER () AS id, {_CLICKED_CONDITION} AS clicked
    FROM flat_prints p WHERE week_start = {LAST_PRINT_WEEK})
SELECT {_PRINT_COLUMNS}, p.clicked, {_PUBLISHED_AGGREGATES}
FROM latest p LEFT JOIN facts f ON {_PAIR_JOIN_CONDITION} AND f.day BETWEEN p.week_start - 21 AND p.week_start - 1
GROUP BY p.id, {_PRINT_COLUMNS}, p.clicked
"""

# Prints that match on all four columns have identical features, so each published row joins to one aligned row.
_FEATURE_GAPS = " UNION ALL ".join(
    f"""
SELECT '{published}' AS feature, count(*) AS prints, count(*) FILTER (p.{published} <> a.{aligned}) AS differing,
       avg(p.{published}::DOUBLE) AS published_mean, avg(a.{aligned}::DOUBLE) AS aligned_mean
FROM published p JOIN aligned a
  ON p.day = a.day AND p.position IS NOT DISTINCT FROM a.position
 AND p.user_id IS NOT DISTINCT FROM a.user_id AND p.value_prop IS NOT DISTINCT FROM a.value_prop"""
    for published, aligned in [
        ("cantidad_vistas", "cantidad_vistas"),
        ("cantidad_taps", "cantidad_taps"),
        ("hizo_click", "clicked"),
        ("cantidad_pagos", "cantidad_pagos"),
        ("total_pagos", "total_pagos"),
    ]
)

DEFINITION_GAP = f"""
WITH published AS ({build_feature_table_sql("FROM facts")}),
aligned AS (SELECT DISTINCT * FROM ({ALIGNED_FEATURES}))
{_FEATURE_GAPS}
"""

CLICKED_PRINTS = f"WITH {FLAT_SOURCES_CTE} SELECT {_PRINT_COLUMNS}, {_CLICKED_CONDITION} AS clicked FROM flat_prints p"

PRINT_HISTORY_BY_WEEK = _build_print_history_sql("week_start")

PRINT_HISTORY_BY_DAY = _build_print_history_sql("day")

BACKFILLED_FEATURES = f"""
WITH {FLAT_SOURCES_CTE}, {_PRINTED_WEEKS_CTE},
visible AS (
    SELECT run.week_start AS run_week, source.dataset, source.week_start,
           row_number() OVER (PARTITION BY run.week_start, dataset ORDER BY source.week_start DESC) AS age,
           count(*) OVER (PARTITION BY run.week_start, dataset) AS weeks
    FROM (SELECT DISTINCT week_start FROM printed) run
    JOIN (SELECT DISTINCT dataset, week_start FROM facts) source ON source.week_start <= run.week_start),
history AS (
    SELECT * FROM facts JOIN visible USING (dataset, week_start) WHERE weeks < 4 OR age BETWEEN 2 AND 4)
SELECT p.week_start, p.user_id, p.value_prop, p.print_count, {_PUBLISHED_AGGREGATES_WITH_FLAG}
FROM printed p LEFT JOIN history f ON {_PAIR_JOIN_CONDITION} AND f.run_week = p.week_start
GROUP BY p.week_start, p.user_id, p.value_prop, p.print_count
"""

RESTATED_FEATURES = f"""
WITH {FLAT_SOURCES_CTE}, {_PRINTED_WEEKS_CTE}
SELECT p.week_start, p.user_id, p.value_prop,
       count(*) FILTER (f.landed_at < p.week_start AND f.dataset = 'prints') AS known_views,
       count(*) FILTER (f.landed_at < p.week_start AND f.dataset = 'taps') AS known_taps,
       count(*) FILTER (f.landed_at < p.week_start AND f.dataset = 'pays') AS known_payments,
       coalesce(sum(f.amount) FILTER (f.landed_at < p.week_start), 0)::DECIMAL(28, 2) AS known_spend,
       {MEASURE_AGGREGATES}
FROM printed p JOIN facts f ON {_PAIR_JOIN_CONDITION} AND f.day BETWEEN p.week_start - 21 AND p.week_start - 1
GROUP BY p.week_start, p.user_id, p.value_prop
HAVING max(f.landed_at) >= p.week_start
"""

WINDOWED_FEATURE_SET = f"""
WITH {FLAT_SOURCES_CTE},
windowed AS (SELECT *, unnest([1, 3, 8]) AS window_weeks FROM facts),
grains AS (
    SELECT 'pair' AS grain, * FROM windowed WHERE user_id IS NOT NULL AND value_prop IS NOT NULL
    UNION ALL SELECT 'user', * REPLACE (NULL AS value_prop) FROM windowed w WHERE w.user_id IS NOT NULL
    UNION ALL SELECT 'category', * REPLACE (NULL AS user_id) FROM windowed w WHERE w.value_prop IS NOT NULL)
SELECT grain, window_weeks, user_id, value_prop, {MEASURE_AGGREGATES},
       max(amount) AS largest_total, count(DISTINCT day) AS active_days
FROM grains f WHERE {LAST_PRINT_WEEK} - day BETWEEN 1 AND 7 * window_weeks
GROUP BY ALL
"""

USER_VECTORS = f"""
WITH {FLAT_SOURCES_CTE},
totals AS (
    SELECT user_id, value_prop, {MEASURE_AGGREGATES}
    FROM keyed f WHERE {LAST_PRINT_WEEK} - day BETWEEN 1 AND 21 GROUP BY ALL),
lists AS (
    SELECT user_id, list(value_prop ORDER BY value_prop) AS value_props,
           list(views ORDER BY value_prop) AS views, list(taps ORDER BY value_prop) AS taps,
           list(payments ORDER BY value_prop) AS payments,
           list(trunc(spend)::BIGINT ORDER BY value_prop) AS spend
    FROM totals GROUP BY user_id)
SELECT user_id, coalesce(value_props, []) AS value_props, coalesce(views, []) AS views,
       coalesce(taps, []) AS taps, coalesce(payments, []) AS payments, coalesce(spend, []) AS spend
FROM (SELECT DISTINCT user_id FROM flat_prints WHERE week_start = {LAST_PRINT_WEEK} AND user_id IS NOT NULL)
LEFT JOIN lists USING (user_id)
"""

KNOWN_BEFORE_PAYMENT = f"""
WITH {FLAT_SOURCES_CTE}
SELECT p.pay_date, p.total, p.user_id, p.value_prop, p.landed_at,
       count(*) FILTER (f.dataset = 'prints') AS known_views,
       count(*) FILTER (f.dataset = 'taps') AS known_taps,
       max(f.day) FILTER (f.dataset = 'prints') AS last_view_day,
       max(f.day) FILTER (f.dataset = 'taps') AS last_tap_day
FROM (SELECT *, row_number() OVER () AS id FROM pays) p
LEFT JOIN facts f
  ON {_PAIR_JOIN_CONDITION} AND f.landed_at < p.landed_at AND f.day BETWEEN p.pay_date - 21 AND p.pay_date
GROUP BY p.id, p.pay_date, p.total, p.user_id, p.value_prop, p.landed_at
"""

UPSERTED_FEATURES = f"""
WITH {FLAT_SOURCES_CTE}, {_PRINTED_WEEKS_CTE},
pairs AS (
    SELECT user_id, value_prop, max(week_start) AS as_of_week,
           CASE {LAST_PRINT_WEEK} WHEN min(week_start) THEN 'inserted' WHEN max(week_start) THEN 'updated'
                ELSE 'kept' END AS change
    FROM printed GROUP BY user_id, value_prop)
SELECT p.user_id, p.value_prop, as_of_week, {_PUBLISHED_AGGREGATES}, change
FROM pairs p LEFT JOIN facts f ON {_PAIR_JOIN_CONDITION} AND f.day BETWEEN as_of_week - 21 AND as_of_week - 1
GROUP BY ALL
"""

MERGED_WEEKLY_TOTALS = f"""
WITH {FLAT_SOURCES_CTE}
SELECT week_start, user_id, value_prop, {MEASURE_AGGREGATES},
       CASE WHEN max(landed_at) < TIMESTAMP '2025-01-08' THEN 'kept'
            WHEN min(landed_at) >= TIMESTAMP '2025-01-08' THEN 'inserted' ELSE 'updated' END AS change
FROM keyed f GROUP BY week_start, user_id, value_prop
"""

ORDER_HISTORY = """
WITH weekly AS (SELECT *, date_trunc('week', o_orderdate)::DATE AS week_start FROM orders)
SELECT o.o_orderkey, o.o_custkey, o.week_start, count(e.o_orderkey) AS earlier_orders,
       count(DISTINCT e.week_start) AS active_weeks,
       coalesce(trunc(sum(TRY_CAST(e.o_totalprice AS DECIMAL(18, 2)))), 0)::BIGINT AS earlier_total
FROM weekly o LEFT JOIN weekly e
  ON e.o_custkey = o.o_custkey AND e.week_start BETWEEN o.week_start - 364 AND o.week_start - 1
GROUP BY ALL
"""

EVENT_LOG_FEATURES = build_feature_table_sql(
    """
    SELECT CASE event_type WHEN 'view' THEN 'prints' WHEN 'click' THEN 'taps' ELSE 'pays' END AS dataset,
           event_id, ts::DATE AS day, date_trunc('week', ts)::DATE AS week_start, event_id % 4 AS position,
           CASE WHEN NOT json_valid(props) THEN NULL
                WHEN json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
                THEN 'vp_' || (TRY_CAST(props ->> '$.k' AS BIGINT) % 5) END AS value_prop,
           user_id, if(event_type = 'purchase', TRY_CAST(value AS DECIMAL(18, 2)), NULL) AS amount
    FROM events WHERE event_type IN ('view', 'click', 'purchase')""",
    "p.event_id, p.day, p.position, p.value_prop, p.user_id",
)

RECENT_ORDERS = """
WITH dated AS (SELECT o_orderkey, o_custkey, date_trunc('week', o_orderdate)::DATE AS week_start FROM orders),
entries AS (SELECT o_custkey, list_sort(list(DISTINCT week_start), 'ASC', 'NULLS FIRST') AS weeks FROM dated GROUP BY 1)
SELECT d.*, week_start = weeks[-1] AS is_last,
       list_contains(weeks[greatest(len(weeks) - 3, 1):][:3], week_start) AS in_history
FROM dated d JOIN entries e ON d.o_custkey IS NOT DISTINCT FROM e.o_custkey
WHERE is_last OR in_history
"""
