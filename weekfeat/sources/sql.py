"""DuckDB reference SQL for this package's queries, and the CTEs shared with other reference queries."""

# Common table expressions: ``facts`` is the union of the flattened sources, and the later CTEs select from it.
FLAT_SOURCES_CTE = """
stacked AS (
    SELECT 'prints' AS dataset, day, event_data.position AS position, event_data.value_prop AS value_prop,
           user_id, NULL::DOUBLE AS total, landed_at
    FROM prints
    UNION ALL
    SELECT 'taps', day, event_data.position, event_data.value_prop, user_id, NULL, landed_at FROM taps
    UNION ALL
    SELECT 'pays', pay_date, NULL, value_prop, user_id, total, landed_at FROM pays),
facts AS (
    SELECT *, date_trunc('week', day)::DATE AS week_start, TRY_CAST(total AS DECIMAL(18, 2)) AS amount
    FROM stacked),
flat_prints AS (SELECT * FROM facts WHERE dataset = 'prints'),
flat_taps AS (SELECT * FROM facts WHERE dataset = 'taps'),
flat_pays AS (SELECT * FROM facts WHERE dataset = 'pays'),
keyed AS (SELECT * FROM facts WHERE day IS NOT NULL AND user_id IS NOT NULL AND value_prop IS NOT NULL)"""

LAST_PRINT_WEEK = "(SELECT max(week_start) FROM flat_prints)"

# Aggregates for the four measures. The query must alias the ``facts`` rows as ``f``.
MEASURE_AGGREGATES = """
    count(*) FILTER (f.dataset = 'prints') AS views,
    count(*) FILTER (f.dataset = 'taps') AS taps,
    count(*) FILTER (f.dataset = 'pays') AS payments,
    coalesce(sum(f.amount), 0)::DECIMAL(28, 2) AS spend"""

FLAT_EVENTS = f"""
WITH {FLAT_SOURCES_CTE}
SELECT dataset, day, position, value_prop, user_id FROM facts WHERE dataset <> 'pays'
"""

PAYS_IN_BOTH_FORMATS = """
SELECT unnest(['csv', 'parquet']) AS file_format, pay_date, total, user_id, value_prop FROM pays
"""

STAGED_WEEKS = f"""
WITH {FLAT_SOURCES_CTE}
SELECT dataset, week_start, count(*) AS row_count, count(DISTINCT user_id) AS users,
       min(day) AS first_day, max(day) AS last_day
FROM facts GROUP BY ALL
"""
