"""DuckDB reference SQL for this package's queries, excluding those that parse raw text."""

from weekfeat.features.sql import HISTORY_CTES
from weekfeat.sources.sql import FLAT_SOURCES_CTE, MEASURE_AGGREGATES

_RULE_VIOLATIONS = f"""
{FLAT_SOURCES_CTE},
usable AS (
    SELECT * FROM value_rules
    WHERE (dataset = 'pays' AND column_name IN ('pay_date', 'total', 'user_id', 'value_prop')
           OR dataset IN ('prints', 'taps') AND column_name IN ('day', 'position', 'user_id', 'value_prop'))
      AND (rule_type = 'not_null'
           OR rule_type = 'range' AND column_name IN ('user_id', 'position', 'total')
           OR rule_type = 'in_set' AND column_name = 'value_prop')),
judged AS (
    SELECT *, CASE column_name WHEN 'user_id' THEN user_id WHEN 'position' THEN position ELSE total END AS number
    FROM (SELECT *, row_number() OVER () AS id FROM facts) JOIN usable USING (dataset)),
broken AS (
    SELECT * FROM judged
    WHERE CASE WHEN rule_type = 'range'
               THEN isnan(number) OR number < min_value AND NOT isnan(min_value) OR number > max_value
               WHEN rule_type = 'in_set'
               THEN value_prop IS NOT NULL AND list_contains(allowed, value_prop) IS NOT TRUE
               WHEN column_name = 'value_prop' THEN value_prop IS NULL
               WHEN column_name IN ('day', 'pay_date') THEN day IS NULL
               ELSE number IS NULL END)"""

RULE_VIOLATION_COUNTS = f"""
WITH {_RULE_VIOLATIONS}
SELECT rule_id, dataset, column_name, rule_type, coalesce(rows, 0) AS checked,
       coalesce(breaking, 0) AS broken, breaking IS NULL AS ok
FROM usable
LEFT JOIN (SELECT dataset, count(*) AS rows FROM facts GROUP BY ALL) USING (dataset)
LEFT JOIN (SELECT rule_id, count(*) AS breaking FROM broken GROUP BY ALL) USING (rule_id)
"""

RULE_VIOLATION_ROWS = f"""
WITH {_RULE_VIOLATIONS}
SELECT dataset, day, position, value_prop, user_id, total, landed_at, list(rule_id ORDER BY rule_id) AS rule_ids
FROM broken GROUP BY id, dataset, day, position, value_prop, user_id, total, landed_at
"""

FLAT_COLUMN_VERDICTS = """
WITH specs AS (
    SELECT spec_id, dataset, ['day', 'position', 'value_prop', 'user_id', 'landed_at'] AS available,
           list_filter(flat_columns, lambda c, i: c IS NOT NULL AND list_position(flat_columns, c) = i) AS declared
    FROM dataset_specs WHERE dataset IN ('prints', 'taps')),
compared AS (
    SELECT *, list_filter(declared, lambda c: c IN available) AS kept,
           list_filter(declared, lambda c: c NOT IN available) AS missing_columns
    FROM specs)
SELECT spec_id, dataset,
       if(dataset = 'prints', (SELECT count(*) FROM prints), (SELECT count(*) FROM taps)) AS row_count,
       if(len(kept) > 0, kept, available) AS present_columns, missing_columns,
       if(len(kept) > 0, [], available) AS new_columns,
       CASE WHEN len(missing_columns) > 0 AND len(kept) = 0 THEN 'flat_schema_error'
            WHEN len(missing_columns) > 0 THEN 'flat_schema_missing'
            WHEN len(kept) = 0 THEN 'flat_schema_new_cols' ELSE 'flat_schema_ok' END AS verdict,
       verdict = 'flat_schema_ok' AS ok
FROM compared
"""

RESENT_FILES = """
WITH lines AS (
    SELECT 'prints' AS dataset, * FROM print_lines
    UNION ALL SELECT 'taps', * FROM tap_lines
    UNION ALL SELECT 'pays', * FROM pay_lines),
files AS (SELECT dataset, delivery_id, list(line ORDER BY line_no) AS content FROM lines GROUP BY ALL)
SELECT dataset, delivery_id, feed_id,
       first(delivery_id) OVER (PARTITION BY dataset, feed_id, content ORDER BY landed_at, delivery_id) AS original_id,
       len(content) AS line_count
FROM files JOIN deliveries USING (delivery_id)
QUALIFY original_id <> delivery_id
"""

DUPLICATE_PRINTS = f"""
WITH {FLAT_SOURCES_CTE}
SELECT day, user_id, value_prop, count(*) AS copies, count(DISTINCT position) AS positions,
       count(DISTINCT landed_at) AS landings, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM keyed WHERE dataset = 'prints' GROUP BY ALL HAVING count(*) > 1
"""

_MATCHING_PRINT_SUBQUERY = "SELECT 1 FROM flat_prints p WHERE p.user_id = t.user_id AND p.value_prop = t.value_prop"

UNMATCHED_TAPS = f"""
WITH {FLAT_SOURCES_CTE}
SELECT day, position, value_prop, user_id,
       CASE WHEN day IS NULL OR position IS NULL OR value_prop IS NULL OR user_id IS NULL THEN 'incomplete'
            WHEN EXISTS ({_MATCHING_PRINT_SUBQUERY} AND p.day = t.day) THEN 'other_position'
            WHEN EXISTS ({_MATCHING_PRINT_SUBQUERY} AND p.day = t.day - 1) THEN 'previous_day'
            ELSE 'no_print' END AS finding
FROM flat_taps t
WHERE NOT EXISTS ({_MATCHING_PRINT_SUBQUERY} AND p.day = t.day AND p.position = t.position)
"""

CATEGORY_VARIANTS = f"""
WITH {FLAT_SOURCES_CTE},
spellings AS (
    SELECT value_prop, lower(trim(value_prop, ' ')) AS folded, {MEASURE_AGGREGATES}
    FROM facts f WHERE value_prop IS NOT NULL GROUP BY value_prop)
SELECT value_prop, folded,
       first(value_prop) OVER (PARTITION BY folded ORDER BY views + taps + payments DESC, value_prop) AS usual,
       views AS print_rows, taps AS tap_rows, payments AS pay_rows
FROM spellings QUALIFY count(*) OVER (PARTITION BY folded) > 1
"""

_PROFILED_COLUMNS = [
    *[
        (name, column, column)
        for name in ("prints", "taps")
        for column in ("day", "position")
    ],
    *[
        (name, column, column)
        for name in ("prints", "taps", "pays")
        for column in ("value_prop", "user_id")
    ],
    ("pays", "pay_date", "day"),
    ("pays", "total", "amount"),
]

COLUMN_PROFILES = f"WITH {FLAT_SOURCES_CTE}" + "UNION ALL".join(f"""
SELECT '{dataset}' AS dataset, '{column}' AS column_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
       coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count,
       min(value)::VARCHAR AS min_text, max(value)::VARCHAR AS max_text
FROM (SELECT {source} AS value, count(*) AS copies FROM flat_{dataset} GROUP BY ALL)
""" for dataset, column, source in _PROFILED_COLUMNS)

WEEK_COVERAGE = f"""
WITH {FLAT_SOURCES_CTE}, seen AS (FROM facts), {HISTORY_CTES},
mondays AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start FROM facts),
counted AS (
    SELECT dataset, week_start, count(day) AS row_count, count(DISTINCT day) AS day_count
    FROM (SELECT week_start, unnest(['prints', 'taps', 'pays']) AS dataset FROM mondays)
    LEFT JOIN facts USING (dataset, week_start) GROUP BY ALL),
flagged AS (
    SELECT *,
           week_start IS NOT DISTINCT FROM
               (SELECT max(f.week_start) FROM facts f WHERE f.dataset = c.dataset) AS is_last,
           EXISTS (FROM history_weeks h WHERE h.dataset = c.dataset AND h.week_start = c.week_start) AS in_history
    FROM counted c)
SELECT *, count(DISTINCT in_history) OVER (PARTITION BY week_start) = 1 AS aligned FROM flagged
"""

ARRIVAL_DELAYS = f"""
WITH {FLAT_SOURCES_CTE},
delays AS (
    SELECT dataset, (landed_at::DATE - day)::INTEGER AS delay_days, count(*) AS row_count,
           count(*) FILTER (date_trunc('week', landed_at) > week_start) AS after_week
    FROM facts WHERE day IS NOT NULL GROUP BY ALL)
SELECT *, sum(row_count) OVER (PARTITION BY dataset ORDER BY delay_days)
          / sum(row_count) OVER (PARTITION BY dataset) AS share_landed
FROM delays
"""

CATEGORY_DRIFT = f"""
WITH {FLAT_SOURCES_CTE},
shares AS (
    SELECT dataset, week_start, value_prop, count(*) / sum(count(*)) OVER (PARTITION BY dataset, week_start) AS share
    FROM facts WHERE day IS NOT NULL GROUP BY dataset, week_start, value_prop),
weeks AS (
    SELECT *, lag(week_start) OVER (PARTITION BY dataset ORDER BY week_start) AS previous_week
    FROM (SELECT DISTINCT dataset, week_start FROM shares)),
compared AS (
    SELECT w.dataset, w.week_start, w.previous_week, s.value_prop,
           sum(share) FILTER (s.week_start = w.week_start) AS now,
           sum(share) FILTER (s.week_start = w.previous_week) AS earlier
    FROM weeks w JOIN shares s ON s.dataset = w.dataset AND s.week_start IN (w.week_start, w.previous_week)
    WHERE w.previous_week IS NOT NULL GROUP BY ALL)
SELECT dataset, week_start, previous_week, sum(abs(coalesce(now, 0) - coalesce(earlier, 0))) / 2 AS distance,
       count(*) - count(earlier) AS appeared, count(*) - count(now) AS vanished
FROM compared GROUP BY ALL
"""

TOP_PAYERS_FIRST_ROWS = f"""
WITH {FLAT_SOURCES_CTE}
SELECT dataset,
       row_number() OVER (PARTITION BY dataset ORDER BY day, position, value_prop, total)::INTEGER AS row_no,
       day, position, value_prop, user_id, total
FROM facts
WHERE user_id = (
    SELECT user_id FROM pays WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
QUALIFY row_no <= 10
"""
