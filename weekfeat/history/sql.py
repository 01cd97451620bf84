"""DuckDB SQL equivalents of this package's report history queries."""

_CURRENT_REPORTS_CTE = """
reports AS (
    SELECT * FROM report_history
    QUALIFY report_id = max(report_id) OVER (PARTITION BY feed_id, dataset, stage, run_ts)),
readable AS (
    SELECT *, list_sort(list_distinct(coalesce(present_columns, []))) AS names
    FROM reports WHERE stage = 'raw' AND read_error IS NULL)"""

_RUNS_WINDOW = "WINDOW runs AS (PARTITION BY feed_id, dataset ORDER BY run_ts)"

LATEST_REPORTS = """
SELECT feed_id, dataset, stage, report_id, run_ts, row_count, read_error, ok FROM report_history
QUALIFY row_number() OVER (PARTITION BY feed_id, dataset, stage ORDER BY run_ts DESC, report_id DESC) = 1
"""

COLUMN_CHANGES = f"""
WITH {_CURRENT_REPORTS_CTE},
compared AS (SELECT *, lag(run_ts) OVER runs AS previous_ts, lag(names) OVER runs AS earlier FROM readable {_RUNS_WINDOW})
SELECT feed_id, dataset, run_ts, previous_ts,
       list_filter(names, lambda c: c NOT IN earlier) AS added,
       list_filter(earlier, lambda c: c NOT IN names) AS removed
FROM compared WHERE names <> earlier
"""

COLUMN_PERIODS = f"""
WITH {_CURRENT_REPORTS_CTE},
numbered AS (SELECT *, row_number() OVER runs AS place, lead(run_ts) OVER runs AS next_ts FROM readable {_RUNS_WINDOW}),
periods AS (
    SELECT *, place - row_number() OVER (PARTITION BY feed_id, dataset, column_name ORDER BY place) AS period
    FROM (SELECT *, unnest(names) AS column_name FROM numbered))
SELECT feed_id, dataset, column_name, min(run_ts) AS valid_from, last(next_ts ORDER BY place) AS valid_to,
       count(*) AS report_count
FROM periods GROUP BY feed_id, dataset, column_name, period
"""

INVALID_RATES = f"""
WITH {_CURRENT_REPORTS_CTE},
weekly AS (
    SELECT dataset, date_trunc('week', run_ts)::DATE AS week_start, count(*) AS report_count,
           count(*) FILTER (NOT ok) AS failed, coalesce(sum(row_count), 0)::BIGINT AS row_count,
           coalesce(sum(list_sum(list_transform(wrong_types, lambda c: c.invalid))), 0)::BIGINT AS invalid_values
    FROM reports WHERE stage = 'raw' GROUP BY ALL)
SELECT *, CASE WHEN row_count > 0 THEN invalid_values / row_count END AS invalid_rate,
       CASE WHEN sum(row_count) OVER earlier > 0
            THEN sum(invalid_values) OVER earlier / sum(row_count) OVER earlier END AS earlier_rate
FROM weekly
WINDOW earlier AS (
    PARTITION BY dataset ORDER BY week_start RANGE BETWEEN INTERVAL 21 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

SIZE_ALERTS = f"""
WITH {_CURRENT_REPORTS_CTE},
compared AS (
    SELECT *, median(row_count) OVER recent AS usual_rows, count(*) OVER recent AS known
    FROM readable WHERE row_count IS NOT NULL
    WINDOW recent AS (PARTITION BY feed_id, dataset ORDER BY run_ts ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
SELECT feed_id, dataset, run_ts, row_count, usual_rows, if(row_count > 2 * usual_rows, 'surge', 'drop') AS alert
FROM compared WHERE known >= 4 AND (row_count > 2 * usual_rows OR row_count < usual_rows / 2)
"""

FAILING_PERIODS = f"""
WITH {_CURRENT_REPORTS_CTE},
counted AS (
    SELECT *, count(*) FILTER (ok) OVER runs AS successes, lead(run_ts) OVER runs AS next_ts
    FROM reports WINDOW runs AS (PARTITION BY feed_id, dataset, stage ORDER BY run_ts))
SELECT feed_id, dataset, stage, min(run_ts) AS first_failed, max(run_ts) AS last_failed,
       last(next_ts ORDER BY run_ts) AS recovered_at, count(*) AS failures, count(read_error) AS read_errors
FROM counted WHERE NOT ok GROUP BY feed_id, dataset, stage, successes
"""

RUN_DECISIONS = f"""
WITH {_CURRENT_REPORTS_CTE},
runs AS (
    SELECT feed_id, run_ts, ['pays/raw', 'taps/raw', 'taps/flat', 'prints/raw', 'prints/flat'] AS required,
           list(dataset || '/' || stage) AS present, list(if(ok, '', dataset || '/' || stage)) AS failing
    FROM reports GROUP BY feed_id, run_ts),
judged AS (
    SELECT feed_id, run_ts, list_filter(required, lambda c: c IN failing) AS failed,
           list_filter(required, lambda c: c NOT IN present) AS absent
    FROM runs)
SELECT feed_id, run_ts, len(failed) + len(absent) = 0 AS proceed, failed, absent,
       max(run_ts) FILTER (len(failed) + len(absent) = 0) OVER (PARTITION BY feed_id ORDER BY run_ts) AS last_good_ts
FROM judged
"""
