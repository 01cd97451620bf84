"""DuckDB queries that compute the streaming jobs' final tables from typed sources."""

from weekfeat.features.sql import build_feature_table_sql
from weekfeat.sources.sql import FLAT_SOURCES_CTE, MEASURE_AGGREGATES

DAILY_TOTALS = f"""
WITH {FLAT_SOURCES_CTE}
SELECT day, user_id, value_prop, {MEASURE_AGGREGATES} FROM facts f GROUP BY ALL
"""

REFRESHED_FEATURES = build_feature_table_sql("FROM facts")

DISTINCT_TIMELY_PRINTS = f"""
WITH {FLAT_SOURCES_CTE}
SELECT DISTINCT day, position, value_prop, user_id FROM flat_prints WHERE landed_at::DATE - day BETWEEN 0 AND 7
"""

LABELLED_PRINTS = f"""
WITH {FLAT_SOURCES_CTE}
SELECT day, position, value_prop, user_id, landed_at,
       EXISTS (FROM flat_taps t
               WHERE t.day = p.day AND t.user_id = p.user_id AND t.value_prop = p.value_prop
                 AND t.landed_at BETWEEN p.landed_at - INTERVAL 48 HOUR AND p.landed_at + INTERVAL 48 HOUR) AS clicked
FROM flat_prints p
"""
