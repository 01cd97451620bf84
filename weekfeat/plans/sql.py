"""DuckDB SQL equivalents of this package's queries on typed sources."""

from weekfeat.features.sql import build_feature_table_sql

FEATURE_TABLE = build_feature_table_sql("FROM facts")

_FIRST_RUN = build_feature_table_sql(
    "FROM facts WHERE landed_at < TIMESTAMP '2025-01-08'"
)

FEATURES_OF_TWO_RUNS = f"""
SELECT 1 AS run_no, * FROM ({_FIRST_RUN})
UNION ALL
SELECT 2, * FROM ({FEATURE_TABLE})
"""
