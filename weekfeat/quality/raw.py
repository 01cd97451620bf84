"""Validate that raw files have the declared columns and that their values match the declared types.

Each file is profiled in a single pass over its lines. The profiles are then validated against any number of specs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekfeat.functions.columns import explode_settings
from weekfeat.quality.file_profiles import profile_files
from weekfeat.sources.files import Deliveries
from weekfeat.sources.lines import FILE_KEYS
from weekfeat.specs import SPECS, DatasetSpec

Profiler = Callable[[Mapping[str, DataFrame], Sequence[DatasetSpec]], DataFrame]

READ_ERROR = "raw_read_error"
SCHEMA_ERROR = "raw_schema_error"
NEW_COLUMNS_ERROR = "raw_schema_new_cols_error"
SCHEMA_OK = "raw_schema_ok"

# Default profile for empty or unreadable files.
_EMPTY_PROFILE = {
    "row_count": "0",
    "records": "0",
    "column_count": "0",
    "source_columns": "array()",
    "declared_columns": "array()",
}
_SPEC_FIELDS = (
    "step int, spec_id bigint, dataset string, allow_new_columns boolean, "
    "expected_schema array<struct<column_name string, expected string>>"
)


def raw_reports(
    deliveries: Deliveries,
    specs: Sequence[DatasetSpec] = SPECS,
    profiler: Profiler = profile_files,
) -> DataFrame:
    """Return one validation report per delivery and spec, covering the delivery's file for that dataset.

    ``step`` is the spec's index in ``specs``. ``checked_columns`` holds the invalid value count for each declared
    column present in the file, and ``wrong_types`` the entries with a nonzero count. ``first_invalid_line`` locates
    the first invalid value. A missing or unreadable file has a ``read_error``, zero counts and empty lists.
    An empty file is treated as readable, with every column missing.
    """
    settings = [
        {
            "step": step,
            "spec_id": spec.spec_id,
            "dataset": spec.name,
            "allow_new_columns": spec.allow_new_columns,
            "expected_schema": [
                {"column_name": field.name, "expected": field.type}
                for field in spec.columns
            ],
        }
        for step, spec in enumerate(specs)
    ]
    ids = deliveries.ids
    files = ids.select("*", explode_settings(settings, _SPEC_FIELDS)).join(
        profiler(deliveries.lines, specs), list(FILE_KEYS), "left"
    )
    return _add_verdicts(_with_read_errors(files, deliveries.files), ids.columns)


def passes(strict: bool) -> Column:
    """Return the condition for a file to pass validation. In lenient mode, only read errors fail."""
    return F.col("verdict") == SCHEMA_OK if strict else F.col("verdict") != READ_ERROR


def invalid_counts(reports: DataFrame) -> DataFrame:
    """Return the ``invalid`` value count for each report and each declared column present in its file."""
    return reports.select("spec_id", "delivery_id", F.inline("checked_columns"))


def _with_read_errors(files: DataFrame, existing_files: DataFrame | None) -> DataFrame:
    """Set ``read_error`` for missing or unreadable files and reset their profiles to the empty defaults."""
    if existing_files is None:
        files = files.selectExpr(
            "*",
            "row_count IS NOT NULL AS is_there",
            "CAST(NULL AS STRING) AS read_error",
        )
    else:
        files = files.join(
            existing_files.withColumn("is_there", F.lit(True)), list(FILE_KEYS), "left"
        )
    error = F.expr(
        "coalesce(read_error, CASE WHEN is_there IS NOT TRUE THEN 'the file is absent' "
        "WHEN undecodable > 0 THEN format_string('%d lines are not valid UTF-8', undecodable) END)"
    )
    is_profiled = "read_error IS NULL AND row_count IS NOT NULL"
    return files.withColumn("read_error", error).withColumns(
        {
            name: F.expr(f"IF({is_profiled}, {name}, {default})")
            for name, default in _EMPTY_PROFILE.items()
        }
    )


def _add_verdicts(files: DataFrame, delivery_columns: Sequence[str]) -> DataFrame:
    schema_diffs = files.selectExpr(
        "*",
        """IF(read_error IS NULL,
              sort_array(array_except(expected_schema.column_name, declared_columns)),
              array()) AS missing_columns""",
        """sort_array(transform(
              filter(expected_schema, c -> array_contains(declared_columns, c.column_name)),
              c -> struct(
                  c.column_name AS column_name,
                  c.expected AS expected,
                  coalesce(invalid[c.column_name][c.expected].count, 0) AS invalid))) AS checked_columns""",
        """array_min(transform(
              expected_schema, c -> invalid[c.column_name][c.expected].first_line)) AS first_invalid_line""",
    ).selectExpr(
        "*",
        "array_except(source_columns, expected_schema.column_name) AS new_columns",
        "column_count - size(checked_columns) AS new_count",
        "filter(checked_columns, c -> c.invalid > 0) AS wrong_types",
    )
    verdict = f"""CASE
        WHEN read_error IS NOT NULL THEN '{READ_ERROR}'
        WHEN size(missing_columns) + size(wrong_types) > 0 THEN '{SCHEMA_ERROR}'
        WHEN new_count > 0 AND NOT allow_new_columns THEN '{NEW_COLUMNS_ERROR}'
        ELSE '{SCHEMA_OK}' END"""
    return schema_diffs.withColumn("verdict", F.expr(verdict)).selectExpr(
        *delivery_columns,
        "dataset",
        "'raw' AS stage",
        "spec_id",
        "step",
        "row_count",
        "records",
        "row_count - records AS malformed",
        "expected_schema",
        "source_columns",
        "missing_columns",
        "new_columns",
        "new_count",
        "checked_columns",
        "wrong_types",
        "first_invalid_line",
        "read_error",
        "verdict",
        f"verdict = '{SCHEMA_OK}' AS ok",
    )
