"""Validate that flattened tables have exactly the declared columns.

Only schemas are compared, so no data is read except to count rows for the report. Unlike raw validation,
this check always fails on an extra column.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.functions.columns import explode_settings
from weekfeat.operators.joins import union_by_name
from weekfeat.quality.reports import DataQualityError
from weekfeat.specs import EVENTS, DatasetSpec

log = logging.getLogger(__name__)

FLAT_OK = "flat_schema_ok"

# Keyed by (has missing columns, has new columns).
_VERDICTS = {
    (False, False): FLAT_OK,
    (True, False): "flat_schema_missing",
    (False, True): "flat_schema_new_cols",
    (True, True): "flat_schema_error",
}
_CHECK_FIELDS = (
    "spec_id bigint, checked_dataset string, expected_columns array<string>, present_columns array<string>, "
    "missing_columns array<string>, new_columns array<string>, verdict string"
)


@dataclass(frozen=True)
class FlatSchemaCheck:
    """Result of comparing a flattened table's columns with its spec."""

    spec_id: int | None
    checked_dataset: str
    expected_columns: list[str]
    present_columns: list[str]
    missing_columns: list[str]
    new_columns: list[str]
    verdict: str


def check_flat_schemas(
    flattened: Mapping[DatasetSpec, DataFrame], carry: Sequence[str] = ()
) -> list[FlatSchemaCheck]:
    """Validate each event table against its spec, ignoring the ``carry`` columns. Other sources need no check."""
    checks = []
    for spec, df in flattened.items():
        if spec.kind == EVENTS:
            expected = list(dict.fromkeys(spec.flat_columns))
            present = _without(df.columns, _without(carry, expected))
            missing = _without(expected, present)
            new = _without(present, expected)
            verdict = _VERDICTS[bool(missing), bool(new)]
            checks.append(
                FlatSchemaCheck(
                    spec.spec_id, spec.name, expected, present, missing, new, verdict
                )
            )
    return checks


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table, with its name as ``dataset`` and its ``row_count``."""
    return union_by_name(
        df.agg(F.lit(name).alias("dataset"), F.expr("count(*) AS row_count"))
        for name, df in tables.items()
    )


def flat_reports(counts: DataFrame, checks: Sequence[FlatSchemaCheck]) -> DataFrame:
    """Build a report for each row of ``counts`` (one per table or file) and each check on the same ``dataset``."""
    return (
        counts.select(
            "*", explode_settings([asdict(check) for check in checks], _CHECK_FIELDS)
        )
        .filter("dataset = checked_dataset")
        .selectExpr(
            "* EXCEPT (checked_dataset)",
            "'flat' AS stage",
            f"verdict = '{FLAT_OK}' AS ok",
        )
    )


def enforce_flat_schemas(
    checks: Sequence[FlatSchemaCheck], report_path: str, strict: bool = True
) -> None:
    """Log each failed check. In strict mode, raise ``DataQualityError`` on the first failure."""
    for check in checks:
        if check.verdict != FLAT_OK:
            message = f"{check.checked_dataset} failed with {check.verdict}; see {report_path}"
            log.error(message)
            if strict:
                raise DataQualityError(message)


def _without(names: Sequence[str], excluded: Sequence[str]) -> list[str]:
    return [name for name in names if name not in excluded]
