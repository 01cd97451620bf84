"""Load the manually maintained settings tables that are compiled into data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from weekfeat.specs import SPECS, DatasetSpec, Field

MAX_SETTINGS = 10_000


def collect_settings(settings_df: DataFrame, specs: Sequence[DatasetSpec]) -> list[Row]:
    """Collect the settings for the datasets in ``specs``. Raise ``ValueError`` if they exceed ``MAX_SETTINGS``."""
    rows = settings_df.filter(
        F.col("dataset").isin([spec.name for spec in specs])
    ).take(MAX_SETTINGS + 1)
    if len(rows) > MAX_SETTINGS:
        raise ValueError(
            f"more than {MAX_SETTINGS} settings; apply them in several runs"
        )
    return rows


def registered_specs(
    registry_df: DataFrame, specs: Sequence[DatasetSpec] = SPECS
) -> list[DatasetSpec]:
    """Return the registry's variants of ``specs``, skipping unnamed columns and keeping the first of any duplicates."""
    specs_by_name = {spec.name: spec for spec in specs}
    variants = [
        _build_spec_variant(specs_by_name[row.dataset], row)
        for row in collect_settings(registry_df, specs)
    ]
    return sorted(variants, key=lambda variant: variant.spec_id)


def _build_spec_variant(base_spec: DatasetSpec, row: Row) -> DatasetSpec:
    """Build a spec variant. Columns matching the base by name and type inherit their description and nested fields."""
    base_fields = {(field.name, field.type): field for field in base_spec.columns}
    columns: dict[str, Field] = {}
    for name, expected_type in filter(None, row.raw_schema):
        if name is not None:
            columns.setdefault(
                name, base_fields.get((name, expected_type), Field(name, expected_type))
            )
    return replace(
        base_spec,
        spec_id=row.spec_id,
        columns=tuple(columns.values()),
        flat_columns=tuple(
            dict.fromkeys(name for name in row.flat_columns if name is not None)
        ),
        allow_new_columns=row.allow_new_columns,
    )
