"""Profile the JSON keys, nested fields and undeclared columns of raw files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.functions import json_text
from weekfeat.functions.cells import cell, explode_cells
from weekfeat.functions.tokens import CHECKED_TYPES
from weekfeat.operators.flatten import NESTED_COLUMN
from weekfeat.operators.joins import union_by_name
from weekfeat.operators.trailing import totals_by
from weekfeat.sources.lines import (
    FILE_KEYS,
    IS_RECORD,
    group_by_layout,
    union_datasets,
    split_lines,
    text_format,
)
from weekfeat.specs import EVENT_SPECS, SPECS, TABULAR, DatasetSpec

_NESTED_FIELDS = ["position", "value_prop"]


def key_inventory(lines: Mapping[str, DataFrame]) -> DataFrame:
    """Count the event lines and files that contain each top-level or ``event_data`` key."""
    declared_names = {
        "names": EVENT_SPECS[0].column_names,
        "nested_names": _NESTED_FIELDS,
    }
    objects = _parse_event_objects(lines, undeclared_cells=True).withColumns(
        {
            column: F.when(F.col("is_plain"), F.lit(names)).otherwise(F.col(column))
            for column, names in declared_names.items()
        }
    )
    scopes = objects.selectExpr(
        *FILE_KEYS,
        "is_plain",
        f"stack(2, 'top', names, cells, '{NESTED_COLUMN}', nested_names, nested_cells) AS (scope, names, cells)",
    )
    counts_by_file = (
        explode_cells(scopes, *FILE_KEYS, "is_plain", "scope")
        .filter("column_name IS NOT NULL")
        .groupBy(*FILE_KEYS, "scope", F.expr("column_name AS key_name"))
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(is_plain OR cell IS NOT NULL) AS filled_count"),
            F.expr("1L AS file_count"),
        )
    )
    return totals_by(
        counts_by_file,
        ["dataset", "scope", "key_name"],
        ["line_count", "filled_count", "file_count"],
    )


def nested_field_counts(lines: Mapping[str, DataFrame]) -> DataFrame:
    """Count the objects with each kind of ``event_data`` error, per event file."""
    event_data = F.col("nested")
    position, value_prop = (cell(name, "nested_") for name in _NESTED_FIELDS)
    is_object = json_text.is_object(event_data)
    error_conditions = {
        "data_absent": event_data.isNull() & ~F.col("is_plain"),
        "data_not_object": ~is_object,
        "position_absent": is_object & position.isNull(),
        "position_invalid": ~json_text.is_valid(position, "int"),
        "value_prop_absent": is_object & value_prop.isNull(),
        "extra_fields": F.array_size(
            F.array_except("nested_names", F.lit(_NESTED_FIELDS))
        )
        > 0,
        "collisions": F.arrays_overlap("nested_names", "names"),
    }
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in error_conditions.items()
    ]
    return (
        _parse_event_objects(lines)
        .groupBy(*FILE_KEYS)
        .agg(F.expr("count(*) AS objects"), *counts)
    )


def undeclared_column_types(
    lines: Mapping[str, DataFrame], specs: Sequence[DatasetSpec] = SPECS
) -> DataFrame:
    """Count the values of each undeclared column that are valid for each type, in ``as_<type>`` columns."""

    def count_by_file(layout_lines: DataFrame, spec: DatasetSpec) -> DataFrame:
        file_format = text_format(spec)
        value = F.col("cell")
        split_df = split_lines(layout_lines, spec, undeclared_cells=True)
        return (
            explode_cells(split_df, *FILE_KEYS, distinct_names=spec.kind == TABULAR)
            .filter(
                F.isnotnull("column_name")
                & ~F.col("column_name").isin(spec.column_names)
            )
            .groupBy(*FILE_KEYS, "column_name")
            .agg(
                F.expr("1L AS file_count"),
                F.count_if(file_format.is_filled(value)).alias("value_count"),
                *[
                    F.count_if(file_format.is_valid(value, name)).alias(f"as_{name}")
                    for name in CHECKED_TYPES
                ],
            )
        )

    count_columns = [
        "file_count",
        "value_count",
        *[f"as_{name}" for name in CHECKED_TYPES],
    ]
    counts_by_file = union_by_name(
        count_by_file(layout_lines, spec)
        for layout_lines, spec in group_by_layout(lines, specs)
    )
    return totals_by(counts_by_file, ["dataset", "column_name"], count_columns)


def _parse_event_objects(
    lines: Mapping[str, DataFrame], undeclared_cells: bool = False
) -> DataFrame:
    """Split the JSON objects of all event files into names and cells, both top-level and within ``nested``."""
    split_df = split_lines(
        union_datasets(lines, (spec.name for spec in EVENT_SPECS)),
        EVENT_SPECS[0],
        undeclared_cells,
    )
    return json_text.split_nested(
        split_df.filter(IS_RECORD).withColumn("nested", cell(NESTED_COLUMN)), "nested"
    )
