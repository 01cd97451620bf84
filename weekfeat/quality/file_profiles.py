"""Profile raw files in a single pass, counting rows, columns, and invalid values by type.

Counts are aggregated by file and column, so the query plan doesn't grow with the number of specs or columns,
and a large file is aggregated in parallel by all the tasks that read it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekfeat.functions.cells import explode_cells
from weekfeat.functions.tokens import CHECKED_TYPES
from weekfeat.operators.joins import union_by_name
from weekfeat.operators.trailing import sum_measures
from weekfeat.sources.lines import (
    FILE_KEYS,
    IS_DATA_LINE,
    IS_RECORD,
    LINE_KEYS,
    group_by_layout,
    union_datasets,
    split_lines,
    text_format,
)
from weekfeat.specs import SPECS, TABULAR, DatasetSpec

_LINE_COUNTS = {
    "row_count": IS_DATA_LINE,
    "records": IS_RECORD,
    "undecodable": "undecodable",
}


def profile_files(
    lines: Mapping[str, DataFrame], specs: Sequence[DatasetSpec]
) -> DataFrame:
    """Return one row per file, with its ``row_count``, ``records``, ``undecodable`` lines and ``column_count``.

    ``source_columns`` lists all its columns, and ``declared_columns`` those declared in any of ``specs``.
    ``invalid[column][type]`` holds the ``count`` and ``first_line`` of the values that are invalid for a
    declared type. The column lists are only computed if the job uses them.
    """
    effective_specs = specs or [spec for spec in SPECS if spec.name in lines]

    def count_for_kind(kind: str) -> DataFrame:
        kind_specs = [spec for spec in effective_specs if spec.kind == kind]
        layout, undeclared_cells = _common_layout(kind_specs)
        split_df = split_lines(
            union_datasets(lines, (spec.name for spec in kind_specs)),
            layout,
            undeclared_cells,
        )
        return _count_by_column(
            split_df.withColumn("undecodable", F.expr("NOT is_valid_utf8(line)")),
            layout,
            _invalid_conditions(kind_specs),
        )

    return _per_file(
        union_by_name(
            map(count_for_kind, dict.fromkeys(spec.kind for spec in effective_specs))
        ),
        effective_specs,
    )


def profile_parsed_files(
    parsed: Mapping[str, DataFrame], specs: Sequence[DatasetSpec]
) -> DataFrame:
    """Like ``profile_files``, but for lines already parsed by ``parse_lines`` with the same ``specs``."""

    def count_for_layout(lines: DataFrame, spec: DatasetSpec) -> DataFrame:
        types = {field.type for field in spec.columns}
        invalid_by_type = {
            name: F.expr("array_contains(faults, column_name)")
            for name in CHECKED_TYPES
            if name in types
        }
        return _count_by_column(
            lines.withColumn("cells", F.array()), spec, invalid_by_type, "faults"
        )

    return _per_file(
        union_by_name(
            count_for_layout(*group) for group in group_by_layout(parsed, specs)
        ),
        specs,
    )


def _count_by_column(
    split_df: DataFrame,
    layout: DatasetSpec,
    invalid_by_type: Mapping[str, Column],
    *extra_columns: str,
) -> DataFrame:
    """Aggregate counts by file and column, given the invalid-cell condition for each type.

    Each line is counted once, under its first column. The declared columns of ``is_plain`` lines are known to be
    valid, so they are recorded in ``plain_columns`` rather than counted individually.
    """
    map_entries = []
    for type_name, is_invalid in invalid_by_type.items():
        line_no = F.when(is_invalid, F.col("line_no"))
        map_entries += [F.lit(type_name), F.struct(F.count(line_no), F.min(line_no))]
    flags = [f"{condition} AS {name}" for name, condition in _LINE_COUNTS.items()]
    return (
        explode_cells(
            split_df,
            *LINE_KEYS,
            "is_plain",
            *flags,
            *extra_columns,
            distinct_names=layout.kind == TABULAR,
        )
        .groupBy(*FILE_KEYS, "column_name")
        .agg(
            *[
                F.expr(f"count_if(opens_line AND {name}) AS {name}")
                for name in _LINE_COUNTS
            ],
            F.when(
                F.bool_or("is_plain"), F.lit(layout.column_names).cast("array<string>")
            ).alias("plain_columns"),
            F.create_map(*map_entries)
            .cast("map<string, struct<count: bigint, first_line: bigint>>")
            .alias("invalid"),
        )
    )


def _per_file(column_counts: DataFrame, specs: Sequence[DatasetSpec]) -> DataFrame:
    is_declared = F.col("column_name").isin(
        sorted({name for spec in specs for name in spec.column_names})
    )
    files = (
        column_counts.withColumn("declared", is_declared)
        .groupBy(*FILE_KEYS)
        .agg(
            *sum_measures(list(_LINE_COUNTS)),
            F.expr(
                "count(column_name) FILTER (WHERE NOT declared) AS undeclared_count"
            ),
            F.expr(
                "collect_list(column_name) FILTER (WHERE NOT declared) AS undeclared"
            ),
            F.expr(
                "collect_list(struct(column_name, invalid)) FILTER (WHERE declared) AS judged"
            ),
            F.expr("flatten(collect_set(plain_columns)) AS plain_columns"),
        )
    )
    return files.withColumn(
        "declared_columns", F.array_union("judged.column_name", "plain_columns")
    ).selectExpr(
        *FILE_KEYS,
        *_LINE_COUNTS,
        "undeclared_count + size(declared_columns) AS column_count",
        "sort_array(concat(undeclared, declared_columns)) AS source_columns",
        "declared_columns",
        "map_from_entries(judged) AS invalid",
    )


def _common_layout(specs: Sequence[DatasetSpec]) -> tuple[DatasetSpec, bool]:
    """Return the first spec without columns that others validate differently, and whether other columns need validation."""
    base_spec = specs[0]
    checked_fields = [
        field for spec in specs for field in spec.columns if field.type in CHECKED_TYPES
    ]
    differing_names = {
        field.name for field in checked_fields if field not in base_spec.columns
    }
    return replace(
        base_spec,
        columns=tuple(
            field for field in base_spec.columns if field.name not in differing_names
        ),
    ), bool(differing_names)


def _invalid_conditions(specs: Sequence[DatasetSpec]) -> dict[str, Column]:
    """Map each type to a condition matching invalid cells in the columns that any spec declares with that type."""
    file_format = text_format(specs[0])
    cell = F.col("cell")
    invalid_by_type = {}
    for type_name in CHECKED_TYPES:
        names = sorted(
            {
                field.name
                for spec in specs
                for field in spec.columns
                if field.type == type_name
            }
        )
        if names:
            is_checked = file_format.is_filled(cell) & F.col("column_name").isin(names)
            invalid_by_type[type_name] = is_checked & ~file_format.is_valid(
                cell, type_name
            )
    return invalid_by_type
