"""Validate and quarantine individual lines, so a few bad lines don't fail the whole file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekfeat.functions import json_text
from weekfeat.functions.columns import matching_labels, quoted
from weekfeat.functions.tokens import CHECKED_TYPES
from weekfeat.operators.flatten import flatten
from weekfeat.operators.joins import union_by_name
from weekfeat.sources.exports import write_table
from weekfeat.sources.files import Deliveries
from weekfeat.sources.lines import (
    FILE_KEYS,
    IS_DATA_LINE,
    LINE_KEYS,
    group_by_layout,
    split_lines,
    text_format,
)
from weekfeat.sources.records import (
    DeclaredCell,
    invalid_values,
    extract_declared_fields,
    cast_declared_fields,
)
from weekfeat.specs import SPECS, DatasetSpec

_FINDING_COLUMNS = ("line", "reason", "bad_columns")


@dataclass(frozen=True)
class RoutedLines:
    """Stored data lines, split into flattened typed records and quarantined lines."""

    records: Mapping[str, DataFrame]
    quarantine: DataFrame


def route_lines(
    lines: Mapping[str, DataFrame],
    location: str,
    specs: Sequence[DatasetSpec] = SPECS,
    faithful: bool = True,
) -> RoutedLines:
    """Write each data line to ``lines/outcome=loaded`` or ``lines/outcome=quarantined`` in a single pass.

    Event lines that aren't JSON objects, and lines with a value that fails raw validation, are always
    quarantined. With ``faithful``, so are lines that can't be parsed losslessly: those with the wrong
    number of fields, an invalid nested value, or an integer that overflows 64 bits.
    """
    validated = [
        (_validate_lines(layout_lines, spec, faithful), spec)
        for layout_lines, spec in group_by_layout(lines, specs)
    ]
    outcome = F.expr("IF(reason IS NULL, 'loaded', 'quarantined')")
    all_lines = union_by_name(df for df, _ in validated).withColumn("outcome", outcome)
    stored = write_table(all_lines, location, "lines", split_by=["outcome", "dataset"])
    loaded = stored.filter("outcome = 'loaded'")
    records = {
        spec.name: loaded.filter(F.col("dataset") == spec.name)
        .select(*map(quoted, df.columns))
        .drop(*_FINDING_COLUMNS)
        for df, layout in validated
        for spec in specs
        if spec.reads_like(layout)
    }
    return RoutedLines(
        records,
        stored.filter("outcome = 'quarantined'").select(*LINE_KEYS, *_FINDING_COLUMNS),
    )


def evaluate_error_budget(
    deliveries: Deliveries, budget: float = 0.02, specs: Sequence[DatasetSpec] = SPECS
) -> DataFrame:
    """Return each delivery's data line count, bad line count and ``decision``.

    The decision is ``incomplete`` if a file or declared column is missing. Otherwise it is ``clean``,
    ``tolerated`` or ``over_budget``, depending on the fraction of bad lines.
    """
    counts_by_file = union_by_name(
        _count_bad_lines(layout_lines, spec)
        for layout_lines, spec in group_by_layout(deliveries.lines, specs)
    )
    totals = counts_by_file.groupBy("delivery_id").agg(
        F.expr("sum(data_lines) AS data_lines"),
        F.expr("sum(bad_lines) AS bad_lines"),
        F.expr("count_if(has_all_columns) AS complete_files"),
    )
    decision = (
        F.when(F.expr(f"zeroifnull(complete_files) < {len(specs)}"), "incomplete")
        .when(F.expr("bad_lines = 0"), "clean")
        .when(
            F.col("bad_lines") <= F.col("data_lines") * Decimal(str(budget)),
            "tolerated",
        )
        .otherwise("over_budget")
    )
    return (
        deliveries.ids.select("delivery_id")
        .join(totals, "delivery_id", "left")
        .select("delivery_id", "data_lines", "bad_lines", decision.alias("decision"))
        .fillna(0, ["data_lines", "bad_lines"])
    )


def load_within_budget(
    deliveries: Deliveries,
    location: str,
    budget: float = 0.02,
    specs: Sequence[DatasetSpec] = SPECS,
) -> tuple[DataFrame, RoutedLines]:
    """Write the decisions, then load valid lines and quarantine bad lines from the accepted deliveries."""
    decisions = write_table(
        evaluate_error_budget(deliveries, budget, specs), location, "decisions"
    )
    accepted = deliveries.restricted_to(
        decisions.filter("decision IN ('clean', 'tolerated')")
    )
    return decisions, route_lines(accepted.lines, location, specs, faithful=False)


def _validate_lines(lines: DataFrame, spec: DatasetSpec, faithful: bool) -> DataFrame:
    extracted, declared_cells = extract_declared_fields(
        split_lines(lines, spec).filter(IS_DATA_LINE), spec
    )
    error_conditions = (
        _conversion_failures(declared_cells, spec)
        if faithful
        else invalid_values(declared_cells, spec)
    )
    malformed_reason = F.expr(
        "CASE WHEN role = 'malformed' THEN 'not_object' "
        f"WHEN {faithful} AND array_size(cells) != array_size(names) THEN 'field_count' END"
    )
    bad_columns = F.when(
        malformed_reason.isNull(),
        matching_labels(dict(sorted(error_conditions.items()))),
    ).otherwise(F.array())
    validated = (
        extracted.withColumns({"reason": malformed_reason, "bad_columns": bad_columns})
        .select(
            *LINE_KEYS, *_FINDING_COLUMNS, *cast_declared_fields(declared_cells, spec)
        )
        .withColumn(
            "reason", F.expr("IF(size(bad_columns) > 0, 'invalid_value', reason)")
        )
        .withColumn("line", F.expr("IF(reason IS NULL, NULL, line)"))
    )
    return flatten(validated, spec, carry=(*LINE_KEYS, *_FINDING_COLUMNS))


def _count_bad_lines(lines: DataFrame, spec: DatasetSpec) -> DataFrame:
    extracted, declared_cells = extract_declared_fields(
        split_lines(lines, spec), spec, nested=False
    )
    is_bad_line = F.expr("role = 'malformed'")
    for is_invalid in invalid_values(declared_cells, spec).values():
        is_bad_line |= is_invalid
    has_all_columns = F.lit(True)
    for name in spec.column_names:
        has_all_columns &= F.bool_or(
            F.col("is_plain") | F.array_contains("names", name)
        )
    return extracted.groupBy(*FILE_KEYS).agg(
        F.expr(f"count_if({IS_DATA_LINE}) AS data_lines"),
        F.count_if(is_bad_line).alias("bad_lines"),
        has_all_columns.alias("has_all_columns"),
    )


def _conversion_failures(
    declared_cells: Sequence[DeclaredCell], spec: DatasetSpec
) -> dict[str, Column]:
    """Map each column or nested field to a condition that is true when its value fails type conversion."""
    file_format = text_format(spec)
    error_conditions = {}
    for node in (nested for root in declared_cells for nested in root.walk()):
        cell = F.col(node.column)
        if node.children:
            error_conditions[node.field.name] = ~json_text.is_object(cell)
        elif node.field.type in CHECKED_TYPES:
            error_conditions[node.field.name] = (
                file_format.is_filled(cell)
                & file_format.convert(cell, node.field).isNull()
            )
    return error_conditions
