"""Parse raw lines into typed records that match the declared schema."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekfeat.functions import csv_text, json_text, plain_json
from weekfeat.functions.cells import cell
from weekfeat.functions.columns import matching_labels
from weekfeat.functions.tokens import CHECKED_TYPES
from weekfeat.operators.flatten import flatten
from weekfeat.sources.lines import IS_RECORD, LINE_KEYS, split_lines, text_format
from weekfeat.specs import EVENTS, DatasetSpec, Field


@dataclass(frozen=True)
class DeclaredCell:
    """A declared column or nested field, with the name of the temporary column that holds its raw value."""

    field: Field
    column: str
    children: tuple[DeclaredCell, ...] = ()

    def walk(self) -> Iterator[DeclaredCell]:
        yield self
        for child in self.children:
            yield from child.walk()


def read_records(lines_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return one row per CSV data line or JSON object, with ``dataset``, ``delivery_id``, ``line_no`` and typed values.

    Fields are matched by name. A missing or invalid value becomes null without affecting other fields.
    """
    extracted_df, declared_cells = extract_declared_fields(
        split_lines(lines_df, spec).filter(IS_RECORD), spec
    )
    return extracted_df.select(*LINE_KEYS, *cast_declared_fields(declared_cells, spec))


def read_flat_records(lines_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Parse lines with ``read_records`` and flatten nested event fields."""
    return flatten(read_records(lines_df, spec), spec, carry=LINE_KEYS)


def parse_lines(lines_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Parse every line into the columns needed for raw validation and loading, dropping the raw text.

    The output includes the line's ``role``, the ``is_plain`` and ``undecodable`` flags, the column ``names`` it adds
    to its file's schema, the declared columns with invalid values (``faults``), and the typed ``record``.
    """
    extracted_df, declared_cells = extract_declared_fields(
        split_lines(lines_df, spec), spec
    )
    # A CSV header lists all columns, so a data line only needs to list those with invalid values to count.
    names_expr = (
        "names"
        if spec.kind == EVENTS
        else "IF(role = 'header', names, faults) AS names"
    )
    return extracted_df.withColumn(
        "faults", matching_labels(invalid_values(declared_cells, spec))
    ).select(
        *LINE_KEYS,
        "role",
        "is_plain",
        F.expr("NOT is_valid_utf8(line) AS undecodable"),
        F.expr(names_expr),
        "faults",
        F.struct(*cast_declared_fields(declared_cells, spec)).alias("record"),
    )


def parsed_records(parsed_df: DataFrame) -> DataFrame:
    """Extract the records from the output of ``parse_lines``, giving the same result as ``read_records``."""
    return parsed_df.filter(IS_RECORD).select(*LINE_KEYS, "record.*")


def invalid_values(
    declared_cells: Sequence[DeclaredCell], spec: DatasetSpec
) -> dict[str, Column]:
    """Map each type-checked column to a predicate that is true when its value fails raw validation."""
    parser = text_format(spec)
    return {
        item.field.name: parser.is_filled(F.col(item.column))
        & ~parser.is_valid(F.col(item.column), item.field.type)
        for item in declared_cells
        if item.field.type in CHECKED_TYPES
    }


def extract_declared_fields(
    split_df: DataFrame, spec: DatasetSpec, nested: bool = True
) -> tuple[DataFrame, tuple[DeclaredCell, ...]]:
    """Extract each declared column's raw value into a temporary column, including struct fields if ``nested``."""

    def extract_fields(
        df: DataFrame, fields: Sequence[Field], prefix: str
    ) -> tuple[DataFrame, tuple[DeclaredCell, ...]]:
        columns = {f"{prefix}cell{index}": field for index, field in enumerate(fields)}
        df = df.withColumns(
            {column: cell(field.name, prefix) for column, field in columns.items()}
        )
        declared_cells = []
        for column, field in columns.items():
            children: tuple[DeclaredCell, ...] = ()
            if nested and field.fields and spec.kind == EVENTS:
                df, children = extract_fields(
                    json_text.split_nested(df, column), field.fields, f"{column}_"
                )
            declared_cells.append(DeclaredCell(field, column, children))
        return df, tuple(declared_cells)

    return extract_fields(split_df, spec.columns, "")


def cast_declared_fields(
    declared_cells: Sequence[DeclaredCell], spec: DatasetSpec
) -> list[Column]:
    """Cast each extracted value to its declared type, with the field's name as alias and description as comment."""
    is_plain = F.col("is_plain")
    values = []
    for item in declared_cells:
        raw_value = F.col(item.column)
        if item.children:
            value = F.when(
                is_plain | json_text.is_object(raw_value),
                F.struct(*cast_declared_fields(item.children, spec)),
            )
        elif spec.kind == EVENTS:
            fast_path_value = plain_json.value(F.col("line"), item.field)
            value = F.when(is_plain, fast_path_value).otherwise(
                json_text.convert(raw_value, item.field)
            )
        else:
            value = csv_text.convert(raw_value, item.field)
        values.append(
            value.alias(item.field.name, metadata={"comment": item.field.description})
        )
    return values
