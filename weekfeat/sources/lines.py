"""Parse raw files stored as line tables.

A line table has the columns ``delivery_id``, ``line_no`` and ``line``; a *file* is all lines with the same
``delivery_id``. Lines are parsed within their partitions, so a file is never collected into a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.functions import csv_text, json_text, plain_json, tokens
from weekfeat.functions.columns import with_column_evaluated_once
from weekfeat.operators.joins import lookup_join, union_by_name
from weekfeat.session import materialize
from weekfeat.specs import EVENTS, DatasetSpec

FILE_KEYS = ("dataset", "delivery_id")
LINE_KEYS = (*FILE_KEYS, "line_no")

IS_RECORD = "role = 'record'"
IS_DATA_LINE = "role IN ('record', 'malformed')"


def text_format(spec: DatasetSpec) -> ModuleType:
    """Return the module that implements ``is_filled``, ``is_valid`` and ``convert`` for the dataset's format."""
    return json_text if spec.kind == EVENTS else csv_text


def union_datasets(
    lines: Mapping[str, DataFrame], datasets: Iterable[str]
) -> DataFrame:
    """Union the lines of several datasets, adding a ``dataset`` column to identify the source."""
    return union_by_name(
        lines[name].withColumn("dataset", F.lit(name))
        for name in dict.fromkeys(datasets)
    )


def group_by_layout(
    lines: Mapping[str, DataFrame], specs: Sequence[DatasetSpec]
) -> list[tuple[DataFrame, DatasetSpec]]:
    """Union datasets with the same format and schema so that they share one query plan."""
    groups: dict[DatasetSpec, list[str]] = {}
    for spec in specs:
        groups.setdefault(next(filter(spec.reads_like, specs)), []).append(spec.name)
    return [(union_datasets(lines, names), spec) for spec, names in groups.items()]


def split_lines(
    lines_df: DataFrame, spec: DatasetSpec, undeclared_cells: bool = False
) -> DataFrame:
    """Add the ``names``, ``cells`` and ``role`` columns, plus ``dataset`` if it is missing.

    The role is ``blank``, ``header`` (CSV only), ``record`` or ``malformed`` (not a single JSON object).

    JSON records flagged ``is_plain`` are known to have a valid value for every declared column and nested field,
    so they skip parsing: they have no cells, and ``names`` lists only their undeclared keys. Setting
    ``undeclared_cells`` disables this fast path for lines with undeclared keys, so their cells are extracted too.
    """
    if "dataset" not in lines_df.columns:
        lines_df = lines_df.withColumn("dataset", F.lit(spec.name))
    return (
        _split_json(lines_df, spec, undeclared_cells)
        if spec.kind == EVENTS
        else _split_csv(lines_df)
    )


def _split_json(
    lines_df: DataFrame, spec: DatasetSpec, undeclared_cells: bool
) -> DataFrame:
    line, is_plain = F.col("line"), F.col("is_plain")
    use_fast_path = plain_json.is_plain(line, spec.columns)
    if undeclared_cells:
        use_fast_path = (
            plain_json.has_only_declared_keys(line, spec.columns) & use_fast_path
        )
    parsed_df = json_text.split(
        lines_df.withColumn("is_plain", use_fast_path), F.when(~is_plain, line)
    )
    role = (
        F.when(F.expr("is_plain OR is_object"), "record")
        .when(tokens.is_blank(line), "blank")
        .otherwise("malformed")
    )
    names = F.when(
        is_plain, plain_json.extract_undeclared_keys(line, spec.columns)
    ).otherwise(F.col("names"))
    return parsed_df.withColumns({"role": role, "names": names}).drop("is_object")


def _split_csv(lines_df: DataFrame) -> DataFrame:
    """Join CSV lines to their file's header and split them into cells.

    Headers are materialized first so that their actual size determines whether the join shuffles the lines.
    Empty and duplicate column names are set to null once per header.
    """
    is_blank = tokens.is_blank(F.col("line"))
    is_valid_name = "name != '' AND array_position(names, name) > place"
    headers_df = (
        lines_df.filter(~is_blank)
        .groupBy(*FILE_KEYS)
        .agg(
            F.expr("min(line_no) AS header_no"),
            csv_text.split(F.min_by("line", "line_no")).alias("names"),
        )
        .withColumn(
            "names",
            F.expr(
                f"transform(names, (name, place) -> IF({is_valid_name}, name, NULL))"
            ),
        )
    )
    role = (
        F.when(is_blank, "blank")
        .when(F.expr("line_no = header_no"), "header")
        .otherwise("record")
    )
    cells = F.when(F.expr(IS_RECORD), csv_text.split(F.col("line"))).otherwise(
        F.array()
    )
    joined_df = lookup_join(lines_df, materialize(headers_df, "csv-headers"), FILE_KEYS)
    joined_df = joined_df.withColumns({"role": role, "is_plain": F.lit(False)})
    return with_column_evaluated_once(joined_df.drop("header_no"), "cells", cells)
