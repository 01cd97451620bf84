"""Helpers for parsed lines, represented in every file format as two parallel arrays, ``names`` and ``cells``.

A cell is the raw text of one value, before casting. For duplicate names, the first occurrence is used. A null
name marks a cell that does not map to any column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to roughly this many names, a linear search per name is faster than building a set.
_FEW_COLUMNS_THRESHOLD = 16


def cell(name: str, prefix: str = "") -> Column:
    """Look up a value in ``<prefix>cells`` by exact name, returning null if the name is missing."""
    return F.get(
        f"{prefix}cells", (F.array_position(f"{prefix}names", name) - 1).cast("int")
    )


def explode_cells(
    parsed_lines: DataFrame, *passthrough_exprs: str, distinct_names: bool = False
) -> DataFrame:
    """Explode parsed lines into ``column_name`` and ``cell`` rows, also selecting the SQL ``passthrough_exprs``.

    ``column_name`` is null for unnamed or duplicate cells. Every line yields at least one row, and
    ``opens_line`` is true for exactly one of them. Set ``distinct_names`` to skip the duplicate name check.
    """
    no_duplicates = f"{distinct_names} OR (size(names) > {_FEW_COLUMNS_THRESHOLD} AND size(array_distinct(names)) = size(names))"
    return (
        parsed_lines.selectExpr(
            *passthrough_exprs, "names", "cells", f"{no_duplicates} AS no_repeats"
        )
        .selectExpr("*", "posexplode_outer(names) AS (place, name)")
        .selectExpr(
            "* EXCEPT (names, cells, no_repeats, place, name)",
            "zeroifnull(place) = 0 AS opens_line",
            "IF(no_repeats OR array_position(names, name) > place, name, NULL) AS column_name",
            "get(cells, place) AS cell",
        )
    )
