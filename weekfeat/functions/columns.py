"""Helpers for quoting column names and embedding settings in a query plan."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Predicate pushdown inlines a regular column's expression into every filter that uses it. A generator blocks this.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def explode_settings(settings: Sequence[Mapping[str, object]], schema: str) -> Column:
    """Return a generator expression that emits one row per setting, with the fields in ``schema`` as columns."""
    return F.inline(
        F.from_json(F.lit(json.dumps(list(settings))), f"array<struct<{schema}>>")
    )


def matching_labels(
    conditions: Mapping[str | int, Column], label_type: str = "string"
) -> Column:
    """Return an array of the labels whose condition is true, preserving their order."""
    labels = [
        F.when(condition, F.lit(label)) for label, condition in conditions.items()
    ]
    # Unlike array_compact, array_except supports whole-stage codegen.
    return F.array_except(
        F.array(*labels).cast(f"array<{label_type}>"), F.array(F.lit(None))
    )
