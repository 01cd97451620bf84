"""Flatten nested event records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from weekfeat.functions.columns import quoted
from weekfeat.specs import EVENTS, DatasetSpec

NESTED_COLUMN = "event_data"


def unnest(df: DataFrame, struct_column: str = NESTED_COLUMN) -> DataFrame:
    """Replace a struct column, if present, with its fields. A null struct yields null fields."""
    columns = df.columns
    if struct_column not in columns:
        return df
    data_type = df.schema[struct_column].dataType
    if not isinstance(data_type, StructType):
        raise TypeError(f"{struct_column} is {data_type.simpleString()}, not a struct")
    # Spark resolves column names case-insensitively, so names that differ only in case also collide.
    top_level_names = {name.lower() for name in columns if name != struct_column}
    collisions = [
        field for field in data_type.names if field.lower() in top_level_names
    ]
    if collisions:
        raise ValueError(
            f"fields of {struct_column} are named like top-level columns: {collisions}"
        )
    return df.selectExpr(
        *[quoted(name) + (".*" if name == struct_column else "") for name in columns]
    )


def flatten(df: DataFrame, spec: DatasetSpec, carry: Sequence[str] = ()) -> DataFrame:
    """Unnest events and select the spec's flat columns that are present, in declared order.

    If none are present, all columns are kept so that the flat check can report the actual schema. ``carry`` lists
    metadata columns to pass through, placed first. Non-event sources are returned unchanged.
    """
    if spec.kind != EVENTS:
        return df
    unnested = unnest(df)
    available = set(unnested.columns)
    if available.isdisjoint(spec.flat_columns):
        return unnested
    output_cols = dict.fromkeys([*carry, *spec.flat_columns])
    return unnested.selectExpr(
        *[quoted(name) for name in output_cols if name in available]
    )
