"""Skew-tolerant joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` that has at most one row per key. Null keys never match.

    Spark only broadcasts the lookup table if it is below the broadcast threshold. Otherwise adaptive query
    execution splits skewed partitions, but only if both sides come directly from a shuffle, which is not true
    of a table that was just grouped by the join keys. Adding the key hash to the join forces a separate
    shuffle of the lookup table, which is cheap because it is already aggregated.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"key {key!r} is {left_types[key]} on one side, {right_types[key]} on the other"
            )
    key_hash = F.xxhash64(*keys)
    joined = df.withColumn(_KEY_HASH, key_hash).join(
        lookup_df.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    return joined.drop(_KEY_HASH)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the file scan."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
