"""Deduplicate by key, keeping the latest record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.functions.columns import quoted


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    least: Sequence[str] = (),
) -> DataFrame:
    """Return the latest record per key by ``version_columns``, with the ``least`` columns set to their per-key minimum.

    Spark partially aggregates before the shuffle, so a hot key emits one row per task. Input that is already
    partitioned and sorted by key is not shuffled or sorted again.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *least)]
    latest_record = F.max_by(
        F.struct(*map(quoted, value_columns)), F.struct(*version_columns)
    ).alias("_newest")
    deduplicated = df.groupBy(*keys).agg(
        latest_record, *[F.min(name).alias(name) for name in least]
    )
    return deduplicated.select(*keys, *least, "_newest.*").select(
        *map(quoted, df.columns)
    )
