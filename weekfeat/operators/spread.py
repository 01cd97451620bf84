"""Colocate rows by key in a single shuffle, with a partition count based on the row count.

A plain ``groupBy`` first builds a hash table of all groups in each input split. With nearly as many groups as rows,
this partial aggregation saves little and uses memory proportional to the split. Spark also sizes post-shuffle tasks by
compressed bytes, which for narrow rows are a small fraction of the memory needed to sort or group them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TARGET_ROWS_PER_TASK = 400_000
MAX_ROWS_PER_TASK = 5_000_000

_BUCKETS = 8192
# Default bypass merge threshold: up to this many partitions, Spark writes a shuffle without buffering rows in memory.
_UNBUFFERED_TASKS = 200


def task_count(row_count: int, cores: int) -> int:
    """Return a task count that uses all cores and bounds the rows per task at any input size."""
    return max(
        2,
        cores,
        min(ceil(row_count / TARGET_ROWS_PER_TASK), _UNBUFFERED_TASKS),
        ceil(row_count / MAX_ROWS_PER_TASK),
    )


@dataclass(frozen=True)
class PartitionPlan:
    """A plan to repartition by ``keys`` into ``tasks`` partitions. ``is_hot`` flags keys too large for one task."""

    keys: Sequence[str]
    tasks: int
    is_hot: Column

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> PartitionPlan:
        """Build a plan from row counts over a fixed number of hash buckets.

        A bucket is hot if its count exceeds the mean by more than a quarter of the rows per task.
        """
        bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS)).cast("int")
        counts = dict(df.groupBy(bucket).count().collect())
        total = sum(counts.values())
        tasks = task_count(total, df.sparkSession.sparkContext.defaultParallelism)
        hot_buckets = sorted(
            index
            for index, count in counts.items()
            if count > total / _BUCKETS + total / tasks / 4
        )
        return cls(
            keys, tasks, bucket.isin(hot_buckets) if hot_buckets else F.lit(False)
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the keys. Aggregations and windows that include the keys need no further shuffle."""
        return df.repartition(self.tasks, *self.keys)


def repartition_for_aggregation(
    df: DataFrame,
    keys: Sequence[str],
    group_keys: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Repartition by ``keys`` ahead of an aggregation by ``group_keys``, which must include ``keys``.

    Hot keys are pre-aggregated, so ``aggregates`` must be safe to reapply to their own output: each must be a
    sum, minimum or similar, aliased to the name of its input column.
    """
    plan = PartitionPlan.of(df, keys)
    preaggregated = df.filter(plan.is_hot).groupBy(*group_keys).agg(*aggregates)
    return plan.deal(
        df.filter(~plan.is_hot).select(*preaggregated.columns).union(preaggregated)
    )


def aggregate_colocated(
    df: DataFrame,
    keys: Sequence[str],
    group_keys: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by ``group_keys``, with all groups of a key in one partition; see ``repartition_for_aggregation``."""
    return (
        repartition_for_aggregation(df, keys, group_keys, aggregates)
        .groupBy(*group_keys)
        .agg(*aggregates)
    )
