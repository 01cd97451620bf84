"""Ordered window operations over series that may be too large for one task.

A regular window sends all rows of a key to one task. Here each series is split into consecutive blocks that are
processed independently, and only the few boundary rows are colocated to propagate values between blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Maps each running aggregate to its aggregate function and the function that merges two partial results.
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda partial, carry: F.zeroifnull(partial) + F.zeroifnull(carry)),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}


@dataclass(frozen=True, eq=False)
class Series:
    """A series of rows partitioned by ``keys`` and sorted by ``order``.

    ``order`` must be unique within a series. ``block`` must be non-null and non-decreasing in ``order``.
    Blocks should be large enough that most rows of a long series are not on a block boundary.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column
    descending: bool = False

    def reversed(self) -> Series:
        """Return the series in reverse order, for look-ahead operations."""
        return replace(self, descending=not self.descending)

    def in_blocks(self, df: DataFrame) -> DataFrame:
        """Add the ``_block`` column and repartition by the keys and block.

        Windows and aggregations keyed on at least those columns share this shuffle with the next series operation.
        """
        return df.withColumn("_block", self.block).repartition(*self.keys, "_block")

    def look_back(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        reach: int = 1,
    ) -> DataFrame:
        """Add new columns that depend on at most ``reach`` preceding rows, such as ``lag``.

        ``build_columns`` builds the column expressions from an ordered window.
        """
        block_window = self._window("_block")
        block_columns = build_columns(block_window)
        flagged = self._with_block(df).withColumns(
            {
                **block_columns,
                "_head": F.row_number().over(block_window) <= reach,
                "_tail": F.lead("_block", reach).over(block_window).isNull(),
            }
        )
        # The first rows of a block depend only on other boundary rows.
        boundary_columns = build_columns(
            self._window(F.expr("IF(_head OR _tail, NULL, _block)"))
        )
        is_head = F.col("_head")
        corrected = {
            name: F.when(is_head, boundary_columns[name]).otherwise(F.col(name))
            for name in block_columns
        }
        return flagged.withColumns(corrected).drop("_block", "_head", "_tail")

    def running(
        self, df: DataFrame, aggregate: str, values: Mapping[str, Column]
    ) -> DataFrame:
        """Add new columns with the running ``sum``, ``max`` or ``min`` of ``values``, including the current row."""
        agg_func, merge_func = _RUNNING_AGGREGATES[aggregate]
        block_window = self._window("_block")
        running_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partial = self._with_block(df).withColumns(
            {
                **{
                    name: agg_func(value).over(running_window)
                    for name, value in values.items()
                },
                "_tail": F.lead("_block").over(block_window).isNull(),
            }
        )
        # A block's last row holds its total. Aggregate the preceding totals there, then propagate to the whole block.
        preceding_tails = self._window(F.expr("IF(_tail, NULL, _block)")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        is_tail = F.col("_tail")
        carry = {
            f"_carried_{name}": F.when(is_tail, agg_func(name).over(preceding_tails))
            for name in values
        }
        full_block_window = Window.partitionBy(*self.keys, "_block")
        merged = {
            name: merge_func(name, F.max(f"_carried_{name}").over(full_block_window))
            for name in values
        }
        return (
            partial.withColumns(carry)
            .withColumns(merged)
            .drop("_block", "_tail", *carry)
        )

    def periods(
        self, df: DataFrame, labels: Column, measures: Mapping[str, Column]
    ) -> DataFrame:
        """Return one row per maximal run of consecutive rows that share a ``label`` (gaps and islands).

        ``labels`` is an array of distinct labels, and the series must have a single, ascending order column. Each
        result has the run's ``first`` and ``last`` order values, the next row's value as ``after`` (null if none),
        and the sums of ``measures``. Runs are found per block; only those on a block boundary are colocated to merge.
        """
        (order_column,), block_window = self.order, self._window("_block")
        numbered = self._with_block(df).select(
            *self.keys,
            "_block",
            F.row_number().over(block_window).alias("_place"),
            F.col(order_column).alias("first"),
            F.col(order_column).alias("last"),
            F.lead(order_column).over(block_window).alias("after"),
            labels.alias("label"),
            *(value.alias(name) for name, value in measures.items()),
        )
        # Keep each block's first row even if it has no label, because it ends the runs of the previous block.
        exploded = numbered.withColumn("label", F.explode_outer("label")).filter(
            "label IS NOT NULL OR _place = 1"
        )
        gaps = F.col("_place") - F.row_number().over(
            Window.partitionBy(*self.keys, "_block", "label").orderBy("first")
        )
        aggs = [
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("after", "last").alias("after"),
            *(F.sum(name).alias(name) for name in measures),
        ]
        at_boundary = F.expr("min(_place) = 1 OR count(after) < count(*) AS _at_edge")
        runs = (
            exploded.withColumn("_gaps", gaps)
            .groupBy(*self.keys, "_block", "label", "_gaps")
            .agg(at_boundary, *aggs)
        )

        merge_keys = [*self.keys, "_inner_block"]
        later_blocks = (
            Window.partitionBy(*merge_keys)
            .orderBy(F.desc("_block"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        label_window = Window.partitionBy(*merge_keys, "label").orderBy("first")
        return (
            runs.withColumn("_inner_block", F.expr("IF(_at_edge, NULL, _block)"))
            .withColumn("after", F.coalesce("after", F.min("first").over(later_blocks)))
            .filter("label IS NOT NULL")
            .withColumn(
                "_is_new", ~F.lag("after").over(label_window).eqNullSafe(F.col("first"))
            )
            .withColumn("_number", F.count_if("_is_new").over(label_window))
            .groupBy(*merge_keys, "label", "_number")
            .agg(*aggs)
            .drop("_inner_block", "_number")
        )

    def _with_block(self, df: DataFrame) -> DataFrame:
        return df if "_block" in df.columns else df.withColumn("_block", self.block)

    def _window(self, partition_column: Column | str) -> WindowSpec:
        direction = F.desc if self.descending else F.asc
        return Window.partitionBy(*self.keys, partition_column).orderBy(
            *map(direction, self.order)
        )
