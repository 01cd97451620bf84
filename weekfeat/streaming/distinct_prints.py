"""Deduplicate a stream of prints that arrives in ``landed_at`` order."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.operators.activity import EVENT_COLUMNS
from weekfeat.session import materialize
from weekfeat.sources.batch_table import AppendOnlyTable
from weekfeat.sources.tables import sources_to_activity
from weekfeat.streaming.job import StreamJob

MAX_LATENESS_DAYS = 7

_MIN_EPOCH_DAY = -(2**31)


class DistinctPrints(StreamJob):
    """Deduplicates on-time prints and quarantines those that can't be checked for duplicates.

    A print is on time if it lands 0 to ``MAX_LATENESS_DAYS`` days after its event date. Days before the watermark can
    receive no more on-time rows, so their state is evicted. Out-of-order prints whose day has already been evicted are
    quarantined, as are prints that land too late, too early or with a null date.
    """

    follows = ("prints",)

    @cached_property
    def distinct(self) -> AppendOnlyTable:
        """The deduplicated on-time prints processed so far."""
        return self.growing_table("distinct-prints")

    @cached_property
    def set_aside(self) -> AppendOnlyTable:
        """The quarantined prints, including duplicates."""
        return self.growing_table("prints-set-aside")

    @cached_property
    def remembered(self) -> AppendOnlyTable:
        """The deduplication state: distinct prints on or after the watermark, partitioned by day."""
        return self.growing_table("open-days", partition="unix_date(day)")

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return sources_to_activity(streams).select(*EVENT_COLUMNS, "landed_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_watermark = self.remembered.notes().get("first_open_day", _MIN_EPOCH_DAY)
        is_on_time = f"datediff(landed_at, day) BETWEEN 0 AND {MAX_LATENESS_DAYS}"
        can_deduplicate = F.expr(
            f"({is_on_time} AND unix_date(day) >= {prev_watermark:d}) IS TRUE"
        )
        # Use a struct as the join key so that the comparison is null-safe.
        join_key = F.struct(*EVENT_COLUMNS).alias("print")
        new_df = batch_df.filter(can_deduplicate).select(*EVENT_COLUMNS).distinct()
        if self.remembered.exists():
            new_df = (
                new_df.select(join_key)
                .join(self.remembered.read().select(join_key), "print", "left_anti")
                .select("print.*")
            )
        new_df = materialize(new_df, "new-prints")
        self.set_aside.append(batch_id, batch_df.filter(~can_deduplicate))
        self.distinct.append(batch_id, new_df)

        # Update the state table last so that a retried batch sees the same state as its first attempt.
        watermark_expr = f"unix_date(to_date(max(landed_at))) - {MAX_LATENESS_DAYS}"
        watermark = batch_df.selectExpr(
            f"greatest({watermark_expr}, {prev_watermark:d})"
        ).collect()[0][0]
        expired_partitions = [
            day for day in self.remembered.partitions() if int(day) < watermark
        ]
        new_state_df = new_df.filter(F.unix_date("day") >= watermark)
        self.remembered.append(
            batch_id,
            new_state_df,
            {"first_open_day": watermark},
            forget=expired_partitions,
        )
