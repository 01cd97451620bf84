"""Refresh the feature table incrementally, without recomputing it from the sources."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from weekfeat.features.table import get_latest_prints, with_history
from weekfeat.operators.activity import (
    EVENT_COLUMNS,
    PAIR_KEYS,
    activity_totals,
    filter_datasets,
)
from weekfeat.operators.joins import drop_null_rows, union_by_name
from weekfeat.operators.weeks import (
    Weeks,
    in_dataset_history,
    in_dataset_weeks,
    weeks_by_dataset,
)
from weekfeat.sources.batch_table import BatchTable
from weekfeat.sources.tables import sources_to_activity
from weekfeat.streaming.job import StreamJob

_KEYS = ("dataset", "week_start", *PAIR_KEYS)


class FeatureRefresh(StreamJob):
    """Publishes ``features`` after every batch, using only the new rows and the job's own state tables.

    Totals are retained only for each source's latest four weeks, since a week that leaves this window never
    re-enters it. The latest week's prints are read back from the published feature table.
    """

    follows = ("pays", "taps", "prints")

    @cached_property
    def features(self) -> BatchTable:
        return self.table("features")

    @cached_property
    def totals(self) -> BatchTable:
        """The measures aggregated by source, week, user and category."""
        return self.table("weekly-totals", partition="week_start")

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return sources_to_activity(streams).drop("total", "landed_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_weeks = weeks_by_dataset(batch_df)
        weeks = self._known_weeks_with(batch_weeks)
        self._update_totals(
            batch_df,
            batch_id,
            weeks,
            touched=_get_partition_values(batch_weeks) & _get_partition_values(weeks),
        )

        published_dfs = [self.features.read()] if self.features.exists() else []
        prints_df = union_by_name(
            df.select(*EVENT_COLUMNS)
            for df in [*published_dfs, filter_datasets(batch_df, "prints")]
        )
        history_df = self.totals.read().filter(
            in_dataset_history(weeks, date_column="week_start")
        )
        self.features.replace(
            batch_id, with_history(get_latest_prints(prints_df, weeks), history_df)
        )

    def _known_weeks_with(self, batch_weeks: Mapping[str, Weeks]) -> dict[str, Weeks]:
        """Return each source's latest weeks across the current and all previous batches."""
        week_starts = {
            name: [text and date.fromisoformat(text) for text in iso_dates]
            for name, iso_dates in self.totals.notes().items()
        }
        for name, source_weeks in batch_weeks.items():
            week_starts.setdefault(name, []).extend(source_weeks.entries)
        return {name: Weeks.of(dates) for name, dates in week_starts.items()}

    def _update_totals(
        self,
        batch_df: DataFrame,
        batch_id: int,
        weeks: Mapping[str, Weeks],
        touched: set[str],
    ) -> None:
        """Merge the batch into the ``touched`` week partitions and drop partitions that no source still needs."""
        existing_dfs = [self.totals.read(touched)] if self.totals.exists() else []
        new_df = drop_null_rows(batch_df, *PAIR_KEYS).filter(in_dataset_weeks(weeks))
        unchanged_partitions = _get_partition_values(weeks) - touched
        self.totals.append(
            batch_id,
            activity_totals(union_by_name([*existing_dfs, new_df]), _KEYS),
            notes={
                name: [week and week.isoformat() for week in source_weeks.entries]
                for name, source_weeks in weeks.items()
            },
            forget=self.totals.partitions() - unchanged_partitions,
        )


def _get_partition_values(weeks: Mapping[str, Weeks]) -> set[str]:
    return {
        week.isoformat()
        for source_weeks in weeks.values()
        for week in source_weeks.entries
        if week
    }
