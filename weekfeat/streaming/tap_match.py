"""Label prints as clicked by matching the print and tap streams, each ordered by ``landed_at``.

A stream-stream join would pair every print of a high-volume account with each of its taps. Instead, events are
buffered in a table, and each print is joined to one aggregate of nearby taps once its match window has closed.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekfeat.features.table import IMPRESSION_KEYS
from weekfeat.functions.dates import time_bucket_index, timestamp_literal
from weekfeat.operators.activity import EVENT_COLUMNS, filter_datasets
from weekfeat.operators.joins import drop_null_rows, lookup_join, union_by_name
from weekfeat.sources.batch_table import BatchTable, AppendOnlyTable
from weekfeat.sources.tables import sources_to_activity
from weekfeat.streaming.job import StreamJob

MATCH_WINDOW = timedelta(hours=48)

_END_OF_INPUT = "end-of-input"
_IS_PRINT = "dataset = 'prints'"


def label_prints(
    prints_df: DataFrame, taps_df: DataFrame, match_window: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Add ``clicked``: whether a tap with the print's day, user and category arrived within ``match_window`` of it.

    Events are assigned to time buckets of width ``match_window``. Any tap in the print's own bucket matches, and
    only the nearest tap in each adjacent bucket needs to be checked.
    """
    bucket = time_bucket_index("landed_at", match_window)
    tap_summary_df = (
        drop_null_rows(taps_df, *IMPRESSION_KEYS)
        .withColumn("side", F.explode(F.lit([-1, 0, 1])))
        .groupBy(*IMPRESSION_KEYS, (bucket - F.col("side")).alias("slot"))
        .agg(
            F.expr("any(side = 0) AS same_slot"),
            F.expr("max(landed_at) FILTER (WHERE side = -1) AS tap_before"),
            F.expr("min(landed_at) FILTER (WHERE side = 1) AS tap_after"),
        )
    )
    gap = F.expr("least(landed_at - tap_before, tap_after - landed_at)")
    clicked = (F.col("same_slot") | (gap <= F.lit(match_window))).eqNullSafe(True)
    joined_df = lookup_join(
        prints_df.withColumn("slot", bucket), tap_summary_df, [*IMPRESSION_KEYS, "slot"]
    )
    return joined_df.select(*prints_df.columns, clicked.alias("clicked"))


class PrintTapMatch(StreamJob):
    """Appends each print to ``labelled`` once the watermark passes it, or when the job is closed.

    A late print that arrives behind the watermark is labelled immediately, using the taps that are still buffered.
    """

    follows = ("taps", "prints")

    @cached_property
    def labelled(self) -> AppendOnlyTable:
        return self.growing_table("labelled-prints")

    @cached_property
    def waiting(self) -> BatchTable:
        """Buffered events that may still be needed for matching, partitioned by batch."""
        return self.table("waiting-events")

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        if self.labelled.has(_END_OF_INPUT):
            raise RuntimeError(f"the job in {self.location} is closed")
        return sources_to_activity(streams).select(
            "dataset", *EVENT_COLUMNS, "landed_at"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata = self.waiting.notes()
        batch_max_times = dict(
            batch_df.groupBy("dataset").agg(F.max("landed_at")).collect()
        )
        max_times = _parse_timestamps(metadata.get("reached", {}))
        max_times |= {
            name: max(latest, max_times.get(name, latest))
            for name, latest in batch_max_times.items()
        }
        watermark = _compute_watermark(max_times)
        self._label(batch_id, watermark, batch_df)

        # Buffer only events still needed for labelling, and evict a batch once all its events have expired.
        expiry = _subtract_match_window(watermark)
        retained_df = batch_df.filter(
            F.when(F.expr(_IS_PRINT), _landed_since(watermark)).otherwise(
                _landed_since(expiry)
            )
        )
        batch_ends = {
            name: end
            for name, end in _parse_timestamps(metadata.get("batch_ends", {})).items()
            if end >= expiry
        }
        expired_partitions = self.waiting.partitions() - batch_ends.keys()
        if batch_max_times:
            batch_ends[str(batch_id)] = max(batch_max_times.values())
        self.waiting.append(
            batch_id,
            retained_df,
            {
                "reached": _format_timestamps(max_times),
                "batch_ends": _format_timestamps(batch_ends),
            },
            expired_partitions,
        )

    def close(self) -> None:
        """Mark the end of input and label the remaining buffered prints."""
        if self.waiting.exists():
            self._label(_END_OF_INPUT, until=None)

    def _label(
        self, batch_id: str | int, until: datetime | None, *incoming_dfs: DataFrame
    ) -> None:
        """Label the buffered and incoming prints that arrived before ``until``, or all of them if it is None."""
        buffered_dfs = [self._unsettled()] if self.waiting.exists() else []
        events_df = union_by_name([*buffered_dfs, *incoming_dfs])
        prints_df = filter_datasets(events_df, "prints").drop("dataset")
        ready_df = (
            prints_df if until is None else prints_df.filter(~_landed_since(until))
        )
        self.labelled.append(
            batch_id, label_prints(ready_df, filter_datasets(events_df, "taps"))
        )

    def _unsettled(self) -> DataFrame:
        """Return the buffered events, excluding prints that have already been labelled."""
        previous_watermark = _compute_watermark(
            _parse_timestamps(self.waiting.notes()["reached"])
        )
        return self.waiting.read().filter(
            ~F.expr(_IS_PRINT) | _landed_since(previous_watermark)
        )


def _compute_watermark(max_times: Mapping[str, datetime]) -> datetime:
    """Return the timestamp before which all prints have arrived, along with every tap that can match them."""
    return min(
        max_times.get("prints", datetime.min),
        _subtract_match_window(max_times.get("taps", datetime.min)),
    )


def _subtract_match_window(timestamp: datetime) -> datetime:
    return timestamp - min(MATCH_WINDOW, timestamp - datetime.min)


def _landed_since(timestamp: datetime) -> Column:
    return F.col("landed_at") >= timestamp_literal(timestamp)


def _parse_timestamps(iso_strings: dict[str, str]) -> dict[str, datetime]:
    return {name: datetime.fromisoformat(value) for name, value in iso_strings.items()}


def _format_timestamps(timestamps: dict[str, datetime]) -> dict[str, str]:
    return {name: timestamp.isoformat() for name, timestamp in timestamps.items()}
