"""Running totals, stored in tables rather than streaming state so that rows are counted however late they arrive."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.functions import json_text
from weekfeat.functions.cells import cell
from weekfeat.functions.tokens import CHECKED_TYPES
from weekfeat.operators.activity import MEASURES, PAIR_KEYS, activity_totals
from weekfeat.operators.trailing import totals_by
from weekfeat.sources.batch_table import BatchTable, AppendOnlyTable
from weekfeat.sources.lines import FILE_KEYS, union_datasets, split_lines
from weekfeat.sources.tables import LINE_TABLES, sources_to_activity
from weekfeat.specs import EVENT_SPECS, PRINTS
from weekfeat.streaming.job import StreamJob


class DailyTotals(StreamJob):
    """Aggregates the four measures by day, user and category. Each batch rewrites only the affected week partitions."""

    follows = ("pays", "taps", "prints")

    @cached_property
    def totals(self) -> BatchTable:
        return self.table("daily-totals", partition="trunc(day, 'WEEK')")

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return sources_to_activity(streams).select("day", *PAIR_KEYS, *MEASURES)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.merge(batch_id, batch_df, self._per_day)

    @staticmethod
    def _per_day(activity_df: DataFrame) -> DataFrame:
        return activity_totals(activity_df, ["day", *PAIR_KEYS])


class LineQuality(StreamJob):
    """Maintains running counts of blank lines, object lines, malformed lines and invalid values per event file."""

    follows = ("tap_lines", "print_lines")
    arrival_order = "line_no"

    @cached_property
    def counts(self) -> AppendOnlyTable:
        return self.growing_table("line-counts", combine=self._per_file)

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        lines_by_dataset = {
            spec.name: streams[LINE_TABLES[spec.name]] for spec in EVENT_SPECS
        }
        flags = {
            "blank_lines": F.expr("role = 'blank'"),
            "object_lines": F.expr("role = 'record'"),
            "malformed_lines": F.expr("role = 'malformed'"),
        }
        for field in PRINTS.columns:
            if field.type in CHECKED_TYPES:
                flags[f"invalid_{field.name}"] = ~json_text.is_valid(
                    cell(field.name), field.type
                )
        indicator_cols = [
            F.when(flag, 1).otherwise(0).alias(name) for name, flag in flags.items()
        ]
        return split_lines(
            union_datasets(lines_by_dataset, lines_by_dataset), PRINTS
        ).select(*FILE_KEYS, *indicator_cols)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.append(batch_id, batch_df)

    @staticmethod
    def _per_file(counts_df: DataFrame) -> DataFrame:
        return totals_by(
            counts_df,
            FILE_KEYS,
            [name for name in counts_df.columns if name not in FILE_KEYS],
        )
