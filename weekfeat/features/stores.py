"""Persisted tables that are updated incrementally with each batch rather than recomputed."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekfeat.features.table import format_published_measures
from weekfeat.functions import money
from weekfeat.operators.activity import (
    COUNTS,
    MEASURE_PARTS,
    PAIR_KEYS,
    trailing_activity,
)
from weekfeat.operators.joins import drop_null_rows
from weekfeat.operators.upsert import get_latest_records
from weekfeat.operators.weeks import in_week, in_weeks_before
from weekfeat.sources.batch_table import BatchTable, AppendOnlyTable


def build_weekly_snapshots(activity: DataFrame) -> DataFrame:
    """Compute totals over the previous three calendar weeks for each week, user and category with a print."""
    printed = trailing_activity(activity).filter("views > 0")
    return printed.select(
        *PAIR_KEYS,
        F.expr("week_start AS as_of_week"),
        *format_published_measures("earlier_"),
    )


def build_snapshot_for_week(activity: DataFrame, week_start: date | None) -> DataFrame:
    """Build one week's snapshot in a single aggregation over only the four weeks it depends on."""
    window_activity = activity.filter(in_week(week_start) | in_weeks_before(week_start))
    is_current = in_week(week_start)
    totals = (
        drop_null_rows(window_activity, *PAIR_KEYS)
        .withColumns(money.split_amount("spend"))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.max(F.when(is_current & F.expr("views > 0"), F.col("week_start"))).alias(
                "as_of_week"
            ),
            *[
                F.sum(F.when(~is_current, F.col(name))).alias(name)
                for name in MEASURE_PARTS
            ],
        )
    )
    printed = totals.filter("as_of_week IS NOT NULL").withColumn(
        "spend", money.combine_amount_parts("spend")
    )
    return printed.select(*PAIR_KEYS, "as_of_week", *format_published_measures())


class FeatureStore:
    """The latest features per user and category. ``change`` shows how the last upsert affected each row."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = AppendOnlyTable(spark, path, combine=self._newest)

    def upsert(self, batch_id: str | int, snapshots: DataFrame) -> None:
        """Upsert snapshots for any weeks, writing only the incoming rows. An older week never replaces a newer one."""
        version = self._table.notes().get("upserts", 0) + 1
        updates = snapshots.withColumns(
            {"first_upsert": F.lit(version), "upsert": F.lit(version)}
        )
        self._table.append(batch_id, updates, notes={"upserts": version})

    def read(self) -> DataFrame:
        """Return one row per user and category."""
        latest_version = self._table.notes().get("upserts", 0)
        change_sql = f"CASE {latest_version:d} WHEN first_upsert THEN 'inserted' WHEN upsert THEN 'updated' ELSE 'kept' END"
        return (
            self._table.read()
            .withColumn("change", F.expr(change_sql))
            .drop("first_upsert", "upsert")
        )

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        return get_latest_records(
            df, PAIR_KEYS, ["as_of_week", "upsert"], least=["first_upsert"]
        )


class WeeklyTotalsStore:
    """Totals of the four measures per week, user and category, partitioned by week."""

    KEYS = ("week_start", *PAIR_KEYS)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(spark, path, partition="week_start")

    def merge(self, batch_id: str | int, activity: DataFrame) -> None:
        """Merge newly landed rows into the totals for their event week. Already processed batches are skipped."""
        version = self._table.notes().get("merges", 0) + 1
        updates = drop_null_rows(activity, *self.KEYS).withColumns(
            {"first_merge": F.lit(version), "last_merge": F.lit(version)}
        )
        self._table.merge(batch_id, updates, self._combine, notes={"merges": version})

    def read(self, week_starts: Collection[date] | None = None) -> DataFrame:
        """Return totals for the given weeks (default: all). ``change`` shows how the last merge affected each row."""
        latest_version = self._table.notes().get("merges", 0)
        totals = self._table.read(
            None if week_starts is None else [week.isoformat() for week in week_starts]
        )
        change_sql = f"CASE {latest_version:d} WHEN first_merge THEN 'inserted' WHEN last_merge THEN 'updated' ELSE 'kept' END"
        return totals.withColumn("change", F.expr(change_sql)).drop(
            "first_merge", "last_merge"
        )

    def _combine(self, totals: DataFrame) -> DataFrame:
        return totals.groupBy(*self.KEYS).agg(
            *[F.expr(f"sum({name}) AS {name}") for name in COUNTS],
            money.to_sum_type(F.sum("spend")).alias("spend"),
            F.expr("min(first_merge) AS first_merge"),
            F.expr("max(last_merge) AS last_merge"),
        )
