"""Queries that run an incremental job over the tables in a data directory and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekfeat.session import work_folder
from weekfeat.streaming.delivery_ingest import DeliveryIngest
from weekfeat.streaming.distinct_prints import DistinctPrints
from weekfeat.streaming.feature_refresh import FeatureRefresh
from weekfeat.streaming.replay import replay_backlog, replay
from weekfeat.streaming.tap_match import PrintTapMatch
from weekfeat.streaming.totals import DailyTotals, LineQuality


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per user and category, updated incrementally as source files arrive."""
    return replay_backlog(
        DailyTotals, spark, data_dir, work_folder(spark, "daily-totals")
    ).totals.read()


def stream_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table, refreshed incrementally as rows arrive."""
    return replay_backlog(
        FeatureRefresh, spark, data_dir, work_folder(spark, "feature-refresh")
    ).features.read()


def stream_delivery_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load deliveries as they arrive, and summarize the loaded records by day."""
    work_dir = work_folder(spark, "delivery-ingest")
    job = DeliveryIngest(spark, f"{work_dir}/inbox", work_dir, lines_dir=data_dir)
    replay(job, data_dir, portions=2)
    return job.loaded_by_day()


def stream_line_quality(
    spark: SparkSession, data_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Return data quality counts per event file. Line order does not matter, so the tables are streamed in place."""
    job = LineQuality(spark, data_dir, work_folder(spark, "line-quality"))
    job.refresh(files_per_batch)
    return job.counts.read()


def stream_distinct_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated prints that arrived within the allowed lateness."""
    return replay_backlog(
        DistinctPrints, spark, data_dir, work_folder(spark, "distinct-prints")
    ).distinct.read()


def stream_print_tap_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every print, labelled with whether a matching tap arrived within 48 hours of it."""
    job = replay_backlog(
        PrintTapMatch, spark, data_dir, work_folder(spark, "tap-match")
    )
    job.close()
    return job.labelled.read()
