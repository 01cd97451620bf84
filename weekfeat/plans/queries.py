"""Entry points that run the batch jobs on the tables in a data directory. Each returns the data it wrote."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekfeat.features.lineage import LineageStore, build_feature_lineage
from weekfeat.features.table import FEATURE_SCHEMA
from weekfeat.functions.dates import timestamp_literal
from weekfeat.operators.activity import EVENT_COLUMNS, as_activity
from weekfeat.operators.joins import union_by_name
from weekfeat.plans.load import validate_and_load, load_deliveries
from weekfeat.plans.recurring import RecurringJob
from weekfeat.plans.runs import (
    NoAcceptedDeliveriesError,
    build_and_export,
    run_checked,
    run_unchecked,
)
from weekfeat.session import work_folder
from weekfeat.sources.staging import read_recent_weeks, stage_sources_incrementally
from weekfeat.sources.tables import read_deliveries_from_lines, read_sources


def full_run_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw files, load those that pass, and export their features. The result is empty if none pass."""
    work_dir = work_folder(spark, "full-run")
    deliveries = read_deliveries_from_lines(spark, data_dir)
    try:
        return run_checked(
            deliveries, f"{work_dir}/output", f"{work_dir}/reports"
        ).read_parquet(spark)
    except NoAcceptedDeliveriesError:
        return spark.createDataFrame([], FEATURE_SCHEMA)


def load_and_prepare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw files and write the flattened records of accepted deliveries."""
    work_dir = work_folder(spark, "load")
    deliveries = read_deliveries_from_lines(spark, data_dir)
    load_result = load_deliveries(
        deliveries, f"{work_dir}/tables", f"{work_dir}/reports"
    )
    lineage_keys = ("delivery_id", "line_no")
    return as_activity(load_result.records, lineage_keys).select(
        "dataset", *lineage_keys, *EVENT_COLUMNS, "total"
    )


def build_and_export_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and export the feature table from the typed sources."""
    return build_and_export(
        read_sources(spark, data_dir), work_folder(spark, "features")
    ).read_parquet(spark)


def features_from_staged_weeks(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Stage the typed sources by week, then export the feature table, reading only the required weeks.

    If ``staging_dir`` is from a previous run, only weeks with new rows are restaged.
    """
    work_dir = work_folder(spark, "staged-features")
    staging_dir = staging_dir or f"{work_dir}/weeks"
    stage_sources_incrementally(read_sources(spark, data_dir), staging_dir)
    return build_and_export(
        read_recent_weeks(spark, staging_dir), f"{work_dir}/output"
    ).read_parquet(spark)


def feature_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lineage that maps the features of ``full_run_from_files`` to their source deliveries and lines."""
    work_dir = work_folder(spark, "lineage")
    load_result = validate_and_load(
        read_deliveries_from_lines(spark, data_dir), f"{work_dir}/reports"
    )
    lineage = build_feature_lineage(
        as_activity(load_result.records, ("delivery_id", "line_no"))
    )
    return LineageStore.write(lineage, work_dir).by_pair


def scheduled_run_with_restart(
    spark: SparkSession, data_dir: str, first_run: datetime = datetime(2025, 1, 8)
) -> DataFrame:
    """Return the exports of two runs: one as of ``first_run``, and one on all data that resumes after its load."""
    work_dir = work_folder(spark, "recurring")
    job = RecurringJob(spark, f"{work_dir}/staging", f"{work_dir}/output")
    sources = read_sources(spark, data_dir)
    before_first_run = F.col("landed_at") < timestamp_literal(first_run)

    job.run(
        1, lambda: {name: df.filter(before_first_run) for name, df in sources.items()}
    )
    first_export = job.current_export()
    job.load(2, lambda: sources)
    job.run(2, lambda: sources)
    exports = {1: first_export, 2: job.current_export()}
    return union_by_name(
        export.read_parquet(spark).select(F.lit(run_no).alias("run_no"), "*")
        for run_no, export in exports.items()
    )


def unchecked_dated_export(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 1, 20)
) -> DataFrame:
    """Build the feature table from all raw files without validation and export it under ``run_date``."""
    export = run_unchecked(
        read_deliveries_from_lines(spark, data_dir),
        work_folder(spark, "dated-exports"),
        run_date,
    )
    return export.read_parquet(spark)
