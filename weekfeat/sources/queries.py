"""Queries that read, flatten, export and stage the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekfeat.operators.flatten import flatten
from weekfeat.operators.joins import union_by_name
from weekfeat.session import work_folder
from weekfeat.sources.exports import export_table
from weekfeat.sources.lines import group_by_layout
from weekfeat.sources.records import read_records
from weekfeat.sources.staging import summarize_staged_weeks, stage_sources
from weekfeat.sources.tables import read_lines, read_sources, read_table
from weekfeat.specs import EVENT_SPECS, PAYS


def read_pays_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line of the payment files into a typed record, mapping columns by its file's header."""
    return read_records(read_lines(spark, data_dir, [PAYS])[PAYS.name], PAYS).drop(
        "dataset"
    )


def read_events_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON object in the print and tap files into a typed, nested record."""
    lines = read_lines(spark, data_dir, EVENT_SPECS)
    return union_by_name(
        read_records(lines_df, spec)
        for lines_df, spec in group_by_layout(lines, EVENT_SPECS)
    )


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all prints and taps, flattened to their declared flat columns."""
    sources = read_sources(spark, data_dir, EVENT_SPECS)
    return union_by_name(
        flatten(sources[spec.name], spec).select(F.lit(spec.name).alias("dataset"), "*")
        for spec in EVENT_SPECS
    )


def export_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the payments as CSV and Parquet, then read both exports back."""
    pays_df = read_table(spark, data_dir, PAYS.name).select(*PAYS.column_names)
    export = export_table(pays_df, work_folder(spark, "pays-export"))
    dfs_by_format = {
        "csv": export.read_csv(spark),
        "parquet": export.read_parquet(spark),
    }
    return union_by_name(
        df.select(F.lit(name).alias("file_format"), "*")
        for name, df in dfs_by_format.items()
    )


def stage_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the flattened sources partitioned by week and summarize each partition."""
    return summarize_staged_weeks(
        stage_sources(read_sources(spark, data_dir), work_folder(spark, "weeks"))
    )
