"""Backfill a new incremental job from the tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekfeat.operators.joins import union_by_name
from weekfeat.session import run_concurrently
from weekfeat.sources.folders import Folder
from weekfeat.sources.tables import read_table
from weekfeat.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)

# Default number of batches to split a backlog into, so that an interruption does not lose all progress.
BACKLOG_BATCHES = 3


def replay_backlog(
    job_type: type[Job], spark: SparkSession, data_dir: str, location: str
) -> Job:
    """Create a job in ``location``, replay all rows of its source tables, and return the job."""
    job = job_type(spark, f"{location}/inbox", location)
    replay(job, data_dir)
    return job


def replay(job: StreamJob, data_dir: str, portions: int = BACKLOG_BATCHES) -> None:
    """Copy the source tables into a new job's inbox in batches, refreshing the job after each.

    Batches are ordered by the job's ``arrival_order`` and are roughly equal in size. To stream the source files in
    place, with no ordering guarantee, use their directory as the job's inbox instead.
    """
    if any(
        Folder(job.spark, job.inbox_of(name)).last_name("*") for name in job.follows
    ):
        raise FileExistsError(
            f"{job.inbox} holds files already, whose rows a replay might double"
        )
    tables = {name: read_table(job.spark, data_dir, name) for name in job.follows}
    order_col = job.arrival_order
    order_df = union_by_name(df.select(order_col) for df in tables.values())
    is_pending = F.lit(True)
    for upper_bound in _compute_batch_boundaries(order_df, portions):
        # Simple comparisons allow predicate pushdown, so the scan skips data that belongs to other batches.
        within_bound = F.col(order_col) <= F.lit(upper_bound).cast(
            order_df.schema[order_col].dataType
        )
        _land_and_refresh(job, tables, is_pending & within_bound)
        is_pending = ~within_bound
    _land_and_refresh(job, tables, is_pending)


def _compute_batch_boundaries(order_df: DataFrame, portions: int) -> list[str]:
    """Return the distinct quantiles, as strings, that split a single-column DataFrame into roughly equal batches."""
    fractions = [i / portions for i in range(1, portions)]
    if not fractions:
        return []
    boundaries = F.percentile_approx(
        order_df.columns[0], fractions, accuracy=20 * portions
    ).cast("array<string>")
    return order_df.agg(F.array_distinct(boundaries)).collect()[0][0] or []


def _land_and_refresh(
    job: StreamJob, tables: Mapping[str, DataFrame], batch_filter: Column
) -> None:
    def write_to_inbox(name: str) -> None:
        tables[name].filter(batch_filter).write.mode("append").parquet(
            job.inbox_of(name)
        )

    run_concurrently(job.spark, write_to_inbox, tables)
    job.refresh()
