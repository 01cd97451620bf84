"""Stage the flattened sources partitioned by week, so that downstream jobs read only the weeks they need."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekfeat.functions.dates import timestamp_literal, week_start
from weekfeat.operators.flatten import flatten
from weekfeat.operators.joins import union_by_name
from weekfeat.operators.weeks import HISTORY_WEEKS, in_any_week
from weekfeat.session import run_concurrently, unique_name
from weekfeat.sources.commits import CommitLog
from weekfeat.sources.exports import overwrite_week_partitions
from weekfeat.sources.folders import Folder
from weekfeat.specs import SPECS, DatasetSpec


def stage_sources(
    sources: Mapping[str, DataFrame],
    location: str,
    specs: Sequence[DatasetSpec] = SPECS,
) -> dict[str, DataFrame]:
    """Write one table per source, overwriting only the weeks present in the input, and return the staged tables."""

    def stage_source(spec: DatasetSpec) -> tuple[str, DataFrame]:
        flat_df = flatten(sources[spec.name], spec, carry=["landed_at"])
        weekly_df = flat_df.withColumn("week_start", week_start(spec.date_column))
        return spec.name, overwrite_week_partitions(
            weekly_df, f"{location}/{spec.name}"
        )

    return dict(
        run_concurrently(sources[specs[0].name].sparkSession, stage_source, specs)
    )


def stage_sources_incrementally(
    sources: Mapping[str, DataFrame],
    location: str,
    specs: Sequence[DatasetSpec] = SPECS,
) -> None:
    """Incrementally stage append-only sources, overwriting only the week partitions that have new rows.

    New rows are those past the ``landed_at`` high-water mark, which lets the scan skip files by their statistics. If the
    staged and new row counts don't add up to the source count, some rows arrived out of order and all weeks are rewritten.
    """

    def refresh_source(spec: DatasetSpec) -> None:
        source_df = sources[spec.name]
        commit_log = CommitLog(
            source_df.sparkSession, f"{location}/_staged/{spec.name}"
        )
        last_commit = commit_log.latest()
        needs_rewrite = F.lit(True)
        watermark = (
            datetime.fromisoformat(last_commit["landed_until"])
            if last_commit
            else datetime.min
        )
        new_df = source_df.filter(F.col("landed_at") > timestamp_literal(watermark))
        week_stats = (
            new_df.groupBy(week_start(spec.date_column))
            .agg(F.count("*"), F.max("landed_at"))
            .collect()
        )
        row_count = source_df.count()
        if (
            last_commit
            and last_commit["row_count"] + sum(count for _, count, _ in week_stats)
            == row_count
        ):
            needs_rewrite = in_any_week(
                [week for week, _, _ in week_stats], spec.date_column
            )
        stage_sources({spec.name: source_df.filter(needs_rewrite)}, location, [spec])
        watermark = max(
            [watermark, *(max_landed_at for _, _, max_landed_at in week_stats)]
        )
        commit_log.commit(
            unique_name("run"),
            {"landed_until": watermark.isoformat(), "row_count": row_count},
        )

    run_concurrently(sources[specs[0].name].sparkSession, refresh_source, specs)


def read_recent_weeks(
    spark: SparkSession,
    location: str,
    cutoff: date | None = None,
    history_weeks: int = HISTORY_WEEKS,
    specs: Sequence[DatasetSpec] = SPECS,
) -> dict[str, DataFrame]:
    """Read the partitions of each staged source needed for a feature table with a lookback of ``history_weeks``.

    Partitions are pruned by directory name, so the cost doesn't grow with the age of the archive.
    """
    # Read one extra week in case the cutoff week has no rows up to the cutoff date.
    num_weeks = history_weeks + (2 if cutoff else 1)
    max_partition = f"week_start={cutoff or date.max}"

    def read_source(spec: DatasetSpec) -> DataFrame:
        table_dir = Folder(spark, f"{location}/{spec.name}")
        if not table_dir.exists():
            raise FileNotFoundError(f"{spec.name} is not staged in {location}")
        null_partitions = table_dir.names("week_start=_*")
        dated_partitions = [
            name
            for name in table_dir.names("week_start=[0-9]*")
            if name <= max_partition
        ]
        paths = [
            f"{table_dir.path}/{name}"
            for name in [*null_partitions, *dated_partitions][-num_weeks:]
        ]
        schema = ", ".join(field.ddl for field in spec.unnested_fields)
        return spark.read.schema(schema).parquet(*paths)

    return {spec.name: read_source(spec) for spec in specs}


def summarize_staged_weeks(
    staged_tables: Mapping[str, DataFrame], specs: Sequence[DatasetSpec] = SPECS
) -> DataFrame:
    """Return the row count, distinct user count and date range for each staged dataset and week."""
    combined_df = union_by_name(
        staged_tables[spec.name].select(
            F.lit(spec.name).alias("dataset"),
            "week_start",
            "user_id",
            F.col(spec.date_column).alias("day"),
        )
        for spec in specs
    )
    return combined_df.groupBy("dataset", "week_start").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT user_id) AS users"),
        F.expr("min(day) AS first_day"),
        F.expr("max(day) AS last_day"),
    )
