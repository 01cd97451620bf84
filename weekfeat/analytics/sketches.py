"""Approximate aggregations that use fixed-size sketches to avoid shuffling individual user IDs or amounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.functions.dates import date_literal
from weekfeat.operators.activity import PAIR_KEYS, filter_datasets
from weekfeat.operators.joins import drop_null_rows
from weekfeat.operators.weeks import HISTORY_WEEKS
from weekfeat.sources.exports import overwrite_week_partitions

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# With this many counters, the error in a user's estimated row count is below 0.03% of all rows.
_MAX_TRACKED_USERS = 10_000
_SKETCH_SHARDS = 128

QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def reach_summaries(activity: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of user IDs per dataset, week and category."""
    return (
        drop_null_rows(activity, "week_start", *PAIR_KEYS)
        .groupBy("dataset", "week_start", "value_prop")
        .agg(
            F.expr("count(*) AS row_count"),
            F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def write_reach_sketches(activity: DataFrame, path: str) -> DataFrame:
    """Write the sketches, overwriting only the week partitions present in ``activity``; return the full table."""
    return overwrite_week_partitions(reach_summaries(activity), path)


def estimate_weekly_reach(
    sketches_df: DataFrame, lookback_weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Estimate the distinct ``users`` in each week and the ``earlier_users`` in the preceding ``lookback_weeks``."""
    return (
        sketches_df.withColumn(
            "ahead", F.explode(F.lit(list(range(lookback_weeks + 1))))
        )
        .groupBy(
            "dataset",
            F.expr("date_add(week_start, 7 * ahead) AS week_start"),
            "value_prop",
        )
        .agg(
            F.expr("sum(row_count) FILTER (WHERE ahead = 0) AS row_count"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE ahead = 0)) AS users"
            ),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE ahead > 0)) AS earlier_users"
            ),
        )
        .filter("row_count > 0")
    )


def estimate_reach_between(
    sketches_df: DataFrame, first_monday: date, last_monday: date
) -> DataFrame:
    """Estimate the distinct ``users`` per dataset and category over an inclusive range of weeks."""
    return (
        sketches_df.filter(
            F.col("week_start").between(
                date_literal(first_monday), date_literal(last_monday)
            )
        )
        .groupBy("dataset", "value_prop")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS users"))
    )


def estimate_amount_quantiles(activity: DataFrame) -> DataFrame:
    """Count payments with a finite total and estimate their ``QUANTILES`` per week and category."""
    payments_df = drop_null_rows(
        filter_datasets(activity, "pays"), "week_start", "value_prop"
    ).filter("abs(total) < double('inf')")
    approx_quantiles = F.percentile_approx(
        "total", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        payments_df.groupBy("week_start", "value_prop")
        .agg(F.expr("count(*) AS payments"), approx_quantiles.alias("estimates"))
        .selectExpr(
            "* EXCEPT (estimates)",
            *[f"estimates[{index}] AS {name}" for index, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_hitters(activity: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return users whose estimated row count is at least ``min_share`` of their dataset's total.

    Each task builds a frequent-items sketch. They are merged in two stages, so no single task receives all of them.
    """
    top_k = int(2 / min_share)
    if top_k > _MAX_TRACKED_USERS // 2:
        raise ValueError(f"a share of {min_share} is too close to the sketch's error")
    shard_sketches_df = (
        drop_null_rows(activity, "user_id")
        .withColumn("shard", F.expr(f"pmod(spark_partition_id(), {_SKETCH_SHARDS})"))
        .groupBy("dataset", "shard")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"approx_top_k_accumulate(user_id, {_MAX_TRACKED_USERS}) AS sketch"),
        )
    )
    merged_df = shard_sketches_df.groupBy("dataset").agg(
        F.expr("sum(row_count) AS dataset_rows"),
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_USERS}) AS sketch"),
    )
    top_users_df = merged_df.selectExpr(
        "dataset",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (user_id, estimated_rows)",
        "dataset_rows",
    )
    return top_users_df.filter(
        F.col("estimated_rows") >= F.col("dataset_rows") * min_share
    )
