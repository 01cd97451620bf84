"""Estimate the separate effects of category, position and user on clicks.

An impression's expected clicks are the product of three weights, fitted by alternating updates: each weight is set
to its observed clicks divided by the clicks that the other two weights alone predict for its impressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekfeat.operators.activity import showings
from weekfeat.session import default_settings, materialize

FACTORS = ("value_prop", "position", "user_id")
_SLOT_KEYS = ("value_prop", "position")

# Let AQE coalesce the small partitions of a cached table; otherwise every iteration launches a task for each one.
_CACHED_PLAN_AQE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def fit_click_weights(activity: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit the weights and return one row per ``factor`` and ``level`` with its impressions, clicks and weight.

    The large table of counts per user, category and position is partitioned by user once and then only scanned.
    Each iteration materializes just the small table of category and position weights, from which user weights
    are derived.
    """
    if iterations < 1:
        raise ValueError("at least one sweep is needed")
    counts = (
        showings(activity)
        .groupBy(*FACTORS)
        .agg(F.expr("count(*) AS showings"), F.expr("count_if(clicked) AS clicked"))
    )
    with default_settings(activity.sparkSession, _CACHED_PLAN_AQE_CONF):
        cached_counts = (
            materialize(counts, "showing-counts")
            .repartition("user_id")
            .sortWithinPartitions("user_id")
            .persist()
        )
    try:
        weighted = cached_counts.withColumns(
            {f"{factor}_weight": F.lit(1.0) for factor in FACTORS}
        )
        for _ in range(iterations):
            slot_weights = materialize(_update_slot_weights(weighted), "slot-weights")
            weighted = cached_counts.join(slot_weights, list(_SLOT_KEYS)).withColumn(
                "user_id_weight",
                _updated_weight(
                    "user_id", "showings * value_prop_weight * position_weight"
                ),
            )
        return materialize(_aggregate_by_level(weighted), "click-weights")
    finally:
        cached_counts.unpersist()


def _update_slot_weights(weighted: DataFrame) -> DataFrame:
    slot_totals = weighted.groupBy(*_SLOT_KEYS).agg(
        F.expr("sum(clicked) AS clicked"),
        F.expr("sum(showings * user_id_weight) AS exposure"),
        F.expr("max(position_weight) AS position_weight"),
    )
    return (
        slot_totals.withColumn(
            "value_prop_weight",
            _updated_weight("value_prop", "exposure * position_weight"),
        )
        .withColumn(
            "position_weight",
            _updated_weight("position", "exposure * value_prop_weight"),
        )
        .drop("clicked", "exposure")
    )


def _updated_weight(factor: str, prediction_expr: str) -> Column:
    window = Window.partitionBy(factor)
    return F.zeroifnull(
        F.try_divide(
            F.sum("clicked").over(window),
            F.expr(f"sum({prediction_expr})").over(window),
        )
    )


def _aggregate_by_level(weighted: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{factor}', CAST({factor} AS STRING), {factor}_weight" for factor in FACTORS
    )
    return (
        weighted.selectExpr(
            "showings",
            "clicked",
            f"stack({len(FACTORS)}, {stack_args}) AS (factor, level, weight)",
        )
        .groupBy("factor", "level")
        .agg(
            F.expr("sum(showings) AS showings"),
            F.expr("sum(clicked) AS clicked"),
            F.expr("max(weight) AS weight"),
        )
    )
