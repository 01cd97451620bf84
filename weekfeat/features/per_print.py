"""Compute trailing features for every print, relative to its own week or day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.features.table import format_published_measures
from weekfeat.functions import money
from weekfeat.operators.activity import (
    EVENT_COLUMNS,
    MEASURE_PARTS,
    MEASURES,
    PAIR_KEYS,
    activity_totals,
    filter_datasets,
    trailing_activity,
)
from weekfeat.operators.joins import drop_null_rows, lookup_join
from weekfeat.operators.spread import PartitionPlan
from weekfeat.operators.trailing import with_trailing_totals
from weekfeat.operators.weeks import HISTORY_WEEKS
from weekfeat.session import materialize


def compute_print_history(
    activity: DataFrame, period: str = "week_start", days: int = 7 * HISTORY_WEEKS
) -> DataFrame:
    """Return every print with its pair's totals over the ``days`` days before its ``week_start`` or ``day``.

    Most pairs are shuffled once and aggregated with a window function. Hot pairs would overload a single
    task, so their prints are joined to a small table of pre-aggregated totals instead.
    """
    keys = [*PAIR_KEYS, period]
    partition_plan = PartitionPlan.of(activity, PAIR_KEYS)
    rows = drop_null_rows(activity.filter(~partition_plan.is_hot), *keys).withColumns(
        money.split_amount("spend")
    )
    partitioned_rows = partition_plan.deal(
        rows.select(*EVENT_COLUMNS, "week_start", *MEASURE_PARTS)
    )
    windowed_prints = (
        with_trailing_totals(partitioned_rows, PAIR_KEYS, period, MEASURE_PARTS, days)
        .filter("views > 0")
        .withColumn("earlier_spend", money.combine_amount_parts("earlier_spend"))
    )
    hot_totals = materialize(
        activity_totals(activity.filter(partition_plan.is_hot), keys), "hot-pair-totals"
    )
    history = (
        trailing_activity(hot_totals, PAIR_KEYS, period, days)
        .filter("views > 0 AND earlier_views + earlier_taps + earlier_payments > 0")
        .select(*keys, *[f"earlier_{name}" for name in MEASURES])
    )
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    prints = (
        filter_datasets(activity, "prints")
        .filter(partition_plan.is_hot | has_null_key)
        .select(*EVENT_COLUMNS, "week_start")
    )
    joined_prints = lookup_join(prints, history, keys)
    columns = [*EVENT_COLUMNS, *format_published_measures("earlier_")]
    return windowed_prints.select(*columns).union(joined_prints.select(*columns))
