"""Build the feature table: the latest week's prints, enriched with the user's prior activity in that category."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekfeat.functions import money
from weekfeat.operators.activity import (
    EVENT_COLUMNS,
    MEASURES,
    PAIR_KEYS,
    last_print_week,
    filter_datasets,
)
from weekfeat.operators.joins import drop_null_rows, lookup_join
from weekfeat.operators.trailing import totals_by
from weekfeat.operators.weeks import (
    HISTORY_WEEKS,
    Weeks,
    in_dataset_history,
    in_week,
    in_weeks_before,
    filter_up_to,
    weeks_by_dataset,
)

# Maps each measure to the column name that downstream consumers of the feature table expect.
PUBLISHED_NAMES = {
    "views": "cantidad_vistas",
    "taps": "cantidad_taps",
    "payments": "cantidad_pagos",
    "spend": "total_pagos",
}
TAPPED_FLAG = "hizo_click"

FEATURE_SCHEMA = (
    "day date, position bigint, value_prop string, user_id bigint, cantidad_vistas bigint, "
    "cantidad_taps bigint, hizo_click boolean, cantidad_pagos bigint, total_pagos bigint"
)

IMPRESSION_KEYS = ("day", *PAIR_KEYS)


def format_published_measures(
    prefix: str = "", with_flag: bool = False
) -> list[Column]:
    """Alias ``<prefix>views`` etc. to their published names, with nulls as 0 and spend truncated to whole units.

    The flag indicates whether the history contains any tap, not whether the print itself was clicked.
    """
    columns = []
    for measure, name in PUBLISHED_NAMES.items():
        value = (money.whole_units if measure == "spend" else F.zeroifnull)(
            prefix + measure
        )
        columns.append(value.alias(name))
        if with_flag and measure == "taps":
            columns.append((value > 0).alias(TAPPED_FLAG))
    return columns


def feature_table(
    activity: DataFrame,
    cutoff: date | None = None,
    lookback_weeks: int = HISTORY_WEEKS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per print in the latest print week, with totals over each source's own history weeks.

    If ``cutoff`` is set, rows with a null or later date are filtered out first.
    """
    if cutoff is not None:
        activity = filter_up_to(activity, cutoff)
    weeks = weeks_by_dataset(activity, length=lookback_weeks)
    history = activity.filter(in_dataset_history(weeks, lookback_weeks))
    return with_history(
        get_latest_prints(filter_datasets(activity, "prints"), weeks, carry), history
    )


def get_latest_prints(
    prints: DataFrame, weeks: Mapping[str, Weeks], carry: Sequence[str] = ()
) -> DataFrame:
    """Return the prints in the latest print week, which form the rows of the feature table."""
    return prints.filter(in_week(weeks.get("prints", Weeks()).last)).select(
        *carry, *EVENT_COLUMNS
    )


def with_history(
    prints: DataFrame, history: DataFrame, with_flag: bool = True
) -> DataFrame:
    """Aggregate ``history`` by user and category and join the totals to each print."""
    totals = totals_by(drop_null_rows(history, *PAIR_KEYS), PAIR_KEYS, MEASURES)
    return lookup_join(prints, totals, PAIR_KEYS).select(
        *prints.columns, *format_published_measures(with_flag=with_flag)
    )


def with_clicked_flag(prints: DataFrame, taps: DataFrame) -> DataFrame:
    """Add a ``clicked`` column that is true if any tap matches the print's day, user and category."""
    tap_keys = (
        drop_null_rows(taps, *IMPRESSION_KEYS)
        .select(*IMPRESSION_KEYS)
        .distinct()
        .withColumn("tapped", F.lit(True))
    )
    return lookup_join(prints, tap_keys, IMPRESSION_KEYS).select(
        *prints.columns, F.isnotnull("tapped").alias("clicked")
    )


def aligned_feature_table(
    activity: DataFrame, lookback_weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Build the feature table with a per-print click flag and the same calendar-week lookback for all sources."""
    week_start = last_print_week(activity)
    this_week = activity.filter(in_week(week_start))
    prints = with_clicked_flag(
        filter_datasets(this_week, "prints").select(*EVENT_COLUMNS),
        filter_datasets(this_week, "taps"),
    )
    return with_history(
        prints,
        activity.filter(in_weeks_before(week_start, lookback_weeks)),
        with_flag=False,
    )
