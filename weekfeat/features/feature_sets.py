"""Feature sets for other models, with configurable grouping keys, window lengths and measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekfeat.functions import money
from weekfeat.functions.dates import date_literal, week_start
from weekfeat.operators.activity import (
    COUNTS,
    MEASURES,
    PAIR_KEYS,
    last_print_week,
    filter_datasets,
)
from weekfeat.operators.joins import drop_null_rows, lookup_join
from weekfeat.operators.spread import repartition_for_aggregation
from weekfeat.operators.trailing import totals_by, with_trailing_totals
from weekfeat.operators.weeks import HISTORY_WEEKS, in_week, in_weeks_before
from weekfeat.sources.exports import write_table


@dataclass(frozen=True)
class Measure:
    """The ``sum``, ``min`` or ``max`` of a SQL expression over activity rows. Empty sums are 0."""

    name: str
    aggregate: str
    expression: str
    result_type: str = "bigint"

    def __post_init__(self) -> None:
        if self.aggregate not in ("sum", "min", "max"):
            raise ValueError(
                f"{self.aggregate!r} of days can't be combined into that of a window"
            )


STANDARD_MEASURES = (
    *(Measure(name, "sum", name) for name in COUNTS),
    Measure("spend", "sum", "spend", money.SUM_TYPE),
    Measure("largest_total", "max", "spend", money.AMOUNT_TYPE),
)


@dataclass(frozen=True)
class FeatureSet:
    """A set of measures, with the grouping keys (*grains*) and window lengths in weeks to compute them over."""

    name: str = "engagement"
    grains: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "pair": PAIR_KEYS,
            "user": ("user_id",),
            "category": ("value_prop",),
        }
    )
    window_weeks: Sequence[int] = (1, 3, 8)
    measures: Sequence[Measure] = STANDARD_MEASURES

    def compute(self, activity: DataFrame, anchor: date | None) -> DataFrame:
        """Return one row per grain, window and key with activity in that window before the Monday ``anchor``.

        All windows for a key are aggregated in a single group, using bitmasks to count its active days.
        """
        keys = list(
            dict.fromkeys(
                key for grain_keys in self.grains.values() for key in grain_keys
            )
        )
        grains = [
            F.struct(
                F.lit(name).alias("grain"),
                F.expr(" AND ".join(f"{key} IS NOT NULL" for key in grain_keys)).alias(
                    "has_keys"
                ),
                *[
                    F.expr(f"IF({key in grain_keys}, {key}, NULL) AS {key}")
                    for key in keys
                ],
            )
            for name, grain_keys in self.grains.items()
        ]
        measure_columns = [
            F.expr(measure.expression).alias(measure.name) for measure in self.measures
        ]
        aggregations = [
            F.expr(f"{measure.aggregate}({measure.name}) AS {measure.name}")
            for measure in self.measures
        ]
        age_days = F.datediff(date_literal(anchor or date.min), "day").alias("_age")
        rows = (
            activity.filter(in_weeks_before(anchor, max(self.window_weeks)))
            .select(age_days, *measure_columns, F.inline(F.array(*grains)))
            .filter("has_keys")
        )
        return (
            repartition_for_aggregation(
                rows, ["grain", *keys], ["grain", *keys, "_age"], aggregations
            )
            .groupBy("grain", *keys)
            .agg(
                F.array(*map(self._window, sorted(set(self.window_weeks)))).alias(
                    "_windows"
                )
            )
            .select("grain", *keys, F.inline("_windows"))
            .filter("active_days > 0")
            .select(
                "grain",
                "window_weeks",
                *keys,
                *[measure.name for measure in self.measures],
                "active_days",
            )
        )

    def store(
        self, activity: DataFrame, anchor: date | None, location: str
    ) -> DataFrame:
        """Compute the features, write them to a new table ``<name>-<anchor>`` in ``location``, and return it."""
        return write_table(
            self.compute(activity, anchor), location, f"{self.name}-{anchor}"
        )

    def _window(self, weeks: int) -> Column:
        """Build a struct of aggregates for one window. Input rows must have an ``_age`` column in days."""
        days = 7 * weeks
        measures = []
        for measure in self.measures:
            value = F.expr(
                f"{measure.aggregate}({measure.name}) FILTER (WHERE _age <= {days} AND {measure.name} IS NOT NULL)"
            )
            value = F.zeroifnull(value) if measure.aggregate == "sum" else value
            measures.append(value.cast(measure.result_type).alias(measure.name))
        day_masks = [
            f"IF(_age BETWEEN {start_age} AND {min(start_age + 62, days)}, shiftleft(1L, _age - {start_age}), 0L)"
            for start_age in range(1, days + 1, 63)
        ]
        active_days = sum(
            (F.expr(f"bit_count(bit_or({mask}))") for mask in day_masks), F.lit(0)
        ).cast("bigint")
        return F.struct(
            F.lit(weeks).alias("window_weeks"),
            *measures,
            active_days.alias("active_days"),
        )


def build_user_vectors(activity: DataFrame, length: int = HISTORY_WEEKS) -> DataFrame:
    """Build parallel arrays of categories and measures from prior weeks for each user with prints in the latest week."""
    latest_week = last_print_week(activity)
    users = (
        drop_null_rows(
            filter_datasets(activity, "prints").filter(in_week(latest_week)), "user_id"
        )
        .select("user_id")
        .distinct()
    )
    categories = (
        totals_by(
            drop_null_rows(
                activity.filter(in_weeks_before(latest_week, length)), *PAIR_KEYS
            ),
            PAIR_KEYS,
            MEASURES,
        )
        .withColumn("spend", money.whole_units("spend"))
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("value_prop", *MEASURES))).alias(
                "categories"
            )
        )
    )
    return users.join(categories, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(categories.value_prop, array()) AS value_props",
        *[f"coalesce(categories.{name}, array()) AS {name}" for name in MEASURES],
    )


def with_trailing_week_totals(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    amount_column: str,
    length: int,
) -> DataFrame:
    """Add per-key totals over the ``length`` weeks before each row's week to any table with a date column.

    Adds ``week_start``, ``earlier_rows``, ``earlier_weeks`` (the number of weeks with rows) and ``earlier_amount``.
    """
    weekly_keys = [*keys, "week_start"]
    df = df.withColumn("week_start", week_start(date_column))
    weekly_totals = (
        drop_null_rows(df, *weekly_keys)
        .groupBy(*weekly_keys)
        .agg(
            F.expr("count(*) AS rows"),
            F.expr("1L AS weeks"),
            F.sum(money.amount(amount_column)).alias("amount"),
        )
    )
    measures = ("rows", "weeks", "amount")
    history = with_trailing_totals(
        weekly_totals, keys, "week_start", measures, 7 * length
    ).drop(*measures)
    return lookup_join(df, history, weekly_keys).withColumns(
        {
            "earlier_rows": F.zeroifnull("earlier_rows"),
            "earlier_weeks": F.zeroifnull("earlier_weeks"),
            "earlier_amount": money.whole_units("earlier_amount"),
        }
    )
