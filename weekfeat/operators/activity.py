"""Union the three flat sources into a single activity table.

With prints, taps and payments in one table, a single aggregation computes the measures of all three, where
separate tables would each need a shuffle and a join. Predicates on ``dataset`` are constant per source, so Spark
still reads only the sources, columns and dates that a job uses.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.functions import money
from weekfeat.functions.dates import week_start
from weekfeat.operators.joins import drop_null_rows, union_by_name
from weekfeat.operators.spread import aggregate_colocated
from weekfeat.operators.trailing import sum_measures, totals_by, with_trailing_totals
from weekfeat.operators.weeks import HISTORY_WEEKS, last_monday

PAIR_KEYS = ("user_id", "value_prop")
EVENT_COLUMNS = ("day", "position", "value_prop", "user_id")
COUNTS = ("views", "taps", "payments")
MEASURES = (*COUNTS, "spend")
# The integer measure columns after ``money.split_amount`` has split the spend.
MEASURE_PARTS = (*COUNTS, "spend_high", "spend_low")

_EVENT_EXPRS = (*EVENT_COLUMNS, "CAST(NULL AS DOUBLE) AS total")
_PAY_EXPRS = (
    "pay_date AS day",
    "CAST(NULL AS BIGINT) AS position",
    "value_prop",
    "user_id",
    "total",
)
_SOURCE_PROJECTIONS = {"prints": _EVENT_EXPRS, "taps": _EVENT_EXPRS, "pays": _PAY_EXPRS}
_SOURCE_BY_COUNT = {"views": "prints", "taps": "taps", "payments": "pays"}


def as_activity(
    sources: Mapping[str, DataFrame], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Union any of the flat ``prints``, ``taps`` and ``pays`` sources, passing ``extra_cols`` through.

    Output columns: ``dataset``, ``day``, ``position``, ``value_prop``, ``user_id`` and ``total``, plus those
    added by ``with_measures``.
    """
    return with_measures(
        union_by_name(
            df.selectExpr(
                f"'{name}' AS dataset", *extra_cols, *_SOURCE_PROJECTIONS[name]
            )
            for name, df in sources.items()
        )
    )


def with_measures(df: DataFrame) -> DataFrame:
    """Add ``week_start`` and the row-level measures ``views``, ``taps``, ``payments`` and ``spend``."""
    counts = {
        name: F.expr(f"IF(dataset = '{source}', 1L, 0L)")
        for name, source in _SOURCE_BY_COUNT.items()
    }
    return df.withColumns(
        {**counts, "spend": money.amount("total"), "week_start": week_start("day")}
    )


def filter_datasets(activity: DataFrame, *datasets: str) -> DataFrame:
    """Return the rows from the given datasets."""
    return activity.filter(F.col("dataset").isin(*datasets))


def last_print_week(activity: DataFrame) -> date | None:
    """Return the Monday of the latest week with prints."""
    return last_monday(filter_datasets(activity, "prints"))


def activity_totals(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the four measures by ``keys``. The result can be re-aggregated by the same keys or a subset."""
    return totals_by(activity, keys, MEASURES).withColumn(
        "spend", money.to_sum_type("spend")
    )


def trailing_activity(
    activity: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    period: str = "week_start",
    days: int = 7 * HISTORY_WEEKS,
) -> DataFrame:
    """Sum the measures per key and active period, with trailing totals over the preceding ``days`` as ``earlier_*``.

    Rows with a null date or key cannot be attributed to any history and are dropped.
    """
    events = drop_null_rows(activity, *keys, period).withColumns(
        money.split_amount("spend")
    )
    totals = aggregate_colocated(
        events, keys, [*keys, period], sum_measures(MEASURE_PARTS)
    )
    return (
        with_trailing_totals(totals, keys, period, MEASURE_PARTS, days)
        .withColumns(
            {
                name: money.combine_amount_parts(name)
                for name in ("spend", "earlier_spend")
            }
        )
        .select(*keys, period, *MEASURES, *[f"earlier_{name}" for name in MEASURES])
    )


def showings(activity: DataFrame) -> DataFrame:
    """Return impressions: deduplicated prints with no null event column, flagged ``clicked`` if a tap matches."""
    events = totals_by(
        drop_null_rows(filter_datasets(activity, "prints", "taps"), *EVENT_COLUMNS),
        EVENT_COLUMNS,
        ["views", "taps"],
    )
    return events.filter("views > 0").selectExpr(*EVENT_COLUMNS, "taps > 0 AS clicked")
