"""Compute point-in-time features for each payment, using only events that arrived before it.

Most user-category pairs have few payments. Their rows are shuffled once, and each payment is joined to
its pair's events and aggregated in the same task.

For skewed pairs, that join would be quadratic or overload a task, so each payment is instead joined to one summary
per day of its window. If a day's events all arrived before the payment or all after it, the summary is sufficient.
Only the remaining days need a running count over events and payments ordered by arrival time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.functions.dates import time_bucket_index
from weekfeat.operators.activity import PAIR_KEYS, filter_datasets
from weekfeat.operators.joins import drop_null_rows, lookup_join, union_by_name
from weekfeat.operators.series import Series
from weekfeat.operators.spread import PartitionPlan
from weekfeat.operators.trailing import totals_by
from weekfeat.operators.weeks import HISTORY_WEEKS
from weekfeat.session import materialize

# Pairs with more payments are treated as skewed, which caps the comparisons per event in the direct join.
MOST_JOINED_PAYMENTS = 256

_PAYMENT_KEYS = (*PAIR_KEYS, "pay_date", "landed_at")
_EVENT_DAY_KEYS = (*PAIR_KEYS, "day")
_COUNT_COLUMNS = ("views", "taps")


def compute_features_as_of_payment(
    activity: DataFrame, days: int = 7 * HISTORY_WEEKS
) -> DataFrame:
    """Return each payment with the count and latest date of its pair's prints and taps known at the time.

    An event counts if it arrived strictly before the payment and is dated 0 to ``days`` days before it.
    """
    pays = filter_datasets(activity, "pays").selectExpr(
        "day AS pay_date", "total", *PAIR_KEYS, "landed_at"
    )
    events = drop_null_rows(
        filter_datasets(activity, "prints", "taps"), *_EVENT_DAY_KEYS
    )
    spread = PartitionPlan.of(activity, PAIR_KEYS)
    # Materialize so the planner knows whether these pairs are small enough to broadcast, avoiding a shuffle.
    frequent_pairs = materialize(
        _find_frequent_payment_pairs(pays), "often-paying-pairs"
    )

    flagged_events = _flag_skewed_pairs(
        events.select(*_EVENT_DAY_KEYS, "landed_at", "taps"), frequent_pairs, spread
    )
    events_to_summarize = flagged_events.filter("is_busy OR landed_at IS NULL").drop(
        "is_busy"
    )
    skewed_events = materialize(events_to_summarize, "busy-events").withColumn(
        "views", 1 - F.col("taps")
    )
    # Storage always sets landed_at. If it is null, only the daily summary can order the event relative to a payment.
    if not skewed_events.filter("landed_at IS NULL").isEmpty():
        return _compute_features_from_daily_summaries(pays, events, days)
    skewed_pays = materialize(
        _flag_skewed_pairs(pays, frequent_pairs, spread)
        .filter("is_busy")
        .drop("is_busy"),
        "busy-payments",
    )

    regular_pays = lookup_join(
        pays.filter(~spread.is_hot), frequent_pairs, PAIR_KEYS, "left_anti"
    ).select(pays.columns)
    # Events of frequently paying pairs need no filtering, since they match no payment in this join.
    regular_features = _compute_features_by_join(
        regular_pays, events.filter(~spread.is_hot), days, spread
    )
    return regular_features.unionByName(
        _compute_features_from_daily_summaries(skewed_pays, skewed_events, days)
    )


def _find_frequent_payment_pairs(pays: DataFrame) -> DataFrame:
    counts = drop_null_rows(pays, *PAIR_KEYS).groupBy(*PAIR_KEYS).count()
    return counts.filter(F.col("count") > MOST_JOINED_PAYMENTS).select(*PAIR_KEYS)


def _flag_skewed_pairs(
    df: DataFrame, frequent_pairs: DataFrame, spread: PartitionPlan
) -> DataFrame:
    """Add ``is_busy``, which is true if the row's pair is a hot key or appears in ``frequent_pairs``."""
    # Hot keys need no match, so salt them to avoid skew if the lookup join shuffles.
    salted = df.withColumn(
        "salt", F.when(spread.is_hot, F.hash(*df.columns)).otherwise(0)
    )
    flags = frequent_pairs.withColumns({"salt": F.lit(0), "pays_often": F.lit(True)})
    is_skewed = spread.is_hot | F.isnotnull("pays_often")
    return lookup_join(salted, flags, [*PAIR_KEYS, "salt"]).select(
        *df.columns, is_skewed.alias("is_busy")
    )


def _compute_features_by_join(
    pays: DataFrame, events: DataFrame, days: int, spread: PartitionPlan
) -> DataFrame:
    """Compute features for non-skewed pairs. The join and the aggregation share one shuffle by pair."""
    # The ID distinguishes duplicate payments. It is assigned after the shuffle and used only within its task.
    pays_with_id = spread.deal(pays).withColumn(
        "number", F.monotonically_increasing_id()
    )
    partitioned_events = spread.deal(
        events.selectExpr(*_EVENT_DAY_KEYS, "landed_at", "taps > 0 AS is_tap")
    )
    join_condition = F.expr(
        "p.user_id = e.user_id AND p.value_prop = e.value_prop AND e.landed_at < p.landed_at"
        f" AND datediff(pay_date, day) BETWEEN 0 AND {days:d}"
    )
    feature_exprs = {
        "known_views": "count_if(NOT is_tap)",
        "known_taps": "count_if(is_tap)",
        "last_view_day": "max(day) FILTER (WHERE NOT is_tap)",
        "last_tap_day": "max(day) FILTER (WHERE is_tap)",
    }
    return (
        pays_with_id.alias("p")
        .join(partitioned_events.alias("e"), join_condition, "left")
        .groupBy("number", *[f"p.{name}" for name in _PAYMENT_KEYS])
        # Grouping by total would normalize -0.0 to 0.0, so use first() instead.
        .agg(
            F.first("total").alias("total"),
            *[F.expr(expr).alias(name) for name, expr in feature_exprs.items()],
        )
        .select(*pays.columns, *feature_exprs)
    )


def _compute_features_from_daily_summaries(
    pays: DataFrame, events: DataFrame, days: int
) -> DataFrame:
    """Compute features from daily summaries, which scales to pairs of any size."""
    payment_days = materialize(
        _join_daily_summaries(pays, events, days), "payment-days"
    )
    complete_day_counts = payment_days.filter("last_landed < landed_at")
    partial_day_counts = _count_events_before_payment(
        payment_days.filter("last_landed >= landed_at"), events
    )
    features = (
        union_by_name(
            df.select(*_PAYMENT_KEYS, "day", *_COUNT_COLUMNS)
            for df in (complete_day_counts, partial_day_counts)
        )
        .groupBy(*_PAYMENT_KEYS)
        .agg(
            F.expr("sum(views) AS known_views"),
            F.expr("sum(taps) AS known_taps"),
            F.expr("max(day) FILTER (WHERE views > 0) AS last_view_day"),
            F.expr("max(day) FILTER (WHERE taps > 0) AS last_tap_day"),
        )
    )
    return lookup_join(pays, features, _PAYMENT_KEYS).selectExpr(
        *pays.columns,
        "zeroifnull(known_views) AS known_views",
        "zeroifnull(known_taps) AS known_taps",
        "last_view_day",
        "last_tap_day",
    )


def _join_daily_summaries(pays: DataFrame, events: DataFrame, days: int) -> DataFrame:
    """Join each distinct payment to the daily summaries in its window whose first event arrived before it."""
    summaries = events.groupBy(*_EVENT_DAY_KEYS).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS],
        F.expr("min(landed_at) AS first_landed"),
        F.expr("max(landed_at) AS last_landed"),
    )
    # Bucket dates by the window length, so each window overlaps at most two buckets in the range join.
    bucket_sql = f"floor(unix_date({{}}) / {days + 1:d})".format
    window_buckets_sql = f"explode(sequence({bucket_sql(f'pay_date - {days:d}')}, {bucket_sql('pay_date')}))"
    return (
        drop_null_rows(pays, *_PAYMENT_KEYS)
        .select(*_PAYMENT_KEYS)
        .distinct()
        .withColumn("stretch", F.expr(window_buckets_sql))
        .join(
            summaries.withColumn("stretch", F.expr(bucket_sql("day"))),
            [*PAIR_KEYS, "stretch"],
        )
        .filter(
            f"datediff(pay_date, day) BETWEEN 0 AND {days:d} AND first_landed < landed_at"
        )
        .select(*_PAYMENT_KEYS, "day", *_COUNT_COLUMNS, "last_landed")
    )


def _count_events_before_payment(
    payment_days: DataFrame, events: DataFrame
) -> DataFrame:
    """For each payment and day, count that day's events that arrived before the payment."""
    # Materialize so the planner knows whether these days are few enough to broadcast instead of shuffling the events.
    partial_days = materialize(
        payment_days.select(*_EVENT_DAY_KEYS).distinct(), "open-days"
    )
    partial_day_events = lookup_join(events, partial_days, _EVENT_DAY_KEYS, "left_semi")
    arrival_counts = totals_by(
        partial_day_events, [*_EVENT_DAY_KEYS, "landed_at"], _COUNT_COLUMNS
    )
    timeline = union_by_name(
        [payment_days.select(*_PAYMENT_KEYS, "day"), arrival_counts]
    ).withColumn("is_event", F.isnull("pay_date"))
    # Payments sort first on timestamp ties, so an event must arrive strictly earlier to count.
    arrival_series = Series(
        _EVENT_DAY_KEYS,
        ("landed_at", "is_event", "pay_date"),
        time_bucket_index("landed_at", timedelta(minutes=1)),
    )
    return (
        arrival_series.running(
            timeline, "sum", {f"landed_{name}": F.col(name) for name in _COUNT_COLUMNS}
        )
        .filter("NOT is_event")
        .selectExpr(
            *_PAYMENT_KEYS,
            "day",
            *[f"landed_{name} AS {name}" for name in _COUNT_COLUMNS],
        )
    )
