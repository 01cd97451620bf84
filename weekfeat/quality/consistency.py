"""Consistency checks for rows that are individually valid but violate assumptions the features rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.operators.activity import (
    COUNTS,
    EVENT_COLUMNS,
    PAIR_KEYS,
    filter_datasets,
)
from weekfeat.operators.joins import drop_null_rows, lookup_join
from weekfeat.operators.spread import aggregate_colocated
from weekfeat.operators.trailing import day_range_window, sum_measures, totals_by
from weekfeat.session import materialize


def find_duplicate_prints(activity: DataFrame) -> DataFrame:
    """Find each day, user and category with more than one print, and summarize how the duplicates differ."""
    keys = ("day", *PAIR_KEYS)
    prints = drop_null_rows(filter_datasets(activity, "prints"), *keys).withColumn(
        "fingerprint", F.xxhash64(*keys)
    )
    # Duplicate keys are rare, so shuffle only one hash per print, then compare just the prints whose hash repeats.
    duplicate_hashes = materialize(
        prints.groupBy("fingerprint").count().filter("count > 1"), "repeated-keys"
    )
    return (
        prints.join(duplicate_hashes, "fingerprint", "left_semi")
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("count(DISTINCT position) AS positions"),
            F.expr("count(DISTINCT landed_at) AS landings"),
            F.expr("min(landed_at) AS first_landed"),
            F.expr("max(landed_at) AS last_landed"),
        )
        .filter("copies > 1")
    )


def find_unmatched_taps(activity: DataFrame) -> DataFrame:
    """Find taps with no print that matches on all four event columns, with the most likely cause in ``finding``."""
    df = drop_null_rows(filter_datasets(activity, "prints", "taps"), "day", *PAIR_KEYS)
    event_counts = aggregate_colocated(
        df, PAIR_KEYS, EVENT_COLUMNS, sum_measures(["views", "taps"])
    )
    days_since_print = F.datediff(
        "day",
        F.expr("max(IF(views > 0, day, NULL))").over(
            day_range_window(PAIR_KEYS, "day", -1, 0)
        ),
    )
    unmatched = event_counts.withColumn("days_since_print", days_since_print).filter(
        "views = 0"
    )
    has_null_key = " OR ".join(f"{name} IS NULL" for name in EVENT_COLUMNS)
    finding_expr = f"""CASE
        WHEN {has_null_key} THEN 'incomplete'
        WHEN days_since_print = 0 THEN 'other_position'
        WHEN days_since_print = 1 THEN 'previous_day'
        ELSE 'no_print' END"""
    return (
        lookup_join(
            filter_datasets(activity, "taps").select(*EVENT_COLUMNS),
            unmatched,
            EVENT_COLUMNS,
        )
        .filter(f"{has_null_key} OR views = 0")
        .selectExpr(*EVENT_COLUMNS, f"{finding_expr} AS finding")
    )


def find_category_variants(activity: DataFrame) -> DataFrame:
    """Find categories that differ only in case or surrounding spaces, with the most frequent spelling in ``usual``."""
    spelling_counts = totals_by(
        drop_null_rows(activity, "value_prop"), ["value_prop"], COUNTS
    ).withColumn("folded", F.expr("lower(trim(value_prop))"))
    canonical_spellings = (
        spelling_counts.groupBy("folded")
        .agg(
            F.expr("count(*) AS variants"),
            F.expr(
                "min(struct(-(views + taps + payments), value_prop)).value_prop AS usual"
            ),
        )
        .filter("variants > 1")
    )
    return lookup_join(
        spelling_counts, canonical_spellings, ["folded"], "inner"
    ).selectExpr(
        "value_prop",
        "folded",
        "usual",
        "views AS print_rows",
        "taps AS tap_rows",
        "payments AS pay_rows",
    )
