"""Recommend categories from each user's interaction history, smoothed with a global popularity prior."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekfeat.analytics.engagement import CAROUSEL_SLOTS
from weekfeat.functions.columns import explode_settings
from weekfeat.operators.activity import PAIR_KEYS, filter_datasets
from weekfeat.operators.joins import drop_null_rows, lookup_join
from weekfeat.operators.weeks import before_week
from weekfeat.session import materialize


def recommend(
    activity: DataFrame,
    monday: date | None,
    top_k: int = CAROUSEL_SLOTS,
    prior_days: float = 2.0,
) -> DataFrame:
    """Return the ``top_k`` categories for each user with a tap or payment before ``monday``.

    The score is the number of days on which the user tapped or paid for the category, plus a prior that is
    ``prior_days`` for the category with the most users and proportionally less for the others. A category that is
    new to a user can only rank if it is among the most popular, which avoids a full user-category cross join.
    """
    interactions = drop_null_rows(
        filter_datasets(activity, "taps", "pays"), *PAIR_KEYS
    ).filter(before_week(monday))
    affinities = materialize(
        interactions.groupBy(*PAIR_KEYS).agg(F.expr("count(DISTINCT day) AS days")),
        "tastes",
    )
    popularity = materialize(
        affinities.groupBy("value_prop").agg(F.expr("count(*) AS users")), "popularity"
    )
    most_popular = popularity.orderBy(F.desc("users"), "value_prop").take(top_k)
    prior_scale = prior_days / most_popular[0].users if most_popular else 0.0
    popular_expr = explode_settings(
        [{**row.asDict(), "days": 0} for row in most_popular],
        "value_prop string, users long, days long",
    )
    popular_candidates = (
        affinities.select("user_id").distinct().select("*", popular_expr)
    )
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "value_prop")
    return (
        lookup_join(affinities, popularity, ["value_prop"])
        .unionByName(popular_candidates)
        .groupBy(*PAIR_KEYS)
        .agg(F.max(F.col("days") + F.col("users") * prior_scale).alias("score"))
        .select(
            "user_id",
            F.row_number().over(rank_window).alias("place"),
            "value_prop",
            "score",
        )
        .filter(f"place <= {top_k:d}")
    )
