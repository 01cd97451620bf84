"""Segment users by engagement."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.operators.activity import MEASURES, activity_totals, last_print_week
from weekfeat.operators.joins import drop_null_rows
from weekfeat.operators.weeks import in_weeks_before
from weekfeat.session import materialize


def segment_users(activity: DataFrame, n_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each user's measures for the weeks before the latest print week, with a k-means ``segment``.

    Clustering uses log-scaled measures. Segments are numbered from the least to the most engaged.
    """
    history = drop_null_rows(
        activity.filter(in_weeks_before(last_print_week(activity))), "user_id"
    )
    user_totals = materialize(activity_totals(history, ["user_id"]), "user-totals")
    if user_totals.isEmpty():
        return user_totals.withColumn("segment", F.lit(0))
    log_measures = F.array(
        *[F.expr(f"log1p(greatest(double({name}), 0))") for name in MEASURES]
    )
    user_features = user_totals.withColumn("features", array_to_vector(log_measures))
    # The default block solver fails if there are fewer distinct points than segments.
    model = KMeans(k=n_segments, seed=seed, maxIter=40, tol=5e-3, solver="row").fit(
        user_features
    )
    centroids = model.clusterCenters()
    clusters_by_engagement = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    segment = F.array_position(F.lit(clusters_by_engagement), F.col("prediction")) - 1
    return model.transform(user_features).select(
        *user_totals.columns, segment.cast("int").alias("segment")
    )
