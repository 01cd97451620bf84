"""Estimate each category's expected payment range by iterative sigma clipping on a log scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.operators.activity import filter_datasets
from weekfeat.operators.joins import drop_null_rows, lookup_join
from weekfeat.session import materialize

_TOLERANCE = 1e-9


def fit_spend_ranges(
    activity: DataFrame, sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Return each category's range (``low``, ``high``) and its counts of ``kept`` and ``dropped`` payments.

    Each pass permanently drops the positive totals whose logarithm is more than ``sigmas`` standard deviations
    from the mean of the remaining ones. The inliers always form an interval, so a pass stores only one row per
    category. It reads each distinct total once, regardless of how many payments share it.
    """
    if max_passes < 1:
        raise ValueError("at least one pass is needed")
    pays = drop_null_rows(filter_datasets(activity, "pays"), "value_prop").filter(
        "total > 0 AND total < double('inf')"
    )
    distinct_totals = pays.groupBy("value_prop", "total").agg(
        F.expr("count(*) AS copies"), F.expr("ln(total) AS x")
    )
    amounts = materialize(distinct_totals, "amounts")
    initial_bounds = amounts.groupBy("value_prop").agg(
        F.expr("sum(copies) AS payments"),
        F.expr("max_by(x, copies) AS pivot"),
        F.expr("min(x) AS lowest"),
        F.expr("max(x) AS highest"),
    )
    bounds = materialize(initial_bounds, "spend-ranges")
    for _ in range(max_passes):
        bounds = materialize(
            _sigma_clip(_filter_inliers(amounts, bounds), sigmas), "spend-ranges"
        )
        if bounds.filter("drops").isEmpty():
            break
    return (
        _filter_inliers(amounts, bounds)
        .groupBy("value_prop", "payments", "low", "high")
        .agg(F.expr("sum(copies) AS kept"))
        .selectExpr("value_prop", "kept", "payments - kept AS dropped", "low", "high")
    )


def _filter_inliers(amounts: DataFrame, bounds: DataFrame) -> DataFrame:
    return lookup_join(amounts, bounds, ["value_prop"], "inner").filter(
        "x BETWEEN lowest AND highest"
    )


def _sigma_clip(inliers: DataFrame, sigmas: float) -> DataFrame:
    # Compute moments around the category's mode to avoid catastrophic cancellation when the variance is small.
    moments = inliers.groupBy("value_prop", "payments", "lowest", "highest").agg(
        F.expr("sum(copies * (x - pivot)) / sum(copies) AS shift"),
        F.expr("sum(copies * (x - pivot) * (x - pivot)) / sum(copies) AS square"),
        F.expr("max(pivot) AS origin"),
        F.expr("max_by(x, copies) AS commonest"),
        F.expr("min(total) AS least_total"),
        F.expr("max(total) AS greatest_total"),
    )
    half_width = F.expr("sqrt(greatest(square - shift * shift, 0))") * sigmas
    stats = moments.withColumns(
        {
            "mean": F.expr("origin + shift"),
            "spread": half_width,
            "reach": half_width + _TOLERANCE,
        }
    )
    return stats.selectExpr(
        "value_prop",
        "payments",
        "commonest AS pivot",
        "greatest(lowest, mean - reach) AS lowest",
        "least(highest, mean + reach) AS highest",
        "ln(least_total) < mean - reach OR ln(greatest_total) > mean + reach AS drops",
        "IF(least_total = greatest_total, least_total, exp(mean - spread)) AS low",
        "IF(least_total = greatest_total, least_total, exp(mean + spread)) AS high",
    )
