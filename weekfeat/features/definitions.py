"""Compare the published and aligned definitions of the feature table.

The published table uses each source's own history weeks and flags any earlier tap. The aligned table uses
the same calendar weeks for all sources and flags whether the print itself was clicked. The comparison shows
how many inputs would change when migrating a model from one table to the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.features.table import (
    PUBLISHED_NAMES,
    TAPPED_FLAG,
    aligned_feature_table,
    with_history,
)
from weekfeat.operators.activity import PAIR_KEYS
from weekfeat.operators.weeks import HISTORY_WEEKS, filter_dataset_history

# Maps each published feature to the corresponding column in the aligned table.
_ALIGNED_COLUMN_MAP = {
    **{name: name for name in PUBLISHED_NAMES.values()},
    TAPPED_FLAG: "clicked",
}


def compare_definitions(activity: DataFrame, length: int = HISTORY_WEEKS) -> DataFrame:
    """Return the latest week's print count, mismatch count and mean in each table, per ``feature``."""
    aligned = aligned_feature_table(activity, length).select(
        *PAIR_KEYS,
        *[
            F.col(aligned_name).alias(f"aligned_{name}")
            for name, aligned_name in _ALIGNED_COLUMN_MAP.items()
        ],
    )
    joined = with_history(aligned, filter_dataset_history(activity, length=length))
    comparisons = [
        F.struct(
            F.lit(name).alias("feature"),
            F.expr("count(*) AS prints"),
            F.expr(f"count_if({name} != aligned_{name}) AS differing"),
            F.expr(f"avg(double({name})) AS published_mean"),
            F.expr(f"avg(double(aligned_{name})) AS aligned_mean"),
        )
        for name in _ALIGNED_COLUMN_MAP
    ]
    return joined.agg(F.array(*comparisons).alias("features")).select(
        F.inline("features")
    )
