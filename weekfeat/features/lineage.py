"""Trace exported features back to their source deliveries and line numbers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.features.table import get_latest_prints
from weekfeat.functions import money
from weekfeat.operators.activity import PAIR_KEYS, filter_datasets
from weekfeat.operators.joins import drop_null_rows, lookup_join
from weekfeat.operators.weeks import in_dataset_history, weeks_by_dataset
from weekfeat.session import materialize
from weekfeat.sources.exports import write_tables


def build_feature_lineage(activity: DataFrame) -> DataFrame:
    """Return the count, line range and spend of history records per feature table pair, source and delivery.

    ``activity`` must include ``delivery_id`` and ``line_no``. Counts and spend sum across deliveries to the pair's features.
    """
    weeks = weeks_by_dataset(activity)
    printed_pairs = (
        get_latest_prints(filter_datasets(activity, "prints"), weeks)
        .select(*PAIR_KEYS)
        .distinct()
    )
    delivery_totals = (
        drop_null_rows(activity.filter(in_dataset_history(weeks)), *PAIR_KEYS)
        .groupBy(*PAIR_KEYS, "dataset", "delivery_id")
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("min(line_no) AS first_line"),
            F.expr("max(line_no) AS last_line"),
            money.to_sum_type(F.sum("spend")).alias("spend"),
        )
    )
    return lookup_join(delivery_totals, printed_pairs, PAIR_KEYS, "left_semi")


@dataclass(frozen=True)
class LineageStore:
    """Lineage stored in two sort orders, so lookups by pair or delivery skip files outside their key range."""

    by_pair: DataFrame
    by_delivery: DataFrame

    @classmethod
    def write(cls, lineage: DataFrame, location: str) -> LineageStore:
        """Write new ``by_pair`` and ``by_delivery`` tables, range-partitioned on the full sort key to split hot keys."""
        lineage = materialize(lineage, "lineage")
        sort_keys = {
            "by_pair": (*PAIR_KEYS, "delivery_id"),
            "by_delivery": ("delivery_id", *PAIR_KEYS),
        }
        tables = {name: lineage.orderBy(*keys) for name, keys in sort_keys.items()}
        return cls(**write_tables(tables, location))

    def of_pair(self, user_id: int, value_prop: str) -> DataFrame:
        """Return the lineage of one user's features in a category."""
        return self.by_pair.filter(
            (F.col("user_id") == user_id) & (F.col("value_prop") == value_prop)
        )

    def of_delivery(self, delivery_id: int | str) -> DataFrame:
        """Return the lineage rows showing which features a delivery contributed to."""
        return self.by_delivery.filter(F.col("delivery_id") == delivery_id)
