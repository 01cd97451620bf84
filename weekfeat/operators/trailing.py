"""Totals over a sliding window of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def sum_measures(measures: Sequence[str]) -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in measures]


def totals_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum each measure."""
    return df.groupBy(*keys).agg(*sum_measures(measures))


def day_range_window(
    keys: Sequence[str], period_column: str, start: int, end: int
) -> WindowSpec:
    """Return a per-key range window from ``start`` to ``end`` days, inclusive, relative to ``period_column``."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(period_column))
        .rangeBetween(start, end)
    )


def with_trailing_totals(
    totals: DataFrame,
    keys: Sequence[str],
    period_column: str,
    measures: Sequence[str],
    days: int,
) -> DataFrame:
    """Add ``earlier_<measure>``: the measure's sum over the ``days`` before each row's period, or 0 if there is none.

    Hot keys must be pre-aggregated to one row per period in ``totals``. Each window partition is then bounded
    by the number of calendar periods, regardless of how many events the key has.
    """
    window = day_range_window(keys, period_column, -days, -1)
    return totals.withColumns(
        {f"earlier_{name}": F.zeroifnull(F.sum(name).over(window)) for name in measures}
    )
