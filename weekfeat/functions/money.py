"""Monetary arithmetic. Amounts are summed as decimals because a sum of doubles depends on task completion order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
SUM_TYPE = "decimal(28,2)"

_HIGH_UNIT = 10_000_000


def amount(column: str) -> Column:
    """Cast a number to a decimal amount with cent precision, returning null for NaN, infinity or overflow."""
    return F.col(column).try_cast(AMOUNT_TYPE)


def to_sum_type(total: Column | str) -> Column:
    """Cast a sum of amounts to its published type, replacing null with 0."""
    return F.zeroifnull(total).cast(SUM_TYPE)


def whole_units(total: Column | str) -> Column:
    """Truncate a sum of amounts toward zero. Cents are dropped after aggregation, never before."""
    return F.zeroifnull(total).cast("bigint")


def split_amount(name: str) -> dict[str, Column]:
    """Split an amount into two bigints: ``<name>_high`` (tens of millions) and ``<name>_low`` (remainder in cents).

    Summing these is several times faster than summing wide decimals and just as exact. Each can accumulate
    billions of amounts without overflow.
    """
    is_small = f"abs({name}) < {_HIGH_UNIT}"
    return {
        f"{name}_high": F.expr(f"IF({is_small}, 0L, {name} DIV {_HIGH_UNIT})"),
        f"{name}_low": F.expr(
            f"CAST(IF({is_small}, {name}, {name} % {_HIGH_UNIT}) * 100 AS BIGINT)"
        ),
    }


def combine_amount_parts(name: str) -> Column:
    """Reconstruct a decimal total from the summed ``<name>_high`` and ``<name>_low`` columns."""
    total_sql = f"CAST(CAST({name}_high AS DECIMAL(19,0)) * {_HIGH_UNIT} + {name}_low * 0.01BD AS {SUM_TYPE})"
    return F.expr(
        f"IF({name}_high = 0 AND {name}_low = 0, CAST(0 AS {SUM_TYPE}), {total_sql})"
    )
