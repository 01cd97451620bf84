"""Date arithmetic that does not depend on the session time zone. Weeks run Monday to Sunday."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp, as a date."""
    return F.trunc(day, "WEEK")


def date_literal(day: date, plus_days: int = 0) -> Column:
    """Build a date literal. The offset is added in Spark, which unlike Python supports years after 9999."""
    return F.expr(f"date_add(DATE '{day.isoformat()}', {plus_days:d})")


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_literal(datetime(1970, 1, 1)) + F.unix_micros(timestamp) * F.lit(
        timedelta(microseconds=1)
    )


def time_bucket_index(timestamp_column: str, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing each value of a ``TIMESTAMP_NTZ`` column."""
    elapsed = F.col(timestamp_column) - timestamp_literal(datetime.min)
    return F.floor(elapsed.cast("bigint") / bucket_size.total_seconds())
