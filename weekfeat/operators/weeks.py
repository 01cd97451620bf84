"""Filter rows by calendar week, relative to the latest week in the data.

The weeks are collected first, by a job that reads only the date column and returns a few dates.
The filter is then a constant date range, which Spark pushes down to the file scan.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from weekfeat.functions.columns import quoted
from weekfeat.functions.dates import date_literal, week_start
from weekfeat.operators.joins import lookup_join
from weekfeat.specs import DATASETS

HISTORY_WEEKS = 3


@dataclass(frozen=True)
class Weeks:
    """The Mondays of a source's latest non-empty weeks, ascending. ``None`` represents null dates and sorts first."""

    entries: tuple[date | None, ...] = ()

    @classmethod
    def of(cls, entries: Iterable[date | None], length: int = HISTORY_WEEKS) -> Weeks:
        """Build from the latest distinct entries needed for a history of ``length`` weeks."""
        sorted_entries = sorted(
            set(entries), key=lambda monday: (monday is not None, monday)
        )
        return cls(tuple(sorted_entries[-length - 1 :]))

    @property
    def last(self) -> date | None:
        return self.entries[-1] if self.entries else None

    def history(self, length: int = HISTORY_WEEKS) -> list[date]:
        """Return the first ``length`` of the last ``length + 1`` entries, excluding ``None``.

        These are usually the non-empty weeks before the latest one. If a source has at most ``length``
        entries, its history also includes the latest week.
        """
        return [monday for monday in self.entries[-length - 1 :][:length] if monday]


def weeks_by_dataset(
    rows: DataFrame, date_column: str = "day", length: int = HISTORY_WEEKS
) -> dict[str, Weeks]:
    """Collect the latest weeks of each ``dataset``, enough for a history of ``length`` weeks."""
    _require_temporal(rows, date_column)
    # Grouping by dataset index is several times faster than grouping by name.
    dataset_index = F.array_position(F.lit(list(DATASETS)), F.col("dataset")) - 1
    latest_weeks = (
        rows.select(
            dataset_index.alias("source"), week_start(date_column).alias("monday")
        )
        .distinct()
        .groupBy("source")
        .agg(
            F.slice(F.sort_array(F.collect_list("monday"), asc=False), 1, length + 1),
            F.bool_or(F.isnull("monday")),
        )
    )
    weeks = {}
    for index, mondays, has_null_dates in latest_weeks.collect():
        if index not in range(len(DATASETS)):
            raise ValueError(f"the column 'dataset' may only hold {DATASETS}")
        weeks[DATASETS[index]] = Weeks.of(
            [*mondays, None] if has_null_dates else mondays, length
        )
    return dict(sorted(weeks.items()))


def last_monday(rows: DataFrame, date_column: str = "day") -> date | None:
    """Return the Monday of the latest week in the data."""
    _require_temporal(rows, date_column)
    return rows.agg(week_start(F.max(date_column))).collect()[0][0]


def in_week(monday: date | None, date_column: str = "day") -> Column:
    """Return a predicate for the week starting on ``monday``; always false if ``monday`` is ``None``."""
    return _in_span([monday] if monday else [], date_column)


def in_any_week(mondays: Collection[date | None], date_column: str = "day") -> Column:
    """Return a predicate for the given weeks. A ``None`` entry matches null dates."""
    starts = sorted(filter(None, mondays))
    matches = (
        _in_span(starts, date_column)
        & week_start(date_column).isin(*map(date_literal, starts))
        if starts
        else False
    )
    return (F.isnull(date_column) & F.lit(None in mondays)) | matches


def in_weeks_before(
    monday: date | None, length: int = HISTORY_WEEKS, date_column: str = "day"
) -> Column:
    """Return a predicate for the ``length`` calendar weeks before ``monday``, including empty weeks."""
    if monday is None:
        return F.lit(False)
    return _in_range(
        date_column, date_literal(monday, -7 * length), date_literal(monday)
    )


def before_week(monday: date | None, date_column: str = "day") -> Column:
    """Return a predicate for all dates before ``monday``; always false if ``monday`` is ``None``."""
    return F.col(date_column) < date_literal(monday) if monday else F.lit(False)


def in_dataset_history(
    dataset_weeks: Mapping[str, Weeks],
    length: int = HISTORY_WEEKS,
    date_column: str = "day",
) -> Column:
    """Return a predicate for rows in the history weeks of their ``dataset``."""
    return _in_dataset_span(
        {name: weeks.history(length) for name, weeks in dataset_weeks.items()},
        date_column,
    )


def in_dataset_weeks(
    dataset_weeks: Mapping[str, Weeks], date_column: str = "day"
) -> Column:
    """Return a predicate like ``in_dataset_history`` that also includes the latest week."""
    return _in_dataset_span(
        {
            name: list(filter(None, weeks.entries))
            for name, weeks in dataset_weeks.items()
        },
        date_column,
    )


def last_week(rows: DataFrame, date_column: str = "day") -> DataFrame:
    """Filter to the latest week in the data, even if it is incomplete."""
    return rows.filter(in_week(last_monday(rows, date_column), date_column))


def trailing_weeks(
    rows: DataFrame, date_column: str = "day", length: int = HISTORY_WEEKS
) -> DataFrame:
    """Filter to the whole table's history weeks (see ``Weeks.history``). For per-group weeks, use ``recent_weeks``."""
    dates = rows.select(
        F.col(date_column).alias("day"), F.lit(DATASETS[0]).alias("dataset")
    )
    weeks = weeks_by_dataset(dates, length=length).get(DATASETS[0], Weeks())
    return rows.filter(_in_span(weeks.history(length), date_column))


def filter_dataset_history(
    activity: DataFrame, length: int = HISTORY_WEEKS
) -> DataFrame:
    """Filter each dataset in an activity table to its own history weeks, as in ``trailing_weeks``."""
    return activity.filter(
        in_dataset_history(weeks_by_dataset(activity, length=length), length)
    )


def recent_weeks(
    rows: DataFrame,
    date_column: str = "day",
    by: Sequence[str] = (),
    length: int = HISTORY_WEEKS,
) -> DataFrame:
    """Filter each group to its latest week and history weeks. Supports any table and any number of groups.

    Adds ``week_start``, ``is_last`` and ``in_history``, replacing existing columns with those names. Null keys form
    their own group. If ``by`` is empty, the whole table is a single group.
    """
    _require_temporal(rows, date_column)
    packed = rows.select(
        F.struct(F.lit(0), *map(quoted, by)).alias("group"),
        week_start(quoted(date_column)).alias("week_start"),
        F.struct(
            *map(quoted, rows.drop("week_start", "is_last", "in_history").columns)
        ).alias("row"),
    )
    group_window = Window.partitionBy("group")
    week_rank = F.row_number().over(
        group_window.orderBy(F.desc_nulls_last("week_start"))
    )
    in_history = (week_rank > 1) | (F.count("*").over(group_window) <= length)
    weeks = (
        packed.select("group", "week_start")
        .distinct()
        .withColumns({"age": week_rank, "in_history": in_history})
    )
    recent_rows = lookup_join(
        packed,
        weeks.filter(F.col("age") <= length + 1),
        ["group", "week_start"],
        "inner",
    )
    return recent_rows.selectExpr(
        "row.*", "week_start", "age = 1 AS is_last", "in_history"
    )


def filter_up_to(rows: DataFrame, cutoff: date, date_column: str = "day") -> DataFrame:
    """Filter to rows dated on or before ``cutoff``."""
    _require_temporal(rows, date_column)
    return rows.filter(F.col(date_column) < date_literal(cutoff, 1))


def _in_dataset_span(
    mondays_by_dataset: Mapping[str, list[date]], date_column: str
) -> Column:
    condition = F.lit(False)
    for name, mondays in mondays_by_dataset.items():
        condition |= (F.col("dataset") == name) & _in_span(mondays, date_column)
    return condition


def _in_span(mondays: list[date], date_column: str) -> Column:
    if not mondays:
        return F.lit(False)
    return _in_range(
        date_column, date_literal(mondays[0]), date_literal(mondays[-1], 7)
    )


def _in_range(date_column: str, start: Column, end: Column) -> Column:
    day = F.col(date_column)
    return (day >= start) & (day < end)


def _require_temporal(rows: DataFrame, column: str) -> None:
    data_type = rows.schema[column].dataType
    if not isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        raise TypeError(
            f"week column {column!r} must be a date or timestamp, not {data_type.simpleString()}"
        )
