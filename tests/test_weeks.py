"""Tests for selecting the latest week and the history weeks."""

from datetime import datetime

import pytest

from tests.helpers import assert_same_rows, get_executed_plan
from tests.rows import make_activity, event, monday, make_payment, table
from weekfeat.operators.weeks import (
    Weeks,
    last_week,
    filter_dataset_history,
    recent_weeks,
    trailing_weeks,
    filter_up_to,
)
from weekfeat.sources.tables import read_table

# Each case is (weeks present in the input, expected history weeks). None represents rows with a null date.
HISTORY_CASES = [
    ([], []),
    ([None], []),
    ([0], [0]),
    ([0, 1], [0, 1]),
    ([0, 1, 2], [0, 1, 2]),
    ([0, 1, 2, 3], [0, 1, 2]),
    ([0, 1, 2, 3, 4], [1, 2, 3]),
    ([0, 1, 2, 3, 4, 5], [2, 3, 4]),
    ([0, 2, 5, 9, 60], [2, 5, 9]),
    ([None, 0, 1], [0, 1]),
    ([None, 0, 1, 2], [0, 1]),
    ([None, 0, 1, 2, 3], [0, 1, 2]),
]


def collect_sorted_days(df):
    return sorted(row.day for row in df.collect())


@pytest.mark.parametrize(("present", "history"), HISTORY_CASES, ids=str)
def test_history_weeks(spark, present, history):
    days = [
        None if week is None else monday(week, offset)
        for week in present
        for offset in (0, 6)
    ]
    history_df = trailing_weeks(table(spark, "prints", map(event, days)))
    assert collect_sorted_days(history_df) == [
        monday(week, offset) for week in history for offset in (0, 6)
    ]


@pytest.mark.parametrize(
    ("length", "history"), [(1, [4]), (5, [0, 1, 2, 3, 4]), (6, [0, 1, 2, 3, 4, 5])]
)
def test_custom_history_length(length, history):
    assert Weeks.of(map(monday, range(6)), length).history(length) == list(
        map(monday, history)
    )


def test_history_is_selected_per_dataset(spark):
    activity = make_activity(
        spark,
        prints=[event(monday(week)) for week in range(5)],
        pays=[make_payment(monday(week)) for week in (0, 9)],
    )
    actual = {
        (row.dataset, row.day) for row in filter_dataset_history(activity).collect()
    }
    assert actual == {("prints", monday(week)) for week in (1, 2, 3)} | {
        ("pays", monday(0)),
        ("pays", monday(9)),
    }


def test_only_dataset_history_filter_rejects_unknown_datasets(spark):
    refunds_df = spark.sql("SELECT 'refunds' AS dataset, DATE '2024-12-02' AS day")
    assert_same_rows(trailing_weeks(refunds_df), refunds_df)
    with pytest.raises(ValueError, match="may only hold"):
        filter_dataset_history(refunds_df)


def test_recent_weeks_are_selected_per_group_for_any_schema(spark):
    rows, expected = [], []
    for key, (present, history) in zip(
        [*range(len(HISTORY_CASES) - 1), None], HISTORY_CASES, strict=True
    ):
        rows += [
            (key, None if week is None else monday(week, 6), "x", "y")
            for week in present
        ] * 2
        expected_weeks = {*history, *present[-1:]} - {None}
        expected += [
            (key, monday(w, 6), "x", monday(w), w == present[-1], w in history)
            for w in expected_weeks
        ] * 2
    input_df = spark.createDataFrame(
        rows, "group int, `a.day` date, row string, week_start string"
    )
    assert_same_rows(recent_weeks(input_df, "a.day", by=["group"]), expected)
    ungrouped_df = (
        recent_weeks(input_df, "a.day", length=1)
        .select("week_start", "is_last", "in_history")
        .distinct()
    )
    assert_same_rows(
        ungrouped_df, [(monday(9), False, True), (monday(60), True, False)]
    )


def test_last_week_uses_calendar_week_across_year_boundary(spark):
    days = [None, monday(3, 6), monday(4), monday(4, 3), monday(4, 3)]
    assert (
        collect_sorted_days(last_week(table(spark, "prints", map(event, days))))
        == days[2:]
    )


def test_timestamps_are_assigned_to_weeks_by_date(spark):
    timestamps = [
        datetime(2024, 12, 8, 23, 59, 59, 999999),
        datetime(2024, 12, 9),
        datetime(2024, 12, 15, 23, 59),
    ]
    prints_df = table(spark, "prints", [event(None, landed=ts) for ts in timestamps])
    assert (
        sorted(row.landed_at for row in last_week(prints_df, "landed_at").collect())
        == timestamps[1:]
    )
    assert [
        row.landed_at
        for row in filter_up_to(prints_df, monday(0, 6), "landed_at").collect()
    ] == timestamps[:1]


@pytest.mark.parametrize("select", [last_week, trailing_weeks, recent_weeks])
def test_rejects_string_date_column(spark, select):
    with pytest.raises(TypeError, match="must be a date or timestamp"):
        select(spark.sql("SELECT '2024-12-02' AS day"))


@pytest.mark.parametrize("select", [last_week, trailing_weeks])
def test_week_filter_allows_predicate_pushdown_and_column_pruning(
    spark, sample_dir, select
):
    plan = get_executed_plan(
        select(read_table(spark, sample_dir, "prints")).select("user_id")
    )
    assert "GreaterThanOrEqual(day," in plan
    assert "ReadSchema: struct<day:date,user_id:bigint>" in plan
