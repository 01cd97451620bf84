"""Boundary tests for report queries, using small inputs and hand-computed expected results."""

from datetime import datetime, time, timedelta

import pytest

from tests.helpers import assert_same_rows
from tests.odd_tables import write_tables
from tests.rows import event, monday, make_payment
from weekfeat.analytics import queries as analytics
from weekfeat.features.queries import late_row_restatement
from weekfeat.history import queries as history
from weekfeat.quality.queries import taps_without_print


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def midnight_of(week, plus_days=0):
    return datetime.combine(monday(week, plus_days), time())


def report(week, row_count=0, columns=(), error=None, ok=True, stage="raw"):
    return (
        1,
        midnight_of(week),
        "pays",
        stage,
        row_count,
        columns,
        [],
        [],
        [],
        error,
        ok,
    )


def with_report_ids(*reports):
    return [(report_id, *values) for report_id, values in enumerate(reports)]


def test_row_landing_at_monday_midnight_restates_that_week(run):
    early_ts = midnight_of(0)
    just_before_cutoff = midnight_of(3) - timedelta(microseconds=1)
    prints = [event(monday(3, 6), user, landed=midnight_of(4)) for user in (1, 2, 3)]
    pays = [
        make_payment(monday(0), 1.5, user=1, landed=just_before_cutoff),
        make_payment(monday(2, 6), 2.25, user=1, landed=midnight_of(3)),
        make_payment(monday(0), user=2, landed=just_before_cutoff),
        make_payment(monday(0, -1), user=3, landed=midnight_of(3)),
        make_payment(monday(3), user=3, landed=midnight_of(3)),
    ]
    restated_df = run(
        late_row_restatement,
        prints=prints,
        taps=[event(monday(1), landed=early_ts)] * 2,
        pays=pays,
    )
    assert_same_rows(
        restated_df, [(monday(3), 1, "loans", 0, 2, 1, 1.5, 0, 2, 2, 3.75)]
    )


def test_attribution_prefers_last_tap_within_21_days_over_prints(run):
    pay_date = monday(3)
    prints = [
        event(pay_date, 1),
        event(pay_date, 2),
        event(monday(2), 2),
        event(monday(3, 1), 3),
        event(pay_date, None),
    ]
    taps = [event(monday(0), 1), event(monday(0, -1), 2)]
    pays = [
        make_payment(pay_date, 1.25, 1),
        make_payment(pay_date, 1.25, 1),
        make_payment(pay_date, None, 2),
        make_payment(pay_date, 4.0, 3),
        make_payment(pay_date, -1.0, None),
    ]
    assert_same_rows(
        run(
            analytics.payment_attribution,
            prints=prints,
            taps=taps,
            pays=[*pays, make_payment(pay_date, 8.0, category=None)],
        ),
        [
            ("loans", "tap", 21, 2, 2.5),
            ("loans", "view", 0, 1, 0),
            ("loans", "none", None, 2, 3),
            (None, "none", None, 1, 8),
        ],
    )


@pytest.mark.parametrize(
    "other_users", [0, 20_000], ids=["as hot pairs", "as ordinary pairs"]
)
def test_duplicate_null_date_and_null_key_payments_are_each_attributed_once(
    run, other_users
):
    pay_date = monday(4)
    other_user_prints = [event(pay_date, 10 + user) for user in range(other_users)]
    prints = [
        event(monday(1)),
        event(None),
        event(pay_date, None),
        event(pay_date, category=None),
        event(pay_date, category=""),
    ]
    taps = [
        event(monday(1, -1)),
        event(monday(4, 1)),
        event(None),
        event(pay_date, None),
    ]
    pays = [
        make_payment(pay_date, 1.25),
        make_payment(pay_date, float("nan")),
        make_payment(pay_date, 1e30),
        make_payment(None, 2.0),
        make_payment(pay_date, 4.0, user=None),
        make_payment(pay_date, 8.0, category=None),
        make_payment(pay_date, None, category=""),
    ]
    assert_same_rows(
        run(
            analytics.payment_attribution,
            prints=prints * 2 + other_user_prints,
            taps=taps * 2,
            pays=pays * 2,
        ),
        [
            ("loans", "view", 21, 6, 2.5),
            ("loans", "none", None, 4, 12),
            (None, "none", None, 2, 16),
            ("", "view", 0, 2, 0),
        ],
    )


def test_funnel_requires_stages_in_same_week_and_category(run):
    sunday, week_start = monday(0, 6), monday(0)
    prints = [
        event(sunday, 1),
        event(week_start, 2),
        event(week_start, 2, "cards"),
        event(sunday, 3),
        event(week_start, None),
    ]
    taps = [
        event(week_start, 1),
        event(week_start, 2),
        event(monday(1), 3),
        event(week_start, 4),
    ]
    pays = [
        make_payment(week_start, None, 1),
        make_payment(week_start, user=2, category="cards"),
        make_payment(week_start, user=3),
        make_payment(week_start, user=4),
    ]
    assert_same_rows(
        run(analytics.weekly_funnel, prints=prints, taps=taps, pays=pays),
        [
            (week_start, "loans", 3, 2, 1),
            (week_start, "cards", 1, 0, 0),
            (week_start, None, 3, 2, 1),
        ],
    )


def test_prior_views_cover_three_full_weeks_and_are_capped_at_ten(run):
    prints = [event(monday(0))] * 11 + [
        event(monday(0, 6)),
        event(monday(3, 6)),
        event(monday(4)),
    ]
    assert_same_rows(
        run(
            analytics.click_rate_by_prior_views,
            prints=prints,
            taps=[event(monday(0))],
            pays=[make_payment(monday(3))],
        ),
        [
            (0, False, False, 2, 1, 0.5),
            (10, True, False, 1, 0, 0.0),
            (1, False, True, 1, 0, 0.0),
        ],
    )


def test_unmatched_tap_gets_first_applicable_finding(run):
    findings = [
        (monday(0, 1), 3, "other_position"),
        (monday(0, 2), 0, "previous_day"),
        (monday(0, 2), 0, "previous_day"),
        (monday(0, 3), 0, "no_print"),
        (monday(0, -1), 0, "no_print"),
        (monday(0), None, "incomplete"),
    ]
    prints = [
        event(monday(0)),
        event(monday(0), position=None),
        event(monday(0, 1)),
        event(monday(0, 1)),
    ]
    taps = [
        event(monday(0)),
        *(event(day, position=position) for day, position, _ in findings),
    ]
    assert_same_rows(
        run(taps_without_print, prints=prints, taps=taps).select(
            "day", "position", "finding"
        ),
        findings,
    )


def test_column_lifetime_spans_gaps_and_read_errors_but_ends_at_empty_file(run):
    reports = with_report_ids(
        report(0, columns=["gone"]),
        report(0, columns=["a", "b", "a", None]),
        report(1, error="absent"),
        report(1, stage="flat"),
        report(30, columns=["a"]),
        report(31, columns=["b", "a"]),
        report(60, columns=None),
        report(90, columns=["a"]),
    )
    assert_same_rows(
        run(history.column_lifetimes, report_history=reports).drop(
            "feed_id", "dataset"
        ),
        [
            ("a", midnight_of(0), midnight_of(60), 3),
            ("a", midnight_of(90), None, 1),
            ("b", midnight_of(0), midnight_of(30), 1),
            ("b", midnight_of(31), midnight_of(60), 1),
        ],
    )


def test_row_count_alert_requires_four_prior_runs_and_more_than_twofold_change(run):
    # The medians of the prior runs, from the fifth run on, are 25, 30, 25, 30, 25 and, once the first run leaves the window, 40.
    row_counts = [10, 20, 30, 900, 50, 15, 51, 14, 50, 19]
    reports = [
        report(3 * index, row_count) for index, row_count in enumerate(row_counts)
    ] + [report(1, None), report(2, error="x")]
    alerts_df = run(history.row_count_alerts, report_history=with_report_ids(*reports))
    assert_same_rows(
        alerts_df.select("row_count", "usual_rows", "alert"),
        [(51, 25.0, "surge"), (14, 30.0, "drop"), (19, 40.0, "drop")],
    )


def test_only_passing_report_ends_failure_streak(run):
    reports = with_report_ids(
        report(0, ok=False),
        report(20),
        report(20, ok=False, error="absent"),
        report(21, ok=False),
        report(21, stage="flat"),
        report(50),
        report(51, ok=False),
    )
    assert_same_rows(
        run(history.failure_streaks, report_history=reports).drop("feed_id", "dataset"),
        [
            ("raw", midnight_of(0), midnight_of(21), midnight_of(50), 3, 1),
            ("raw", midnight_of(51), midnight_of(51), None, 1, 0),
        ],
    )
