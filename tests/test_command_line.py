"""End-to-end CLI tests, from input files to exit codes. The invalid files are synthetic test data."""

import os
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_matches_sql, assert_same_rows, read_json_reports
from tests.odd_tables import write_tables
from tests.rows import (
    PAYS_HEADER,
    make_arrow_table,
    event,
    make_event_line,
    monday,
    write_delivery,
)
from weekfeat.cli import main
from weekfeat.features.sql import (
    BACKFILLED_FEATURES,
    FEATURES_AT_CUTOFF,
    LAST_WEEK_PRINTS,
)
from weekfeat.history.policy import REQUIRED_CHECKS
from weekfeat.history.queries import history_quality_gate
from weekfeat.quality.queries import resent_files
from weekfeat.sources import files
from weekfeat.sources.exports import get_published_export
from weekfeat.sources.tables import read_table
from weekfeat.streaming.sql import DAILY_TOTALS
from weekfeat.streaming.tap_match import PrintTapMatch
from weekfeat.streaming.totals import DailyTotals

EXPECTED_FEATURES = [(monday(0), 0, "loans", 1, 1, 1, True, 1, 2)]
INVALID_PAYS = [PAYS_HEADER, "2024-12-02,lots,1,loans"]


@pytest.fixture
def weekfeat(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temp directory and returns the exit code."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_run_exports_only_valid_deliveries(weekfeat, tmp_path):
    write_delivery(tmp_path / "raw" / "sound")
    write_delivery(
        tmp_path / "raw" / "faulty",
        pays=INVALID_PAYS,
        prints=[make_event_line(monday(5))],
    )
    assert weekfeat("run --input @raw --output @out --reports @reports") == 0
    assert_same_rows(
        pq.read_table(tmp_path / "out" / "final.parquet"), EXPECTED_FEATURES
    )
    (rejection,) = read_json_reports(tmp_path / "reports", "rejections")
    assert (
        rejection["delivery_id"].endswith("/faulty")
        and rejection["failed_dataset"] == "pays"
    )

    assert weekfeat("run --input @raw/faulty --output @out --reports @reports") == 1
    assert_same_rows(
        pq.read_table(tmp_path / "out" / "final.parquet"), EXPECTED_FEATURES
    )
    assert len(read_json_reports(tmp_path / "reports", "rejections")) == 2


def test_run_and_export_fail_on_missing_input(weekfeat, tmp_path):
    assert weekfeat("run --input @nowhere --output @out --reports @reports") == 1
    assert weekfeat("export --weeks @nowhere --output @out") == 1
    assert not (tmp_path / "out").exists()


def test_check_and_load_handle_invalid_delivery(weekfeat, tmp_path, caplog):
    write_delivery(tmp_path / "raw", pays=INVALID_PAYS)
    assert weekfeat("check --input @raw --reports @reports") == 1
    assert "pays failed with raw_schema_error" in caplog.text
    assert (
        weekfeat("load --input @raw --output @out --reports @reports --all-or-nothing")
        == 1
    )
    assert not (tmp_path / "out").exists()
    assert weekfeat("load --input @raw --output @out --reports @reports --lenient") == 0
    assert_same_rows(
        pq.read_table(tmp_path / "out" / "pays", columns=["pay_date", "total"]),
        [(monday(0), None)],
    )


def test_explore_skips_quality_checks(weekfeat, tmp_path):
    write_delivery(tmp_path / "raw", pays=INVALID_PAYS, taps=None)
    assert weekfeat("explore --input @raw --output @out --run-date 2024-12-09") == 0
    exported = pq.read_table(tmp_path / "out" / "2024-12-09.parquet")
    assert_same_rows(
        exported, [(monday(0), 0, "loans", 1, 1, 0, False, 1, 0, monday(1))]
    )


def test_explore_fails_on_truncated_file(weekfeat, tmp_path, monkeypatch, caplog):
    write_delivery(tmp_path / "raw", prints=[make_event_line()] * 5)
    list_files = files._list_files

    def truncate_after_listing(scan):
        listing = list_files(scan)
        write_delivery(tmp_path / "raw")
        return listing

    monkeypatch.setattr(files, "_list_files", truncate_after_listing)
    assert weekfeat("explore --input @raw --output @out") == 1
    assert "of its prints, only" in caplog.text and not (tmp_path / "out").exists()


def test_recurring_stages_run_as_separate_commands(spark, weekfeat, tmp_path):
    write_delivery(tmp_path / "raw")
    options = "--run-id monday --input @raw --staging @staging --output @out"
    assert [
        weekfeat(f"recurring {stage} {options}")
        for stage in ("export", "load", "export")
    ] == [1, 0, 0]
    assert_same_rows(
        get_published_export(spark, f"{tmp_path}/out").read_csv(spark),
        EXPECTED_FEATURES,
    )


def test_archived_deliveries_are_queryable_as_tables(spark, weekfeat, tmp_path):
    arrivals = {
        "first": datetime(2024, 12, 9, 6),
        "again": datetime(2024, 12, 10),
        "faulty": datetime(2024, 12, 16),
    }
    for name, landed_at in arrivals.items():
        overrides = (
            {"pays": INVALID_PAYS, "taps": None, "prints": None}
            if name == "faulty"
            else {}
        )
        delivery_dir = write_delivery(tmp_path / "raw" / "feed" / name, **overrides)
        for file in os.scandir(delivery_dir):
            os.utime(file, (0, landed_at.replace(tzinfo=UTC).timestamp()))
    assert weekfeat("archive --input @raw --output @tables --reports @reports") == 0

    tables_dir = f"{tmp_path}/tables"
    first_ts, resent_ts, invalid_ts = arrivals.values()
    assert_same_rows(
        read_table(spark, tables_dir, "prints"),
        [event(monday(0), landed=ts) for ts in (first_ts, resent_ts)],
    )
    assert_same_rows(
        resent_files(spark, tables_dir).select("dataset"),
        [("pays",), ("taps",), ("prints",)],
    )
    assert_same_rows(
        history_quality_gate(spark, tables_dir).select(
            "run_ts", "failed", "last_good_ts"
        ),
        [
            (first_ts, [], first_ts),
            (resent_ts, [], resent_ts),
            (invalid_ts, ["pays/raw"], resent_ts),
        ],
    )


def test_export_applies_cutoff_to_staged_weeks(spark, weekfeat, odd_dir, tmp_path):
    assert weekfeat(f"stage --tables {odd_dir} --output @weeks") == 0
    assert weekfeat("export --weeks @weeks --output @out --cutoff 2024-12-11") == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out/final.parquet"), odd_dir, FEATURES_AT_CUTOFF
    )


def test_backfill_writes_week_containing_given_date(spark, weekfeat, odd_dir, tmp_path):
    assert weekfeat(f"backfill --tables {odd_dir} --output @out --week 2024-12-11") == 0
    expected_sql = f"SELECT * EXCLUDE (week_start) FROM ({BACKFILLED_FEATURES}) WHERE week_start = '2024-12-09'"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out").drop("week_start"), odd_dir, expected_sql
    )


def test_gate_exit_code_reflects_quality_checks(weekfeat, tmp_path):
    reports = [
        (
            10 * feed_id + i,
            feed_id,
            datetime(2024, 3, 4, 6),
            *check,
            0,
            [],
            [],
            [],
            [],
            None,
            feed_id == 1,
        )
        for feed_id in (1, 2)
        for i, check in enumerate(REQUIRED_CHECKS)
    ]
    write_tables(tmp_path / "tables", {"report_history": reports})
    assert [
        weekfeat(f"gate --tables @tables --feed-id {feed_id} --run-ts 2024-03-04T06:00")
        for feed_id in (1, 2)
    ] == [0, 1]


def test_refresh_tolerates_missing_source_directories(spark, weekfeat, tmp_path):
    pq.write_to_dataset(
        make_arrow_table("prints", [event(monday(0))]),
        tmp_path / "inbox" / "prints.parquet",
    )
    assert weekfeat("refresh daily-totals --inbox @inbox --output @job") == 0
    totals_df = DailyTotals(spark, f"{tmp_path}/inbox", f"{tmp_path}/job").totals.read()
    assert_same_rows(totals_df, [(monday(0), 1, "loans", 1, 0, 0, 0)])


def test_tap_match_close_labels_pending_prints(spark, weekfeat, tmp_path):
    pq.write_to_dataset(
        make_arrow_table("prints", [event(monday(0))]),
        tmp_path / "inbox" / "prints.parquet",
    )
    assert weekfeat("refresh tap-match --inbox @inbox --output @job --close") == 0
    labelled_df = PrintTapMatch(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/job"
    ).labelled.read()
    assert_same_rows(labelled_df.select("day", "clicked"), [(monday(0), False)])


def test_replay_rejects_second_run(spark, weekfeat, odd_dir, tmp_path):
    command = f"replay daily-totals --tables {odd_dir} --inbox @inbox --output @job"
    assert [weekfeat(command), weekfeat(command)] == [0, 1]
    assert_matches_sql(
        DailyTotals(spark, f"{tmp_path}/inbox", f"{tmp_path}/job").totals.read(),
        odd_dir,
        DAILY_TOTALS,
    )


def test_trained_model_scores_requested_week(weekfeat, odd_dir, tmp_path):
    assert weekfeat(f"train click --tables {odd_dir} --output @model") == 0
    assert (
        weekfeat(
            f"score click --tables {odd_dir} --model @model --output @scores --week 2024-12-11"
        )
        == 0
    )
    days = set(pq.read_table(tmp_path / "scores")["day"].to_pylist())
    assert (min(days), max(days)) == (monday(1), monday(1, 6))


def test_query_runs_by_name(spark, weekfeat, odd_dir, tmp_path):
    assert weekfeat(f"query last_week_prints --tables {odd_dir} --output @out") == 0
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/out"), odd_dir, LAST_WEEK_PRINTS)
