"""Test the streaming jobs' incremental refreshes and exactly-once processing across restarts."""

import os
from datetime import date, datetime, time, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    to_tuples,
)
from tests.odd_tables import write_tables
from tests.rows import (
    DEFAULT_LANDED_AT,
    make_arrow_table,
    delivery,
    event,
    make_event_line,
    monday,
    make_payment,
    write_delivery,
)
from weekfeat.history.policy import evaluate_runs
from weekfeat.plans.archive import archive_deliveries
from weekfeat.sources.commits import CommitLog
from weekfeat.sources.files import read_deliveries
from weekfeat.sources.tables import LINE_TABLES
from weekfeat.streaming.delivery_ingest import DeliveryIngest
from weekfeat.streaming.distinct_prints import DistinctPrints
from weekfeat.streaming.feature_refresh import FeatureRefresh
from weekfeat.streaming.replay import replay
from weekfeat.streaming.sql import REFRESHED_FEATURES
from weekfeat.streaming.tap_match import PrintTapMatch
from weekfeat.streaming.totals import DailyTotals, LineQuality


@pytest.fixture
def start(spark, tmp_path):
    return lambda job_cls: job_cls(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")


@pytest.fixture
def refresh_with_stops(monkeypatch):
    """Return a refresh helper that fails a job before, then right after, its first commit, restarting each time."""
    original_commit = CommitLog.commit

    def fail_before_commit(*_):
        raise OSError("the job was stopped")

    def fail_after_commit(*args):
        original_commit(*args)
        monkeypatch.setattr(CommitLog, "commit", fail_before_commit)
        fail_before_commit()

    def refresh(job):
        for failing_commit in (fail_before_commit, fail_after_commit):
            monkeypatch.setattr(CommitLog, "commit", failing_commit)
            with pytest.raises(StreamingQueryException, match="the job was stopped"):
                job.refresh()
        monkeypatch.setattr(CommitLog, "commit", original_commit)
        job.refresh()

    return refresh


def write_to_inbox(job, **tables):
    for name, rows in tables.items():
        pq.write_to_dataset(make_arrow_table(name, rows), job.inbox_of(name))


def at(day, hours=0):
    return datetime.combine(day, time()) + timedelta(hours=hours)


def test_daily_totals_count_late_and_null_date_rows_exactly_once(
    start, refresh_with_stops
):
    job = start(DailyTotals)
    write_to_inbox(job, prints=[event(monday(9)), event(None)])
    write_to_inbox(job, prints=[event(monday(0))], pays=[make_payment(monday(0), 1.25)])
    job.refresh(files_per_batch=1)
    assert job.totals.has(1) and not job.totals.has(2)
    write_to_inbox(job, prints=[event(monday(0)), event(None)], taps=[event(monday(0))])
    refresh_with_stops(job)
    job.refresh()
    assert_same_rows(
        job.totals.read().drop("user_id", "value_prop"),
        [(monday(0), 2, 1, 1, 1.25), (monday(9), 1, 0, 0, 0), (None, 2, 0, 0, 0)],
    )


def test_files_are_processed_regardless_of_modification_time(start):
    job = start(DailyTotals)
    write_to_inbox(job, prints=[event(monday(0))])
    job.refresh()
    restored_path = f"{job.inbox_of('prints')}/restored.parquet"
    pq.write_table(make_arrow_table("prints", [event(monday(0))]), restored_path)
    os.utime(restored_path, (0, 86400))
    job.refresh()
    assert_same_rows(job.totals.read().select("views"), [(2,)])


def test_multi_file_tables_are_streamed_in_place_in_any_order(spark, odd_dir, tmp_path):
    for name in FeatureRefresh.follows:
        arrow_table = pq.read_table(f"{odd_dir}/{name}.parquet")
        pq.write_to_dataset(
            arrow_table,
            tmp_path / f"{name}.parquet",
            max_rows_per_file=300,
            row_group_size=300,
        )
    job = FeatureRefresh(spark, str(tmp_path), f"{tmp_path}/job")
    job.refresh(files_per_batch=1)
    assert job.features.has(2)
    assert_matches_sql(job.features.read(), odd_dir, REFRESHED_FEATURES)


def test_line_counts_accumulate_across_batches(start, refresh_with_stops):
    job = start(LineQuality)
    # The truncated line and the line with invalid types are synthetic test data.
    write_to_inbox(job, print_lines=[(5, 3, make_event_line()), (5, 2, '{"day":')])
    job.refresh()
    assert_same_rows(job.counts.read(), [("prints", 5, 0, 1, 1, 0, 0)])
    files_before = set(job.counts.read().inputFiles())
    write_to_inbox(
        job,
        print_lines=[(5, 1, make_event_line("soon", user="me"))],
        tap_lines=[(5, 1, " ")],
    )
    refresh_with_stops(job)
    assert_same_rows(
        job.counts.read(), [("prints", 5, 0, 2, 1, 1, 1), ("taps", 5, 1, 0, 0, 0, 0)]
    )
    assert files_before and files_before < set(job.counts.read().inputFiles())


def test_feature_refresh_advances_window_and_includes_late_rows(
    start, refresh_with_stops
):
    def read_features():
        return job.features.read().select("day", "cantidad_vistas", "total_pagos")

    job = start(FeatureRefresh)
    write_to_inbox(job, prints=[event(monday(0)), event(monday(1))])
    job.refresh()
    assert_same_rows(read_features(), [(monday(1), 2, 0)])
    write_to_inbox(
        job,
        prints=[event(monday(2)), event(monday(4))],
        pays=[make_payment(monday(2), 0.5)],
    )
    refresh_with_stops(job)
    assert_same_rows(read_features(), [(monday(4), 3, 0)])
    write_to_inbox(
        job,
        prints=[event(monday(3)), event(monday(3)), event(monday(4, 1))],
        pays=[make_payment(monday(1), 0.5)],
    )
    job.refresh()
    assert_same_rows(read_features(), [(monday(4), 4, 1), (monday(4, 1), 4, 1)])
    assert job.totals.partitions() == {str(monday(week)) for week in (1, 2, 3, 4)}


def test_deliveries_are_loaded_or_rejected_exactly_once(start, refresh_with_stops):
    job = start(DeliveryIngest)
    for delivery_id, files in enumerate(
        [delivery(), delivery(taps=[make_event_line("soon")]), delivery()]
    ):
        for name, lines in files.items():
            write_to_inbox(
                job,
                **{
                    LINE_TABLES[name]: [
                        (delivery_id, line_no, line)
                        for line_no, line in enumerate(lines)
                    ]
                },
            )
    write_to_inbox(
        job, deliveries=[(0, 8, DEFAULT_LANDED_AT), (1, 9, DEFAULT_LANDED_AT)]
    )
    refresh_with_stops(job)
    for table in job.records.values():
        assert_same_rows(table.read().select("delivery_id"), [(0,)])
    assert_same_rows(
        job.rejections.read().drop("report"), [(1, "taps", "raw_schema_error")]
    )
    assert_same_rows(
        job.history.read()
        .filter("stage = 'raw'")
        .select("delivery_id", "dataset", "ok"),
        [
            (0, "pays", True),
            (0, "taps", True),
            (0, "prints", True),
            (1, "pays", True),
            (1, "taps", False),
        ],
    )
    assert_same_rows(
        evaluate_runs(job.history.read()).select("feed_id", "proceed"),
        [(8, True), (9, False)],
    )


def test_ingest_prunes_line_partitions_by_landed_hour(spark, tmp_path):
    for name, mtime in {"old": 0, "new": 10**9}.items():
        for file in os.scandir(write_delivery(tmp_path / "raw" / name)):
            os.utime(file, (0, mtime))
    archive_deliveries(
        read_deliveries(spark, f"{tmp_path}/raw"),
        f"{tmp_path}/tables",
        f"{tmp_path}/reports",
    )
    old_files = list(tmp_path.glob("tables/*/landed_hour=1970-01-01T00/part-*"))
    for part_file in old_files:
        part_file.write_text("corrupted for the test, so that opening it fails")
    job = DeliveryIngest(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/job", lines_dir=f"{tmp_path}/tables"
    )
    deliveries = (
        pq.read_table(tmp_path / "tables" / "deliveries.parquet")
        .drop_columns("folder")
        .sort_by("landed_at")
    )
    write_to_inbox(job, deliveries=to_tuples(deliveries)[1:])
    job.refresh()
    assert len(old_files) == 3 and [
        table.read().count() for table in job.records.values()
    ] == [1, 1, 1]


def test_deduplicates_on_time_prints_and_evicts_expired_state(
    start, refresh_with_stops
):
    job, day = start(DistinctPrints), monday(0)
    write_to_inbox(
        job,
        prints=[
            event(day, landed=at(day)),
            event(day, landed=at(day)),
            event(None, landed=at(day)),
        ],
    )
    refresh_with_stops(job)
    write_to_inbox(job, prints=[event(monday(1), landed=at(monday(1)))])
    job.refresh()
    before_cutoff = at(monday(1), hours=23)
    write_to_inbox(
        job,
        prints=[
            event(day, landed=before_cutoff),
            event(day, user=None, landed=before_cutoff),
        ],
    )
    write_to_inbox(
        job,
        prints=[
            event(day, user=3, landed=at(monday(1, 1))),
            event(monday(5), landed=at(monday(5))),
        ],
    )
    job.refresh()
    write_to_inbox(job, prints=[event(monday(5), landed=at(monday(5)))])
    job.refresh()
    assert_same_rows(job.remembered.read().select("day"), [(monday(5),)])
    expected_distinct = [(day, 1), (day, None), (monday(1), 1), (monday(5), 1)]
    assert_same_rows(job.distinct.read().select("day", "user_id"), expected_distinct)
    assert_same_rows(
        job.set_aside.read().select("day", "user_id"), [(None, 1), (day, 3)]
    )

    write_to_inbox(job, prints=[event(day, user=4, landed=at(day))])
    refresh_with_stops(job)
    assert_same_rows(job.distinct.read().select("day", "user_id"), expected_distinct)
    assert_same_rows(
        job.set_aside.read().select("day", "user_id"), [(None, 1), (day, 3), (day, 4)]
    )


def test_replay_handles_min_and_max_dates(start, tmp_path):
    days = [date.min, date(1970, 1, 1), *map(monday, range(30)), date.max]
    job = start(DistinctPrints)
    replay(
        job,
        write_tables(
            tmp_path / "tables",
            {"prints": [event(day, landed=at(day)) for day in days * 2]},
        ),
    )
    assert_same_rows(job.distinct.read().select("day"), [(day,) for day in days])
    file_row_counts = [
        pq.read_metadata(file).num_rows for file in list_data_files(tmp_path / "inbox")
    ]
    assert len(file_row_counts) == 3 and max(file_row_counts) < len(days)


def test_prints_match_taps_only_within_48_hours(start, refresh_with_stops):
    job, day = start(PrintTapMatch), monday(0)

    def write_events(hours, prints, taps):
        landed_at = at(day, hours)
        write_to_inbox(
            job, prints=[event(day, user_id, landed=landed_at) for user_id in prints]
        )
        write_to_inbox(
            job, taps=[event(day, user_id, landed=landed_at) for user_id in taps]
        )

    def read_labels():
        return sorted(to_tuples(job.labelled.read().select("user_id", "clicked")))

    write_events(0, prints=[1, 2], taps=[3])
    write_events(48, prints=[3], taps=[1, 1])
    job.refresh()
    assert read_labels() == []
    write_events(49, prints=[4], taps=[2])
    write_events(200, prints=[5], taps=[9])
    refresh_with_stops(job)
    finalized_labels = [(1, True), (2, False), (3, True), (4, False)]
    assert read_labels() == finalized_labels

    write_events(201, prints=[6], taps=[5])
    write_to_inbox(job, prints=[event(day, 7, landed=at(day))])
    job.refresh()
    assert {row.user_id for row in job.waiting.read().collect()} == {5, 6, 9}
    assert read_labels() == [*finalized_labels, (7, False)]
    job.close()
    job.close()
    assert read_labels() == [*finalized_labels, (5, True), (6, False), (7, False)]
    with pytest.raises(RuntimeError, match="closed"):
        job.refresh()
