"""Test overwrite semantics, idempotency and failure recovery for exports and stored tables."""

import csv
from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, list_data_files, to_tuples
from tests.rows import (
    DEFAULT_LANDED_AT,
    make_activity,
    event,
    monday,
    make_payment,
    sources,
    table,
)
from weekfeat.features.backfill import backfill, compute_weekly_features
from weekfeat.features.stores import (
    FeatureStore,
    WeeklyTotalsStore,
    build_snapshot_for_week,
)
from weekfeat.features.table import feature_table
from weekfeat.history.policy import run_if_checks_passed
from weekfeat.history.store import LatestReports, ReportHistory
from weekfeat.operators.activity import as_activity
from weekfeat.quality.raw import raw_reports
from weekfeat.quality.reports import DataQualityError
from weekfeat.session import materialize
from weekfeat.sources.batch_table import BatchTable, AppendOnlyTable
from weekfeat.sources.commits import CommitLog
from weekfeat.sources.exports import export_dated, export_table, write_table
from weekfeat.sources.folders import Folder
from weekfeat.sources.staging import (
    read_recent_weeks,
    stage_sources_incrementally,
    stage_sources,
)
from weekfeat.sources.tables import (
    read_activity,
    read_listed_deliveries,
    read_sources,
    read_table,
)


def with_failing_column(df, column):
    """Return the DataFrame with `column` set to raise an error when a non-null value is evaluated."""
    return df.withColumn(
        column,
        F.when(
            F.assert_true(F.col(column).isNull(), "stopped").isNull(), F.col(column)
        ),
    )


def test_export_overwrites_only_previous_export(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    export_table(spark.range(5), str(tmp_path))
    pays_df = table(
        spark, "pays", [make_payment(monday(0), 0.1 + 0.2, None, ' "é",\\\n')]
    ).drop("landed_at")
    export = export_table(pays_df, str(tmp_path))
    assert (export.csv_path, export.row_count) == (f"{tmp_path}/final.csv", 1)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/final.parquet"), pays_df)
    csv_rows = []
    for part_file in list_data_files(tmp_path / "final.csv"):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            csv_rows += csv.DictReader(csv_file)
    assert csv_rows == [
        {
            "pay_date": "2024-12-02",
            "total": repr(0.1 + 0.2),
            "user_id": "",
            "value_prop": ' "é",\\\n',
        }
    ]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_failed_export_preserves_previous_csv_and_parquet(spark, tmp_path, monkeypatch):
    first_export = export_table(spark.range(5), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        export_table(with_failing_column(spark.range(2), "id"), str(tmp_path))
    with pytest.raises(AnalysisException, match="CSV"):
        export_table(spark.sql("SELECT array(1) AS id"), str(tmp_path))
    original_move = Folder.move

    def fail_on_last_move(folder, name, new_name):
        if name.endswith("/final.parquet"):
            raise OSError("stopped")
        original_move(folder, name, new_name)

    monkeypatch.setattr(Folder, "move", fail_on_last_move)
    with pytest.raises(OSError, match="stopped"):
        export_table(spark.range(2), str(tmp_path))
    assert_same_rows(first_export.read_csv(spark), spark.range(5))
    assert_same_rows(first_export.read_parquet(spark), spark.range(5))


def test_write_table_fails_if_table_exists(spark, tmp_path):
    stored_df = write_table(spark.range(2), str(tmp_path), "numbers")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(3), str(tmp_path), "numbers")
    assert_same_rows(stored_df, spark.range(2))


def test_dated_export_overwrites_only_same_date(spark, tmp_path):
    first_export = export_dated(spark.range(1), str(tmp_path), monday(0))
    export_dated(spark.range(2), str(tmp_path), monday(1))
    rerun_export = export_dated(spark.range(3), str(tmp_path), monday(1))
    assert rerun_export.parquet_path == f"{tmp_path}/2024-12-09.parquet"
    assert (
        first_export.read_csv(spark).count(),
        rerun_export.read_csv(spark).count(),
    ) == (1, 3)


def test_restaging_week_preserves_other_partitions(spark, tmp_path):
    stage_sources(
        sources(spark, prints=[event(None), event(monday(0)), event(monday(1))]),
        str(tmp_path),
    )
    untouched_files = list_data_files(tmp_path) - list_data_files(
        tmp_path / "prints" / "week_start=2024-12-09"
    )
    for _ in range(2):
        staged = stage_sources(
            sources(spark, prints=[event(monday(1, 6), user=2)]), str(tmp_path)
        )
    assert_same_rows(
        staged["prints"].select("week_start", "user_id"),
        [(None, 1), (monday(0), 1), (monday(1), 2)],
    )
    assert len(untouched_files) == 2 and untouched_files < list_data_files(tmp_path)


def test_incremental_staging_rewrites_only_partitions_with_new_rows(spark, tmp_path):
    def restage(*new_rows):
        prints.extend(new_rows)
        files_before = list_data_files(tmp_path)
        stage_sources_incrementally(sources(spark, prints=prints), str(tmp_path))
        assert spark.read.parquet(f"{tmp_path}/prints").count() == len(prints)
        return len(
            {part_file.parent for part_file in list_data_files(tmp_path) - files_before}
        )

    prints, hour = [], timedelta(hours=1)
    assert restage(event(None), *(event(monday(week)) for week in range(4))) == 5
    assert restage() == 0
    assert (
        restage(
            *(
                event(day, landed=DEFAULT_LANDED_AT + hour)
                for day in (None, monday(0, 6), monday(2))
            )
        )
        == 3
    )
    assert restage(event(monday(1), landed=DEFAULT_LANDED_AT - hour)) == 5


def test_features_from_recent_weeks_match_full_scan(spark, odd_dir, tmp_path):
    stage_sources(read_sources(spark, odd_dir), str(tmp_path))
    for cutoff in (None, monday(1, 2), monday(2), monday(-4), monday(-30)):
        recent_sources = read_recent_weeks(spark, str(tmp_path), cutoff)
        assert (
            len(
                {
                    path.rsplit("/", 2)[1]
                    for path in recent_sources["prints"].inputFiles()
                }
            )
            <= 5
        )
        expected = feature_table(read_activity(spark, odd_dir), cutoff)
        assert_same_rows(feature_table(as_activity(recent_sources), cutoff), expected)


def test_backfill_rerun_overwrites_only_target_week(spark, odd_dir, tmp_path):
    activity_df = read_activity(spark, odd_dir)
    week_filter = f"week_start = '{monday(3)}'"
    stale_rows = to_tuples(
        backfill(activity_df.filter("user_id = 7"), str(tmp_path)).filter(
            f"NOT {week_filter}"
        )
    )
    assert_same_rows(
        backfill(activity_df, str(tmp_path), monday(3)),
        stale_rows
        + to_tuples(compute_weekly_features(activity_df).filter(week_filter)),
    )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), partition="id % 2")
    with pytest.raises(FileNotFoundError):
        batch_table.read()
    batch_table.append("first", spark.range(2))
    snapshot_df = batch_table.read()
    with pytest.raises(Exception, match="stopped"):
        batch_table.append("second", with_failing_column(spark.range(2, 4), "id"))
    assert not batch_table.has("second")
    for _ in range(2):
        batch_table.append("second", spark.range(2, 4))
    assert_same_rows(batch_table.read(), spark.range(4))
    assert_same_rows(batch_table.read(["1"]), [(1,), (3,)])
    assert_same_rows(snapshot_df, spark.range(2))


def test_append_only_table_compacts_batches_and_keeps_commit_markers_small(
    spark, tmp_path
):
    append_table = AppendOnlyTable(spark, str(tmp_path))
    for batch_id in range(73):
        append_table.append(
            batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1)
        )
    assert_same_rows(append_table.read(), spark.range(73))
    assert (
        len({file.rsplit("/", 1)[0] for file in append_table.read().inputFiles()}) == 3
    ), "for 64, 8 and 1 batches"
    assert (
        max(marker.stat().st_size for marker in tmp_path.glob("_commits/*.json"))
        < 1_000
    )


def test_commit_lookup_avoids_directory_listing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Folder, "_matching", pytest.fail)
    for number in range(20):
        CommitLog(spark, str(tmp_path)).commit(f"run-{number}", {"number": number})
    log = CommitLog(spark, str(tmp_path))
    assert [log.find(f"run-{number}") for number in (0, 18, 20)] == [
        {"number": 0},
        {"number": 18},
        None,
    ]
    assert log.latest() == log.find("run-19") == {"number": 19}


def test_superseded_folders_are_listed_but_not_deleted(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path))
    batch_table.replace("old", spark.range(2))
    batch_table.replace("new", batch_table.read().filter("id = 1"))
    assert (
        batch_table.unused_folders()
        == [str(path) for path in tmp_path.glob("old-*")]
        != []
    )
    assert_same_rows(batch_table.read(), [(1,)])


def test_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        BatchTable(spark, str(tmp_path)).append("../elsewhere", spark.range(1))


def test_feature_store_handles_duplicate_stale_and_failed_upserts(spark, tmp_path):
    activity_df = make_activity(
        spark,
        prints=[
            event(monday(0)),
            event(monday(0), user=2),
            event(monday(1)),
            event(monday(2)),
        ],
    )
    store = FeatureStore(spark, str(tmp_path))
    for batch_id, week in enumerate([1, 1, 0]):
        store.upsert(batch_id, build_snapshot_for_week(activity_df, monday(week)))
    with pytest.raises(Exception, match="stopped"):
        store.upsert(
            "stopped",
            with_failing_column(
                build_snapshot_for_week(activity_df, monday(2)), "cantidad_taps"
            ),
        )
    stored_df = store.read().select(
        "user_id", "as_of_week", "cantidad_vistas", "change"
    )
    assert_same_rows(
        stored_df, [(1, monday(1), 1, "kept"), (2, monday(0), 0, "inserted")]
    )


def test_merge_is_idempotent_and_rewrites_only_affected_weeks(spark, tmp_path):
    store = WeeklyTotalsStore(spark, str(tmp_path))
    store.merge(
        "first", make_activity(spark, prints=[event(monday(0)), event(monday(1))])
    )
    first_week_files = store.read([monday(0)]).inputFiles()
    for _ in range(2):
        store.merge(
            "late", make_activity(spark, prints=[event(monday(1, 6)), event(monday(2))])
        )
    assert store.read([monday(0)]).inputFiles() == first_week_files != []
    assert_same_rows(
        store.read().select("week_start", "views", "change"),
        [(monday(0), 1, "kept"), (monday(1), 2, "updated"), (monday(2), 1, "inserted")],
    )


def test_latest_reports_are_independent_of_batch_order(spark, odd_dir, tmp_path):
    reports_df = read_table(spark, odd_dir, "report_history")
    bulk_store, incremental_store = (
        LatestReports(spark, f"{tmp_path}/{name}") for name in ("once", "pieces")
    )
    bulk_store.upsert("all", reports_df)
    for batch_id, remainder in enumerate([2, 0, 1, 2]):
        incremental_store.upsert(
            batch_id, reports_df.filter(f"pmod(report_id, 3) = {remainder}")
        )
    assert_same_rows(incremental_store.read(), bulk_store.read())


def test_revalidating_delivery_does_not_duplicate_reports(spark, odd_dir, tmp_path):
    history = ReportHistory(spark, str(tmp_path))
    reports_df = materialize(
        raw_reports(read_listed_deliveries(spark, odd_dir)), "reports"
    )
    history.record("some", reports_df.filter("delivery_id < 30"))
    files_before = set(history.read().inputFiles())
    history.record("all", reports_df)
    assert files_before < set(history.read().inputFiles())
    assert_same_rows(
        history.read().select("delivery_id", "dataset"),
        reports_df.select("delivery_id", "dataset"),
    )
    assert_same_rows(
        history.read(monday(-5, 5)).select("delivery_id", "dataset"),
        reports_df.filter(f"to_date(landed_at) = '{monday(-5, 5)}'").select(
            "delivery_id", "dataset"
        ),
    )


def test_job_runs_only_if_quality_checks_passed(spark):
    passed_ts, failed_ts, unknown_ts = (
        datetime(2024, 3, day, 2, 30) for day in (3, 10, 17)
    )
    checks = [
        name.split("/")
        for name in "pays/raw taps/raw taps/flat prints/raw prints/flat".split()
    ]
    reports = [(passed_ts, *check, True) for check in checks] + [
        (failed_ts, "pays", "raw", False)
    ]
    history_df = table(
        spark,
        "report_history",
        [
            (report_id, 1, *report[:3], 0, [], [], [], [], None, report[3])
            for report_id, report in enumerate(reports)
        ],
    )
    assert (
        run_if_checks_passed(history_df, 1, passed_ts, lambda: "started") == "started"
    )
    with pytest.raises(
        DataQualityError, match=f"failed \\['pays/raw'\\].*last good run: {passed_ts}"
    ):
        run_if_checks_passed(history_df, 1, failed_ts, pytest.fail)
    with pytest.raises(DataQualityError, match="no reports"):
        run_if_checks_passed(history_df, 1, unknown_ts, pytest.fail)
