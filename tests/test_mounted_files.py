"""Test executor-side listing and reading of mounted directories against Spark's readers, using synthetic edge cases."""

import pytest

from tests.helpers import assert_same_rows
from tests.rows import make_event_line, write_delivery
from weekfeat.sources import mounted
from weekfeat.sources.files import read_deliveries
from weekfeat.sources.folders import Folder
from weekfeat.sources.lines import union_datasets


def test_reads_many_directories_with_few_tasks_and_no_per_file_lookups(
    spark, tmp_path, monkeypatch
):
    num_dirs = 100 * spark.sparkContext.defaultParallelism
    for i in range(num_dirs):
        write_delivery(tmp_path / str(i), taps=b"")
    monkeypatch.setattr(
        Folder,
        "modified_millis",
        lambda _: pytest.fail("a file was looked up on its own"),
    )
    tracker = spark.sparkContext.statusTracker()
    prior_jobs = set(tracker.getJobIdsForGroup())
    deliveries = read_deliveries(spark, str(tmp_path))
    stages = {
        stage
        for job in set(tracker.getJobIdsForGroup()) - prior_jobs
        for stage in tracker.getJobInfo(job).stageIds
    }
    assert (
        0
        < sum(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
        < num_dirs / 2
    )
    assert deliveries.files.filter("read_error IS NULL").count() == 3 * num_dirs


@pytest.mark.parametrize("piece_bytes", [2, 61, 1 << 20])
def test_mounted_reader_matches_spark_reader(spark, tmp_path, monkeypatch, piece_bytes):
    contents = {
        "marked": "﻿a\r\n\r\n﻿b\rc\r\r\n".encode(),
        "feed é/only a mark": "﻿".encode(),
        "feed é/blank #1+%20?": b"\n\n\n",
        "_day=1/marked blank": "﻿\n".encode(),
        "latin": "café\nno end".encode("latin-1"),
        "empty": b"",
        "long": [make_event_line(user=user) for user in range(20)],
        "_hidden": b"a\n",
        ".hidden": b"a\n",
    }
    for name, content in contents.items():
        write_delivery(tmp_path / "raw files" / name, prints=content, taps=None)
    monkeypatch.setattr(mounted, "PIECE_BYTES", piece_bytes)
    mounted_result = read_deliveries(spark, f"{tmp_path}/raw files/")
    monkeypatch.setattr(Folder, "mounted_uri", lambda _: None)
    spark_result = read_deliveries(spark, f"{tmp_path}/raw files/")

    def select_lines(result):
        return union_datasets(result.lines, result.lines).selectExpr(
            "dataset", "delivery_id", "line_no", "binary(line)"
        )

    assert spark_result.ids.count() == 7
    assert_same_rows(mounted_result.ids, spark_result.ids)
    assert_same_rows(mounted_result.files, spark_result.files)
    assert_same_rows(select_lines(mounted_result), select_lines(spark_result))
