"""Test retries and failure recovery in the recurring job's load and export stages."""

import pytest

from tests.rows import event, monday, sources
from weekfeat.plans import recurring
from weekfeat.plans.recurring import LoadIncompleteError, RecurringJob
from weekfeat.quality.reports import DataQualityError
from weekfeat.sources.commits import CommitLog


@pytest.fixture
def job(spark, tmp_path):
    return RecurringJob(spark, f"{tmp_path}/staging", f"{tmp_path}/output")


class FlakyCallable:
    """Raise OSError on the first `failures` calls, then delegate to the wrapped function."""

    def __init__(self, function, failures):
        self.function = function
        self.failures = failures
        self.calls = 0

    def __call__(self, *args):
        self.calls += 1
        if self.calls <= self.failures:
            raise OSError("storage is down")
        return self.function(*args)


def test_each_stage_is_retried_once_independently(spark, job, monkeypatch):
    read = FlakyCallable(lambda: sources(spark, prints=[event(monday(0))]), failures=1)
    publish = FlakyCallable(recurring.publish_export, failures=1)
    monkeypatch.setattr(recurring, "publish_export", publish)
    export = job.run("first", read)
    assert (export.row_count, read.calls, publish.calls) == (1, 2, 2)
    assert job.run("first", read) == export == job.current_export()
    assert (read.calls, publish.calls) == (2, 2)


def test_export_requires_completed_load(spark, job):
    invalid_sources = sources(spark, prints=[event(monday(0))])
    invalid_sources["taps"] = invalid_sources["taps"].drop("user_id")
    with pytest.raises(DataQualityError, match="taps failed with flat_schema_missing"):
        job.load("first", lambda: invalid_sources)
    with pytest.raises(LoadIncompleteError):
        job.export("first")
    assert job.current_export() is None


def test_failed_run_keeps_previous_export_current(spark, job, monkeypatch):
    job.run(1, lambda: sources(spark, prints=[event(monday(0))]))
    job.load(2, lambda: sources(spark, prints=[event(monday(1))] * 2))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CommitLog, "commit", FlakyCallable(None, failures=2))
        job.run(2, pytest.fail)
    assert job.current_export().read_csv(spark).count() == 1
    job.export(2)
    assert (
        job.current_export().read_csv(spark).count()
        == job.current_export().read_parquet(spark).count()
        == 2
    )
