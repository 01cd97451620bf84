"""The recurring job, split into two stages that a scheduler can start and retry independently."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from datetime import timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weekfeat.features.table import feature_table
from weekfeat.operators.activity import as_activity
from weekfeat.operators.flatten import flatten
from weekfeat.quality.flat import (
    check_flat_schemas,
    enforce_flat_schemas,
    flat_reports,
    row_counts,
)
from weekfeat.quality.reports import write_reports
from weekfeat.sources.commits import CommitLog
from weekfeat.sources.exports import (
    Export,
    publish_export,
    get_published_export,
    write_tables,
)
from weekfeat.specs import EVENT_SPECS, SPECS

log = logging.getLogger(__name__)

Result = TypeVar("Result")
SourceReader = Callable[[], Mapping[str, DataFrame]]


class LoadIncompleteError(RuntimeError):
    """Raised when a run's export stage starts before its load stage has completed."""


class RecurringJob:
    """A full-refresh job whose stages exchange data through Parquet tables in ``staging_dir``.

    Each stage commits as its last step, so rerunning a completed stage is a no-op, and the previous export
    remains current until the new run completes.
    """

    def __init__(
        self,
        spark: SparkSession,
        staging_dir: str,
        output_dir: str,
        retry_delay: timedelta = timedelta(),
    ) -> None:
        self._spark = spark
        self._loads = CommitLog(spark, staging_dir)
        self._output_dir = output_dir
        self._retry_delay = retry_delay

    def load(self, run_id: str | int, read_sources: SourceReader) -> None:
        """Flatten the typed sources, validate their schemas and stage them for the run's export."""
        if self._loads.find(run_id) is not None:
            log.info("run %s is loaded already", run_id)
            return
        sources = read_sources()
        flattened = {spec: flatten(sources[spec.name], spec) for spec in SPECS}
        run_dir = f"{self._loads.path}/{self._loads.new_folder(run_id)}"
        tables = write_tables(
            {spec.name: df for spec, df in flattened.items()}, run_dir
        )
        schema_checks = check_flat_schemas(flattened)
        record_counts = row_counts(
            {spec.name: tables[spec.name] for spec in EVENT_SPECS}
        )
        write_reports(
            flat_reports(record_counts, schema_checks), run_dir, "flat-reports"
        )
        enforce_flat_schemas(schema_checks, f"{run_dir}/flat-reports")
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        self._loads.commit(run_id, {"folder": run_dir, "schemas": schemas})

    def export(self, run_id: str | int) -> Export:
        """Build the features from the run's staged tables and publish them as the current export."""
        published = get_published_export(self._spark, self._output_dir, run_id)
        if published is not None:
            return published
        load_commit = self._loads.find(run_id)
        if load_commit is None:
            raise LoadIncompleteError(
                f"run {run_id} has no complete load in {self._loads.path}"
            )
        tables = {
            name: self._spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{load_commit['folder']}/{name}"
            )
            for name, schema in load_commit["schemas"].items()
        }
        return publish_export(
            feature_table(as_activity(tables)), self._output_dir, run_id
        )

    def run(self, run_id: str | int, read_sources: SourceReader) -> Export:
        """Run any incomplete stages, retrying each once on failure."""
        self._with_retry("load", lambda: self.load(run_id, read_sources))
        return self._with_retry("export", lambda: self.export(run_id))

    def current_export(self) -> Export | None:
        return get_published_export(self._spark, self._output_dir)

    def _with_retry(self, name: str, stage: Callable[[], Result]) -> Result:
        try:
            return stage()
        except Exception:
            log.exception(
                "the %s stage failed; trying once more in %s", name, self._retry_delay
            )
        time.sleep(self._retry_delay.total_seconds())
        return stage()
