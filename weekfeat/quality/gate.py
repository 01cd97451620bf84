"""Fail-fast quality gate that accepts or rejects each delivery as a whole."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekfeat.quality.file_profiles import profile_files
from weekfeat.quality.raw import SCHEMA_OK, Profiler, passes, raw_reports
from weekfeat.quality.reports import DataQualityError, new_run_folder, write_reports
from weekfeat.quality.summary import log_findings
from weekfeat.sources.files import Deliveries
from weekfeat.specs import SPECS, DatasetSpec


@dataclass(frozen=True)
class Gate:
    """Stored raw validation reports for deliveries. ``first_failure`` is the step at which a delivery is rejected."""

    reports: DataFrame
    specs: Sequence[DatasetSpec]
    run_folder: str

    @classmethod
    def check(
        cls,
        deliveries: Deliveries,
        report_dir: str,
        specs: Sequence[DatasetSpec] = SPECS,
        strict: bool = True,
        profiler: Profiler = profile_files,
    ) -> Gate:
        """Validate each delivery's files in the order of ``specs`` and log the findings.

        Reports are written to ``raw`` in a new ``run_folder`` under ``report_dir``. Strict mode reports on a
        delivery up to and including its first failure; lenient mode reports on all its files.
        """
        first_failure = F.expr("min(IF(passed, NULL, step))").over(
            Window.partitionBy("delivery_id")
        )
        results = (
            raw_reports(deliveries, specs, profiler)
            .withColumn("passed", passes(strict))
            .withColumn("first_failure", first_failure)
            .filter(f"NOT {strict} OR first_failure IS NULL OR step <= first_failure")
        )
        run_folder = new_run_folder(report_dir)
        reports = write_reports(results, run_folder, "raw")
        log_findings(reports)
        return cls(reports, specs, run_folder)

    def accepted(self) -> DataFrame:
        """Return the ``delivery_id`` of each delivery whose files all passed."""
        return self.reports.filter("first_failure IS NULL AND step = 0").select(
            "delivery_id"
        )

    def rejections(self) -> DataFrame:
        """Return each rejected delivery with its first failing dataset, verdict and report path."""
        return self.reports.filter("step = first_failure").selectExpr(
            "delivery_id",
            "dataset AS failed_dataset",
            "verdict",
            "report_file AS report",
        )

    def decisions(self) -> DataFrame:
        """Return one decision per delivery, with a ``<dataset>_records`` count for each file that passed."""
        return self.reports.groupBy("delivery_id").agg(
            F.expr("every(passed) AS accepted"),
            F.expr(
                "max(dataset) FILTER (WHERE step = first_failure) AS failed_dataset"
            ),
            F.expr(
                f"coalesce(max(verdict) FILTER (WHERE step = first_failure), '{SCHEMA_OK}') AS verdict"
            ),
            *[
                F.expr(f"max(records) FILTER (WHERE passed AND step = {step})").alias(
                    f"{spec.name}_records"
                )
                for step, spec in enumerate(self.specs)
            ],
        )

    def require_all_accepted(self) -> None:
        """Raise ``DataQualityError`` for the first rejected delivery, if any."""
        rejection = self.rejections().orderBy("delivery_id").first()
        if rejection is not None:
            raise DataQualityError(
                f"delivery {rejection.delivery_id}: {rejection.failed_dataset} failed with {rejection.verdict}; "
                f"see {rejection.report}"
            )
