"""End-to-end pipelines from raw lines to the exported feature table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekfeat.features.table import feature_table
from weekfeat.functions.dates import date_literal
from weekfeat.operators.activity import as_activity
from weekfeat.operators.flatten import flatten
from weekfeat.plans.load import validate_and_load
from weekfeat.quality.reports import DataQualityError
from weekfeat.session import work_folder
from weekfeat.sources.exports import Export, export_dated, export_table, write_tables
from weekfeat.sources.files import Deliveries, read_deliveries
from weekfeat.sources.lines import LINE_KEYS
from weekfeat.sources.records import read_flat_records
from weekfeat.specs import SPECS

log = logging.getLogger(__name__)


class NoAcceptedDeliveriesError(DataQualityError):
    """Raised when no delivery passes validation."""


def build_and_export(
    sources: Mapping[str, DataFrame], output_dir: str, cutoff: date | None = None
) -> Export:
    """Run the export stage: flatten the typed sources, build the feature table and overwrite both exports."""
    activity = as_activity(
        {spec.name: flatten(sources[spec.name], spec) for spec in SPECS}
    )
    return export_table(feature_table(activity, cutoff), output_dir)


def load_accepted_sources(
    deliveries: Deliveries, report_dir: str, strict: bool = True
) -> dict[str, DataFrame]:
    """Validate deliveries and return the flattened records of those that pass, by dataset. Raises if none pass."""
    load_result = validate_and_load(deliveries, report_dir, strict=strict)
    accepted_count = load_result.accepted.count()
    rejections_path = f"{load_result.gate.run_folder}/rejections"
    if not accepted_count:
        raise NoAcceptedDeliveriesError(
            f"no delivery passed its checks; see {rejections_path}"
        )
    log.info(
        "accepted %d deliveries; any others are listed in %s",
        accepted_count,
        rejections_path,
    )
    return {
        name: records.drop(*LINE_KEYS) for name, records in load_result.records.items()
    }


def run_checked(
    deliveries: Deliveries,
    output_dir: str,
    report_dir: str,
    cutoff: date | None = None,
    strict: bool = True,
) -> Export:
    """Load the deliveries that pass validation and export their features. If none pass, the previous export is kept."""
    return build_and_export(
        load_accepted_sources(deliveries, report_dir, strict), output_dir, cutoff
    )


def run_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    report_dir: str,
    cutoff: date | None = None,
    strict: bool = True,
) -> Export:
    """Call ``run_checked`` on the delivery folders in ``input_dir``."""
    return run_checked(
        read_deliveries(spark, input_dir), output_dir, report_dir, cutoff, strict
    )


def run_unchecked(deliveries: Deliveries, output_dir: str, run_date: date) -> Export:
    """Build features from all files, including invalid ones, and export them under ``run_date`` for exploration.

    Only a file that could not be fully read fails the run, since the export would otherwise be silently incomplete.
    """
    unreadable = (
        None
        if deliveries.files is None
        else deliveries.files.filter("read_error IS NOT NULL").first()
    )
    if unreadable is not None:
        raise DataQualityError(
            f"delivery {unreadable.delivery_id}: of its {unreadable.dataset}, {unreadable.read_error}"
        )
    records = {
        spec.name: read_flat_records(deliveries.lines[spec.name], spec).drop(*LINE_KEYS)
        for spec in SPECS
    }
    # Building the features scans each source more than once, so materialize the parsed records first.
    tables = write_tables(
        records, work_folder(records["prints"].sparkSession, "loaded")
    )
    features = feature_table(as_activity(tables)).withColumn(
        "run_date", date_literal(run_date)
    )
    return export_dated(features, output_dir, run_date)
