"""Load stage: validate raw deliveries and write the accepted ones as flattened, typed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from weekfeat.operators.flatten import flatten
from weekfeat.operators.joins import union_by_name
from weekfeat.quality.file_profiles import profile_parsed_files
from weekfeat.quality.flat import check_flat_schemas, enforce_flat_schemas, flat_reports
from weekfeat.quality.gate import Gate
from weekfeat.quality.reports import write_reports
from weekfeat.session import run_concurrently, materialize
from weekfeat.sources.exports import write_tables
from weekfeat.sources.files import Deliveries
from weekfeat.sources.lines import FILE_KEYS, LINE_KEYS, union_datasets
from weekfeat.sources.records import parse_lines, parsed_records
from weekfeat.specs import SPECS, DatasetSpec


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: the quality gate, the raw and flat ``reports``, and the ``accepted`` delivery IDs.

    ``records`` holds the accepted records flattened, and ``nested`` holds the same records in their declared schema.
    """

    gate: Gate
    reports: DataFrame
    accepted: DataFrame
    nested: Mapping[str, DataFrame]
    records: Mapping[str, DataFrame]


def validate_and_load(
    deliveries: Deliveries,
    report_dir: str,
    specs: Sequence[DatasetSpec] = SPECS,
    strict: bool = True,
) -> LoadResult:
    """Validate the raw text, then extract and flatten the records of accepted deliveries.

    Each line is parsed once, into an intermediate table used by both steps.

    Writes three outputs to the run's folder in ``report_dir``: ``raw`` and ``flat``, with one report per validated
    file, and ``rejections``, which lists the failing dataset and its report for each rejected delivery. If
    ``strict`` is false, failed checks are still reported, but only unreadable files cause a rejection.
    """
    spark = deliveries.lines[specs[0].name].sparkSession

    def parse_dataset(spec: DatasetSpec) -> tuple[str, DataFrame]:
        return spec.name, materialize(
            parse_lines(deliveries.lines[spec.name], spec), "parsed-lines"
        )

    parsed = replace(
        deliveries, lines=dict(run_concurrently(spark, parse_dataset, specs))
    )
    gate = Gate.check(parsed, report_dir, specs, strict, profile_parsed_files)
    accepted_ids = materialize(gate.accepted(), "accepted")
    nested = {
        name: parsed_records(lines)
        for name, lines in parsed.restricted_to(accepted_ids).lines.items()
    }
    flattened = {
        spec: flatten(nested[spec.name], spec, carry=LINE_KEYS) for spec in specs
    }
    schema_checks = check_flat_schemas(flattened, carry=LINE_KEYS)
    files_read = gate.reports.filter("first_failure IS NULL OR step < first_failure")
    record_counts = files_read.selectExpr(
        *deliveries.ids.columns, "dataset", "records AS row_count"
    )
    reports = {
        "flat": flat_reports(record_counts, schema_checks),
        "rejections": gate.rejections(),
    }
    run_dir = gate.run_folder
    schema_reports, _ = run_concurrently(
        spark, lambda name: write_reports(reports[name], run_dir, name), reports
    )
    enforce_flat_schemas(schema_checks, f"{run_dir}/flat", strict)
    records = {spec.name: df.drop("dataset") for spec, df in flattened.items()}
    return LoadResult(
        gate,
        union_by_name([gate.reports, schema_reports]),
        accepted_ids,
        nested,
        records,
    )


def load_deliveries(
    deliveries: Deliveries,
    table_dir: str,
    report_dir: str,
    specs: Sequence[DatasetSpec] = SPECS,
    strict: bool = True,
    all_or_nothing: bool = False,
) -> LoadResult:
    """Run ``validate_and_load`` and write one new Parquet table per dataset to ``table_dir``.

    Rejected deliveries are skipped. With ``all_or_nothing``, any rejection raises an error and nothing is loaded.
    """
    load_result = validate_and_load(deliveries, report_dir, specs, strict)
    if all_or_nothing:
        load_result.gate.require_all_accepted()
    return replace(load_result, records=write_tables(load_result.records, table_dir))


def describe_load(load_result: LoadResult) -> DataFrame:
    """Summarize each validated file: verdict, first invalid line, data line count and ``loaded`` record count."""
    counts = (
        union_datasets(load_result.records, load_result.records)
        .groupBy(*FILE_KEYS)
        .count()
    )
    return load_result.gate.reports.join(counts, list(FILE_KEYS), "left").selectExpr(
        "delivery_id",
        "dataset",
        "verdict",
        "first_invalid_line",
        "row_count AS data_lines",
        "zeroifnull(count) AS loaded",
    )
