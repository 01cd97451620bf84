"""Run the data quality checks against the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekfeat.operators.activity import EVENT_COLUMNS, as_activity
from weekfeat.operators.flatten import flatten
from weekfeat.quality import consistency, inventory, profile
from weekfeat.quality.column_profiles import profile_columns
from weekfeat.quality.date_formats import read_dates
from weekfeat.quality.flat import check_flat_schemas, flat_reports, row_counts
from weekfeat.quality.gate import Gate
from weekfeat.quality.quarantine import load_within_budget, route_lines
from weekfeat.quality.raw import invalid_counts, passes, raw_reports
from weekfeat.quality.reports import write_reports
from weekfeat.quality.resends import find_resent_files
from weekfeat.quality.rules import (
    count_violations,
    route_rows,
    collect_applicable_rules,
)
from weekfeat.quality.settings import registered_specs
from weekfeat.quality.summary import count_files_by_cause, log_findings
from weekfeat.session import materialize, work_folder
from weekfeat.sources.tables import (
    read_activity,
    read_deliveries_from_lines,
    read_lines,
    read_listed_deliveries,
    read_sources,
    read_table,
)
from weekfeat.specs import EVENT_SPECS, PAYS, PRINTS, SPECS, DatasetSpec

_REPORT_SUMMARY = (
    "source_columns",
    "missing_columns",
    "new_columns",
    "wrong_types.column_name AS wrong_types",
    "read_error IS NOT NULL AS read_failed",
    "ok",
)


def raw_report_pays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a raw validation report of missing, new and mistyped columns for each delivery's payment file."""
    reports = raw_reports(read_listed_deliveries(spark, data_dir, [PAYS]), [PAYS])
    stored = write_reports(reports, work_folder(spark, "reports"), "raw")
    return stored.selectExpr("delivery_id", "row_count", *_REPORT_SUMMARY)


def raw_report_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw validation reports for each delivery's print and tap files."""
    reports = raw_reports(
        read_listed_deliveries(spark, data_dir, EVENT_SPECS), EVENT_SPECS
    )
    stored = write_reports(reports, work_folder(spark, "reports"), "raw")
    return stored.selectExpr(
        "delivery_id", "dataset", "row_count", "malformed", *_REPORT_SUMMARY
    )


def invalid_tokens_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid values per registered schema, payment file and column, including zero counts."""
    return _invalid_counts_by_spec(spark, data_dir, [PAYS])


def invalid_tokens_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid values per registered schema, event file and column, omitting zero counts."""
    return _invalid_counts_by_spec(spark, data_dir, EVENT_SPECS).filter("invalid > 0")


def raw_verdicts_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivery against every registered schema and write the strict and lenient results."""
    specs = registered_specs(read_table(spark, data_dir, "dataset_specs"))
    reports = raw_reports(read_listed_deliveries(spark, data_dir), specs).withColumns(
        {"passes_strict": passes(strict=True), "passes_lenient": passes(strict=False)}
    )
    return write_reports(reports, work_folder(spark, "reports"), "raw").selectExpr(
        "spec_id",
        "delivery_id",
        "CAST(size(missing_columns) AS BIGINT) AS missing_count",
        "new_count",
        "CAST(size(wrong_types) AS BIGINT) AS wrong_count",
        "verdict",
        "passes_strict",
        "passes_lenient",
    )


def raw_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return file counts by dataset, verdict and cause, to show which fix would unblock most deliveries."""
    reports = raw_reports(read_listed_deliveries(spark, data_dir)).drop(
        "source_columns", "new_columns"
    )
    reports = materialize(reports, "raw-reports")
    log_findings(reports)
    return count_files_by_cause(reports)


def flat_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten prints and taps using each registered column list and write a schema validation report."""
    sources = read_sources(spark, data_dir, EVENT_SPECS)
    specs = registered_specs(read_table(spark, data_dir, "dataset_specs"), EVENT_SPECS)
    checks = check_flat_schemas(
        {spec: flatten(sources[spec.name], spec) for spec in specs}
    )
    stored = write_reports(
        flat_reports(row_counts(sources), checks), work_folder(spark, "reports"), "flat"
    )
    return stored.select(
        "spec_id",
        "dataset",
        "row_count",
        "present_columns",
        "missing_columns",
        "new_columns",
        "verdict",
        "ok",
    )


def fail_fast_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each delivery passes the quality gate and, if not, its first failing dataset."""
    gate = Gate.check(
        read_listed_deliveries(spark, data_dir), work_folder(spark, "reports")
    )
    return gate.decisions().withColumnsRenamed(
        {
            "pays_records": "pay_records",
            "taps_records": "tap_records",
            "prints_records": "print_records",
        }
    )


def error_budget_gate(
    spark: SparkSession, data_dir: str, budget: float = 0.02
) -> DataFrame:
    """Load deliveries whose fraction of bad lines is within ``budget`` and return every delivery's decision."""
    deliveries = read_listed_deliveries(spark, data_dir)
    decisions, _ = load_within_budget(
        deliveries, work_folder(spark, "budget-load"), budget
    )
    return decisions


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every line that parses losslessly and return the quarantined lines with their reasons."""
    return route_lines(
        read_lines(spark, data_dir), work_folder(spark, "sorted-lines")
    ).quarantine


def ndjson_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON key in the event files with its line and file counts."""
    return inventory.key_inventory(read_lines(spark, data_dir, EVENT_SPECS))


def nested_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each event file's errors inside ``event_data``, which raw validation doesn't inspect."""
    return inventory.nested_field_counts(read_lines(spark, data_dir, EVENT_SPECS))


def new_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the candidate types of each undeclared column."""
    return inventory.undeclared_column_types(read_lines(spark, data_dir))


def csv_date_format_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate each payment line's date using the format inferred for its file."""
    return read_dates(read_lines(spark, data_dir, [PAYS])[PAYS.name])


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file from the same feed."""
    return find_resent_files(read_listed_deliveries(spark, data_dir))


def value_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of how many rows violate each declared value rule."""
    counts = count_violations(
        _read_flat_sources(spark, data_dir),
        collect_applicable_rules(read_table(spark, data_dir, "value_rules")),
    )
    stored = write_reports(
        counts.withColumn("stage", F.lit("values")),
        work_folder(spark, "reports"),
        "values",
    )
    return stored.select(*counts.columns)


def value_rule_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows that pass all value rules, quarantine the rest, and return the quarantined rows."""
    rules = collect_applicable_rules(read_table(spark, data_dir, "value_rules"))
    routed = route_rows(
        _read_flat_sources(spark, data_dir, ["landed_at"]),
        rules,
        work_folder(spark, "sorted-rows"),
    )
    extra_columns = ("landed_at", "rule_ids")
    return as_activity(routed.quarantine, extra_columns).select(
        "dataset", *EVENT_COLUMNS, "total", *extra_columns
    )


def repeated_print_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (day, user, category) keys with more than one print."""
    return consistency.find_duplicate_prints(read_activity(spark, data_dir, [PRINTS]))


def taps_without_print(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taps with no matching print."""
    return consistency.find_unmatched_taps(read_activity(spark, data_dir, EVENT_SPECS))


def value_prop_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a category's counts."""
    return consistency.find_category_variants(read_activity(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, cardinality, skew and range of each declared column."""
    return profile_columns(_read_flat_sources(spark, data_dir))


def week_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each source's weekly coverage and misaligned history windows."""
    return profile.coverage_by_week(read_activity(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving rows to help decide when a week can be considered complete."""
    return profile.arrival_delays(read_activity(spark, data_dir))


def category_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in each source's category distribution."""
    return profile.category_drift(read_activity(spark, data_dir))


def user_lookup(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return a user's first ten rows in each source, defaulting to the user with the most payments."""
    activity = read_activity(spark, data_dir)
    return profile.first_rows_of_user(
        activity, profile.top_payer(activity) if user_id is None else user_id
    )


def _invalid_counts_by_spec(
    spark: SparkSession, data_dir: str, datasets: Sequence[DatasetSpec]
) -> DataFrame:
    specs = registered_specs(read_table(spark, data_dir, "dataset_specs"), datasets)
    return invalid_counts(
        raw_reports(read_deliveries_from_lines(spark, data_dir, datasets), specs)
    )


def _read_flat_sources(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> dict[str, DataFrame]:
    sources = read_sources(spark, data_dir)
    return {
        spec.name: flatten(
            sources[spec.name].select(*spec.column_names, *extra_columns),
            spec,
            extra_columns,
        )
        for spec in SPECS
    }
