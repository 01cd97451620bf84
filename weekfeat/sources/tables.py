"""Schemas and readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from weekfeat.operators.activity import as_activity
from weekfeat.operators.flatten import flatten
from weekfeat.sources.files import Deliveries
from weekfeat.sources.folders import Folder
from weekfeat.specs import SPECS, DatasetSpec

_LINES_SCHEMA = "delivery_id bigint, line_no bigint, line string"

SCHEMAS = {
    **{
        spec.name: ", ".join(field.ddl for field in spec.columns)
        + ", landed_at timestamp_ntz"
        for spec in SPECS
    },
    "deliveries": "delivery_id bigint, feed_id bigint, landed_at timestamp_ntz",
    "print_lines": _LINES_SCHEMA,
    "tap_lines": _LINES_SCHEMA,
    "pay_lines": _LINES_SCHEMA,
    "report_history": (
        "report_id bigint, feed_id bigint, run_ts timestamp_ntz, dataset string, stage string, "
        "row_count bigint, present_columns array<string>, missing_columns array<string>, "
        "new_columns array<string>, "
        "wrong_types array<struct<column_name: string, expected: string, invalid: bigint>>, "
        "read_error string, ok boolean"
    ),
    "dataset_specs": (
        "spec_id bigint, dataset string, raw_schema array<struct<column_name: string, expected: string>>, "
        "flat_columns array<string>, allow_new_columns boolean"
    ),
    "value_rules": (
        "rule_id bigint, dataset string, column_name string, rule_type string, "
        "min_value double, max_value double, allowed array<string>"
    ),
}

LINE_TABLES = {"pays": "pay_lines", "taps": "tap_lines", "prints": "print_lines"}

# Partition column and expression for line tables that are partitioned by delivery landing hour.
LANDED_HOUR_COLUMN = "landed_hour"
LANDED_HOUR_EXPR = "replace(left(string(landed_at), 13), ' ', 'T')"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema when available to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_sources(
    spark: SparkSession, data_dir: str, specs: Sequence[DatasetSpec] = SPECS
) -> dict[str, DataFrame]:
    """Read the typed, unflattened source tables, keyed by dataset name."""
    return {spec.name: read_table(spark, data_dir, spec.name) for spec in specs}


def sources_to_activity(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Flatten and union typed batch or streaming sources, preserving ``landed_at``."""
    passthrough_cols = ["landed_at"]
    flat_sources = {
        spec.name: flatten(sources[spec.name], spec, passthrough_cols)
        for spec in SPECS
        if spec.name in sources
    }
    return as_activity(flat_sources, passthrough_cols)


def read_activity(
    spark: SparkSession, data_dir: str, specs: Sequence[DatasetSpec] = SPECS
) -> DataFrame:
    """Read the typed sources into a single activity table."""
    return sources_to_activity(read_sources(spark, data_dir, specs))


def read_lines(
    spark: SparkSession, data_dir: str, specs: Sequence[DatasetSpec] = SPECS
) -> dict[str, DataFrame]:
    """Read the raw line tables, keyed by dataset name."""
    columns = ("delivery_id", "line_no", "line")
    return {
        spec.name: read_table(spark, data_dir, LINE_TABLES[spec.name]).select(*columns)
        for spec in specs
    }


def read_lines_for_hours(
    spark: SparkSession, data_dir: str, hours: Collection[str]
) -> dict[str, DataFrame]:
    """Read the raw line tables, keyed by dataset name, pruning any hourly partitions not in ``hours``."""

    def read_line_table(name: str) -> DataFrame:
        table_dir = Folder(spark, table_path(data_dir, name))
        if table_dir.last_name(f"{LANDED_HOUR_COLUMN}=*") is None:
            return read_table(spark, data_dir, name)
        names = [
            *filter(table_dir.has, (f"{LANDED_HOUR_COLUMN}={hour}" for hour in hours)),
            *table_dir.names("*.parquet"),
        ]
        return spark.read.schema(_LINES_SCHEMA).parquet(
            *(f"{table_dir.path}/{name}" for name in names)
        )

    return {dataset: read_line_table(name) for dataset, name in LINE_TABLES.items()}


def read_deliveries_from_lines(
    spark: SparkSession, data_dir: str, specs: Sequence[DatasetSpec] = SPECS
) -> Deliveries:
    """Read all deliveries with at least one line, including those missing from the ``deliveries`` table."""
    return Deliveries.of_lines(read_lines(spark, data_dir, specs))


def read_listed_deliveries(
    spark: SparkSession, data_dir: str, specs: Sequence[DatasetSpec] = SPECS
) -> Deliveries:
    """Read all deliveries in the ``deliveries`` table, including those without files."""
    return Deliveries(
        read_table(spark, data_dir, "deliveries"), read_lines(spark, data_dir, specs)
    )
