"""Test helpers for comparing tables and inspecting query plans."""

import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def to_tuples(table) -> list[tuple]:
    """Convert the rows of a DataFrame, Arrow table or list to tuples, including nested lists and structs."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = table.to_pylist()
    return [_normalize_value(row) for row in table]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates but ignoring order. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(to_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    diffs = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not _values_equal(*pair)
    ]
    assert (
        not diffs
    ), f"{len(actual_rows)} rows, {len(expected_rows)} expected; first difference: {diffs[0]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    expected = run_duckdb_query(data_dir, statement)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(df, expected)


def assert_schema(df: DataFrame, expected_ddl: str) -> None:
    assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == expected_ddl


def read_json_reports(report_dir: Path, report_type: str) -> list[dict]:
    """Read the reports of the given type from all runs, without using Spark."""
    part_files = report_dir.glob(f"*/{report_type}/*.json")
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, **values):
    """Temporarily override ``spark.sql.*`` settings. Underscores in keyword names are replaced with dots."""
    overrides = {
        "spark.sql." + name.replace("_", "."): str(value)
        for name, value in values.items()
    }
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def by_name(value) -> str:
    """Return a pytest id: the name of a query function, or an empty string for values such as SQL text."""
    return getattr(value, "__name__", "")


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple):
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if left != right and isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right
