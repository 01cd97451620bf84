"""Tests for event flattening and validation of the flattened schema."""

from dataclasses import replace

import pytest

from tests.helpers import assert_same_rows
from tests.rows import DEFAULT_LANDED_AT, event, monday, make_payment, table
from weekfeat.operators.flatten import flatten
from weekfeat.quality.flat import check_flat_schemas, enforce_flat_schemas
from weekfeat.quality.reports import DataQualityError
from weekfeat.specs import PAYS, PRINTS


@pytest.fixture
def prints(spark):
    return table(
        spark,
        "prints",
        [event(monday(0), 7, " Loans", 2), (None, None, 8, DEFAULT_LANDED_AT)],
    )


def test_flatten_selects_declared_columns_in_order(prints):
    flat_df = flatten(
        prints,
        replace(PRINTS, flat_columns=("user_id", "unknown", "value_prop", "position")),
    )
    assert flat_df.columns == ["user_id", "value_prop", "position"]
    assert_same_rows(flat_df, [(7, " Loans", 2), (8, None, None)])


def test_flatten_keeps_all_columns_when_no_declared_column_exists(prints):
    flat_df = flatten(prints, replace(PRINTS, flat_columns=("unknown", "Day")))
    assert flat_df.columns == ["day", "position", "value_prop", "user_id", "landed_at"]


def test_flatten_is_idempotent(prints):
    assert_same_rows(flatten(flatten(prints, PRINTS), PRINTS), flatten(prints, PRINTS))


def test_non_event_sources_skip_flattening_and_schema_check(spark):
    pays_df = table(spark, "pays", [make_payment(monday(0))])
    assert flatten(pays_df, PAYS) is pays_df
    assert check_flat_schemas({PAYS: pays_df}) == []


@pytest.mark.parametrize("name", ["position", "Position"])
def test_flatten_rejects_column_name_collision(prints, name):
    with pytest.raises(ValueError, match="position"):
        flatten(prints.withColumnRenamed("landed_at", name), PRINTS)


def test_event_data_must_be_a_struct(spark):
    with pytest.raises(TypeError, match="not a struct"):
        flatten(spark.sql("SELECT '{}' AS event_data"), PRINTS)


@pytest.mark.parametrize(
    ("present", "missing", "new", "verdict"),
    [
        ("b a", [], [], "flat_schema_ok"),
        ("a", ["b"], [], "flat_schema_missing"),
        ("z a b c", [], ["z", "c"], "flat_schema_new_cols"),
        ("a B", ["b"], ["B"], "flat_schema_error"),
    ],
)
def test_schema_check_reports_missing_and_new_columns(
    spark, present, missing, new, verdict
):
    df = spark.range(1).selectExpr(*[f"id AS {name}" for name in present.split()])
    (check,) = check_flat_schemas(
        {replace(PRINTS, flat_columns=("a", "b"), allow_new_columns=True): df}
    )
    assert (check.missing_columns, check.new_columns, check.verdict) == (
        missing,
        new,
        verdict,
    )


def test_failed_schema_check_raises_only_in_strict_mode(prints, caplog):
    checks = check_flat_schemas({PRINTS: prints})
    enforce_flat_schemas(checks, "reports/flat", strict=False)
    assert "prints failed with flat_schema_error" in caplog.text
    with pytest.raises(DataQualityError, match="prints failed .* see reports/flat"):
        enforce_flat_schemas(checks, "reports/flat")


def test_spec_rejects_unknown_source_kind():
    with pytest.raises(ValueError, match="unknown source kind 'spreadsheet'"):
        replace(PAYS, kind="spreadsheet")
