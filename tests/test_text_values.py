"""Tests for validating and parsing CSV and JSON values. All malformed input is synthetic."""

import random
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, to_tuples
from tests.line_by_line import (
    TYPES,
    ParsedLine,
    parse_json_object,
    valid_json,
    valid_text,
)
from tests.odd_tables import CSV_CELLS, JSON_VALUES, INVALID_JSON_OBJECTS
from tests.rows import make_event_line, lines
from weekfeat.functions import csv_text, json_text, tokens
from weekfeat.functions.cells import cell
from weekfeat.quality.date_formats import read_dates
from weekfeat.sources.lines import split_lines
from weekfeat.sources.records import read_records
from weekfeat.specs import PAYS, PRINTS, Field

CSV_TEXTS = [text for texts in CSV_CELLS.values() for text in texts] + [
    "12\n",
    "2024-02-29",
    "2023-02-29",
    "-0",
]


def collect_in_line_order(df, *columns):
    return to_tuples(df.orderBy("delivery_id", "line_no").select(*columns))


@pytest.mark.parametrize("type_name", TYPES)
def test_csv_parsing_is_consistent_with_validation(spark, type_name):
    line_col = F.col("line")
    actual = collect_in_line_order(
        lines(spark, CSV_TEXTS),
        tokens.is_valid(line_col, type_name),
        tokens.convert(line_col, type_name),
    )
    for raw_text, (is_valid, value) in zip(CSV_TEXTS, actual, strict=True):
        assert is_valid == valid_text(raw_text, type_name), raw_text
        overflows = is_valid and type_name == "int" and int(raw_text) >= 2**63
        assert (value is not None) == (is_valid and not overflows), raw_text


@pytest.mark.parametrize("type_name", TYPES)
def test_json_parsing_is_consistent_with_validation(spark, type_name):
    json_lines = [f'{{"v": {text}}}' for text in JSON_VALUES if text != "null"]
    split_df = json_text.split(lines(spark, json_lines), F.col("line"))
    actual = collect_in_line_order(
        split_df,
        json_text.is_valid(cell("v"), type_name),
        json_text.convert(cell("v"), Field("v", type_name)),
    )
    for raw_text, (is_valid, value) in zip(json_lines, actual, strict=True):
        parsed = parse_json_object(raw_text)["v"]
        assert is_valid == valid_json(parsed, type_name), raw_text
        overflows = is_valid and type_name == "int" and int(parsed) >= 2**63
        assert (value is not None) == (is_valid and not overflows), raw_text


def test_invalid_json_objects_are_not_records(spark):
    assert (
        split_lines(lines(spark, INVALID_JSON_OBJECTS), PRINTS)
        .filter("role = 'record'")
        .collect()
        == []
    )


def test_long_values_are_not_truncated(spark):
    category = "\n" + "x" * 21_000_000
    records_df = read_records(
        lines(spark, [make_event_line(category=category, size=10**3000)]), PRINTS
    )
    assert to_tuples(
        records_df.select("user_id", F.length("event_data.value_prop"))
    ) == [(1, len(category))]


def test_csv_quoting(spark):
    cases = {
        "a,b": ("a", "b"),
        ",,": ("", "", ""),
        '"a,b","say ""hi""",""': ("a,b", 'say "hi"', ""),
        '"ends in \\", x ,': ("ends in \\", " x ", ""),
        '"""",","': ('"', ","),
    }
    assert collect_in_line_order(
        lines(spark, cases), csv_text.split(F.col("line"))
    ) == [(fields,) for fields in cases.values()]


def test_reads_records_with_custom_schema(spark):
    columns = (
        Field("on", "bool"),
        Field("at", "datetime"),
        Field("a.b", "float"),
        Field("note", "string"),
    )
    expected = [
        (True, datetime(2024, 12, 2, 23, 30, 0, 500000), 5.0, " x"),
        (None, None, None, None),
    ]
    csv_lines = [
        "note,a.b,at,on",
        " x,5.,2024-12-02T23:30:00.5-05:00,YES",
        ",NaN,2024-12-02,2",
    ]
    json_lines = [
        '{"on": 1.0, "at": " 2024-12-02 23:30:00.5Z", "a.b": "5.", "note": " x"}',
        '{"on": 2, "note": 3}',
    ]
    for spec, file_lines in ((PAYS, csv_lines), (PRINTS, json_lines)):
        records_df = read_records(
            lines(spark, file_lines), replace(spec, columns=columns)
        )
        assert (
            collect_in_line_order(records_df, "on", "at", "`a.b`", "note") == expected
        )


def generate_fuzzed_lines() -> list[str]:
    """Return valid JSON lines, date boundary cases, and thousands of variants with one or two character mutations."""
    valid_lines = [
        '{"day":"2024-12-02","event_data":{"position":1,"value_prop":"loans"},"user_id":70}',
        '{"user_id": "-7", "event_data": {"value_prop": ": a,}b ", "position": "0"}, "day": "2023-02-28"}',
        '{"n":1.5,"day":"2024-04-30","event_data":{"position":0,"value_prop":"day"},"user_id":1,"t":["x",null]}',
        '{"day":"2024-01-31","event_data":{"position":2,"value_prop":"é"},"user_id":1,"user_id":922337203685477580}',
        '{"day":"2024-12-02","event_data":{"position":1,"value_prop":""},"user_id":7,"positio":3,"ay":"x"}',
    ]
    date_boundary_lines = [
        make_event_line(f"{y}-{m:02}-{d:02}")
        for y in (2023, 2024)
        for m in range(14)
        for d in (0, 1, *range(28, 33))
    ]
    rng = random.Random(3)
    mutated_lines = []
    for _ in range(12_000):
        text = rng.choice(valid_lines)
        for _ in range(rng.choice([1, 1, 2])):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *'{}[]",:\\ \t-+.0139nde'])
                + text[index + rng.randrange(2) :]
            )
        mutated_lines.append(text)
    return valid_lines + date_boundary_lines + mutated_lines


def test_fast_path_matches_reference_json_parser(spark):
    raw_lines = generate_fuzzed_lines()
    parsed_lines = [
        ParsedLine("prints", line_no, text, parse_json_object(text))
        for line_no, text in enumerate(raw_lines)
    ]
    object_lines = [line for line in parsed_lines if line.values is not None]
    lines_df = lines(spark, raw_lines)
    records_df = read_records(lines_df, PRINTS).drop("dataset", "delivery_id")
    assert_same_rows(
        records_df, [(line.number, *line.record()) for line in object_lines]
    )

    fast_path_lines = dict(
        to_tuples(
            split_lines(lines_df, PRINTS).filter("is_plain").select("line_no", "names")
        )
    )
    assert set(range(5)) <= set(fast_path_lines) and len(fast_path_lines) > 1000
    for line_no, extra_fields in fast_path_lines.items():
        assert sorted([*PRINTS.column_names, *extra_fields]) == sorted(
            parsed_lines[line_no].values
        ), raw_lines[line_no]
        assert None not in parsed_lines[line_no].flat()[:4], raw_lines[line_no]


def test_infers_best_matching_date_format_per_file(spark):
    files = [
        ["pay_date", "2024-12-02", '""', "02/12/2024", "2024-12-03"],
        ["total,pay_date", "1,2024-12-02", "1,02/12/2024", "1,13/12/2024"],
        ["pay_date", "12/02/2024", "12/13/2024"],
        ["pay_date", "02/12/2024"],
        ["pay_date", "31/02/2024"],
        ["total", "1"],
    ]
    dec_2, dec_3, dec_13 = (date(2024, 12, day) for day in (2, 3, 13))
    assert collect_in_line_order(
        read_dates(lines(spark, *files)),
        "date_format",
        "ambiguous",
        "pay_date",
        "valid",
    ) == [
        ("yyyy-MM-dd", False, dec_2, True),
        ("yyyy-MM-dd", False, None, True),
        ("yyyy-MM-dd", False, None, False),
        ("yyyy-MM-dd", False, dec_3, True),
        ("dd/MM/yyyy", False, None, False),
        ("dd/MM/yyyy", False, dec_2, True),
        ("dd/MM/yyyy", False, dec_13, True),
        ("MM/dd/yyyy", False, dec_2, True),
        ("MM/dd/yyyy", False, dec_13, True),
        ("dd/MM/yyyy", True, dec_2, True),
        (None, False, None, False),
        (None, False, None, True),
    ]
