"""Check each raw-text query against a line-by-line reference implementation."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.helpers import (
    assert_schema,
    assert_matches_sql,
    assert_same_rows,
    by_name,
    read_table_rows,
    to_tuples,
)
from tests.line_by_line import (
    EXPECTED_SCHEMAS,
    TABLES,
    TYPES,
    get_accepted_files,
    read_files,
    read_registered_specs,
    valid_json,
)
from tests.odd_tables import write_tables
from tests.rows import write_delivery
from weekfeat.history.queries import report_history_append
from weekfeat.plans import queries as plans
from weekfeat.plans.runs import run_from_files
from weekfeat.plans.sql import FEATURE_TABLE
from weekfeat.quality import queries as quality
from weekfeat.quality.date_formats import DATE_FORMATS
from weekfeat.sources import queries as sources
from weekfeat.streaming import queries as streaming

EVENT_DATASETS = ("taps", "prints")
REPORT_ARRAYS_SCHEMA = (
    "source_columns array<string>, missing_columns array<string>, new_columns array<string>, "
    "wrong_types array<string>, read_failed boolean, ok boolean"
)


def read_dataset_files(data_dir, datasets=TABLES):
    return [file for file in read_files(data_dir).values() if file.dataset in datasets]


def read_delivery_ids(data_dir):
    return [row["delivery_id"] for row in read_table_rows(data_dir, "deliveries")]


def write_typed_tables(output_dir, files) -> str:
    tables = defaultdict(list)
    for file in files:
        tables[file.dataset] += [
            (*line.record(), datetime(2025, 1, 1)) for line in file.records
        ]
    return write_tables(output_dir, tables)


def round_to_cents(total):
    is_valid_amount = total is not None and abs(total) < 1e16
    return Decimal(repr(total) if is_valid_amount else 0).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )


def report(file):
    if file is None:
        return 0, 0, [], [], [], [], True, False
    malformed_count = len(file.data) - len(file.records)
    return (
        len(file.data),
        malformed_count,
        sorted(file.columns),
        *file.findings(),
        False,
        file.ok,
    )


def test_read_pays_csv(spark, data_dir):
    result = sources.read_pays_csv(spark, data_dir)
    assert_schema(
        result,
        "delivery_id bigint, line_no bigint, pay_date date, total double, user_id bigint, value_prop string",
    )
    files = read_dataset_files(data_dir, ["pays"])
    assert_same_rows(
        result,
        [
            (f.delivery_id, line.number, *line.record())
            for f in files
            for line in f.records
        ],
    )


def test_read_events_ndjson(spark, data_dir):
    result = sources.read_events_ndjson(spark, data_dir)
    assert_schema(
        result,
        "dataset string, delivery_id bigint, line_no bigint, day date, "
        "event_data struct<position:bigint,value_prop:string>, user_id bigint",
    )
    files = read_dataset_files(data_dir, EVENT_DATASETS)
    expected = [
        (f.dataset, f.delivery_id, line.number, *line.record())
        for f in files
        for line in f.records
    ]
    assert_same_rows(result, expected)


def test_raw_report_pays(spark, data_dir):
    result = quality.raw_report_pays(spark, data_dir)
    assert_schema(
        result, f"delivery_id bigint, row_count bigint, {REPORT_ARRAYS_SCHEMA}"
    )
    reports = {
        key: report(read_files(data_dir).get(("pays", key)))
        for key in read_delivery_ids(data_dir)
    }
    assert_same_rows(
        result, [(key, fields[0], *fields[2:]) for key, fields in reports.items()]
    )


def test_raw_report_events(spark, data_dir):
    result = quality.raw_report_events(spark, data_dir)
    assert_schema(
        result,
        f"delivery_id bigint, dataset string, row_count bigint, malformed bigint, {REPORT_ARRAYS_SCHEMA}",
    )
    files = read_files(data_dir)
    expected = [
        (key, name, *report(files.get((name, key))))
        for key in read_delivery_ids(data_dir)
        for name in EVENT_DATASETS
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("query", "datasets", "least"),
    [
        (quality.invalid_tokens_csv, ["pays"], 0),
        (quality.invalid_tokens_ndjson, EVENT_DATASETS, 1),
    ],
    ids=by_name,
)
def test_invalid_token_counts(spark, data_dir, query, datasets, least):
    result = query(spark, data_dir)
    assert_schema(
        result,
        "spec_id bigint, delivery_id bigint, column_name string, expected string, invalid bigint",
    )
    expected = [
        (spec_id, file.delivery_id, name, schema[name], count)
        for spec_id, dataset, schema, _ in read_registered_specs(data_dir)
        if dataset in datasets
        for file in read_dataset_files(data_dir, [dataset])
        for name, count in file.invalid_counts(schema).items()
        if count >= least
    ]
    assert_same_rows(result, expected)


def test_raw_verdicts_by_spec(spark, data_dir):
    expected = []
    for spec_id, dataset, schema, allow_new in read_registered_specs(data_dir):
        for key in read_delivery_ids(data_dir):
            file = read_files(data_dir).get((dataset, key))
            missing, new, mistyped = (
                map(len, file.findings(schema)) if file else (0, 0, 0)
            )
            errors = {
                "raw_read_error": file is None,
                "raw_schema_error": missing or mistyped,
                "raw_schema_new_cols_error": new and not allow_new,
            }
            verdict = next(
                (name for name, failed in errors.items() if failed), "raw_schema_ok"
            )
            expected.append(
                (
                    spec_id,
                    key,
                    missing,
                    new,
                    mistyped,
                    verdict,
                    verdict == "raw_schema_ok",
                    bool(file),
                )
            )
    result = quality.raw_verdicts_by_spec(spark, data_dir)
    assert_schema(
        result,
        "spec_id bigint, delivery_id bigint, missing_count bigint, new_count bigint, wrong_count bigint, "
        "verdict string, passes_strict boolean, passes_lenient boolean",
    )
    assert_same_rows(result, expected)


def test_fail_fast_gate(spark, data_dir):
    def evaluate_delivery(key):
        counts = [None, None, None]
        for index, dataset in enumerate(TABLES):
            file = read_files(data_dir).get((dataset, key))
            if file is None or not file.ok:
                return (
                    key,
                    False,
                    dataset,
                    "raw_schema_error" if file else "raw_read_error",
                    *counts,
                )
            counts[index] = len(file.records)
        return key, True, None, "raw_schema_ok", *counts

    result = quality.fail_fast_gate(spark, data_dir)
    assert_schema(
        result,
        "delivery_id bigint, accepted boolean, failed_dataset string, verdict string, "
        "pay_records bigint, tap_records bigint, print_records bigint",
    )
    assert_same_rows(
        result, [evaluate_delivery(key) for key in read_delivery_ids(data_dir)]
    )


def test_error_budget_gate(spark, data_dir):
    def evaluate_delivery(key):
        files = [
            file for name in TABLES if (file := read_files(data_dir).get((name, key)))
        ]
        lines = [line for file in files for line in file.data]
        bad_count = sum(
            line.values is None
            or any(
                line.invalid(*column)
                for column in EXPECTED_SCHEMAS[line.dataset].items()
            )
            for line in lines
        )
        if len(files) < 3 or any(file.findings()[0] for file in files):
            return key, len(lines), bad_count, "incomplete"
        return (
            key,
            len(lines),
            bad_count,
            (
                "clean"
                if not bad_count
                else "tolerated" if 50 * bad_count <= len(lines) else "over_budget"
            ),
        )

    result = quality.error_budget_gate(spark, data_dir)
    assert_schema(
        result,
        "delivery_id bigint, data_lines bigint, bad_lines bigint, decision string",
    )
    assert_same_rows(
        result, [evaluate_delivery(key) for key in read_delivery_ids(data_dir)]
    )


def test_quarantine_bad_lines(spark, data_dir):
    def get_line_error(line):
        if line.values is None:
            return "not_object", []
        if not line.fits_header:
            return "field_count", []
        fields = [
            (name, line.values.get(name), dtype)
            for name, dtype in EXPECTED_SCHEMAS[line.dataset].items()
        ]
        if line.dataset != "pays" and isinstance(
            nested := line.values.get("event_data"), dict
        ):
            fields.append(("position", nested.get("position"), "int"))
        bad_columns = [
            name
            for name, value, dtype in fields
            if value is not None and line.typed(value, dtype) is None
        ]
        return ("invalid_value", sorted(bad_columns)) if bad_columns else None

    result = quality.quarantine_bad_lines(spark, data_dir)
    assert_schema(
        result,
        "dataset string, delivery_id bigint, line_no bigint, line string, reason string, bad_columns array<string>",
    )
    expected = [
        (file.dataset, file.delivery_id, line.number, line.text, *error)
        for file in read_dataset_files(data_dir)
        for line in file.data
        if (error := get_line_error(line))
    ]
    assert_same_rows(result, expected)


def test_ndjson_key_inventory(spark, data_dir):
    occurrences = defaultdict(list)
    for file in read_dataset_files(data_dir, EVENT_DATASETS):
        for line in file.records:
            for scope, fields in (
                ("top", line.values),
                ("event_data", line.values.get("event_data")),
            ):
                for key, value in fields.items() if isinstance(fields, dict) else ():
                    occurrences[file.dataset, scope, key].append(
                        (file.delivery_id, value is not None)
                    )
    result = quality.ndjson_key_inventory(spark, data_dir)
    assert_schema(
        result,
        "dataset string, scope string, key_name string, line_count bigint, filled_count bigint, file_count bigint",
    )
    expected = [
        (*key, len(rows), sum(non_null for _, non_null in rows), len(dict(rows)))
        for key, rows in occurrences.items()
    ]
    assert_same_rows(result, expected)


def test_nested_field_counts(spark, data_dir):
    def get_quality_flags(values):
        nested = values.get("event_data")
        if not isinstance(nested, dict):
            return 1, nested is None, nested is not None, 0, 0, 0, 0, 0
        position = nested.get("position")
        is_invalid = position is not None and not valid_json(position, "int")
        extra = set(nested) - {"position", "value_prop"}
        collisions = set(nested) & set(values)
        return (
            1,
            0,
            0,
            position is None,
            is_invalid,
            nested.get("value_prop") is None,
            bool(extra),
            bool(collisions),
        )

    result = quality.nested_field_check(spark, data_dir)
    assert_schema(
        result,
        "dataset string, delivery_id bigint, objects bigint, data_absent bigint, data_not_object bigint, "
        "position_absent bigint, position_invalid bigint, value_prop_absent bigint, extra_fields bigint, "
        "collisions bigint",
    )
    expected = [
        (
            file.dataset,
            file.delivery_id,
            *map(
                sum,
                zip(
                    *[get_quality_flags(line.values) for line in file.records],
                    strict=True,
                ),
            ),
        )
        for file in read_dataset_files(data_dir, EVENT_DATASETS)
        if file.records
    ]
    assert_same_rows(result, expected)


def test_new_column_types(spark, data_dir):
    files_by_column = defaultdict(list)
    for file in read_dataset_files(data_dir):
        for name in file.findings()[1]:
            files_by_column[file.dataset, name].append(file)
    expected = []
    for (dataset, name), files in files_by_column.items():
        non_null_lines = [
            line
            for file in files
            for line in file.records
            if line.values.get(name) is not None
        ]
        valid_counts = [
            sum(not line.invalid(name, dtype) for line in non_null_lines)
            for dtype in TYPES
        ]
        expected.append((dataset, name, len(files), len(non_null_lines), *valid_counts))
    result = quality.new_column_types(spark, data_dir)
    assert_schema(
        result,
        "dataset string, column_name string, file_count bigint, value_count bigint, as_int bigint, "
        "as_float bigint, as_bool bigint, as_date bigint, as_datetime bigint",
    )
    assert_same_rows(result, expected)


def test_infers_date_format_per_file(spark, data_dir):
    def parse_date(text, date_format):
        pattern = (
            date_format.replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d")
        )
        try:
            day = datetime.strptime(text or "", pattern).date()
        except ValueError:
            return None
        return day if day.strftime(pattern) == text else None

    expected = []
    for file in read_dataset_files(data_dir, ["pays"]):
        raw_dates = {line.number: line.values.get("pay_date") for line in file.records}
        match_counts = {
            fmt: sum(parse_date(text, fmt) is not None for text in raw_dates.values())
            for fmt in DATE_FORMATS
        }
        best_fmt, *tied = [
            fmt
            for fmt, count in match_counts.items()
            if 0 < count == max(match_counts.values())
        ] or [None]
        for line_no, text in raw_dates.items():
            day = best_fmt and parse_date(text, best_fmt)
            expected.append(
                (
                    file.delivery_id,
                    line_no,
                    text,
                    best_fmt,
                    bool(tied),
                    day,
                    text is None or day is not None,
                )
            )
    assert_same_rows(quality.csv_date_format_inference(spark, data_dir), expected)


def test_report_history_append(spark, data_dir):
    expected = [
        (
            *(row[name] for name in ("feed_id", "run_ts")),
            None,
            *(
                row[name]
                for name in (
                    "dataset",
                    "stage",
                    "row_count",
                    "missing_columns",
                    "new_columns",
                )
            ),
            sum(entry["invalid"] or 0 for entry in row["wrong_types"] or () if entry),
            row["ok"],
        )
        for row in read_table_rows(data_dir, "report_history")
    ]
    for delivery in read_table_rows(data_dir, "deliveries"):
        for dataset in TABLES:
            report_fields = 0, [], [], 0, False
            if file := read_files(data_dir).get((dataset, delivery["delivery_id"])):
                invalid_count = sum(
                    file.invalid_counts(EXPECTED_SCHEMAS[dataset]).values()
                )
                report_fields = (
                    len(file.data),
                    *file.findings()[:2],
                    invalid_count,
                    file.ok,
                )
            metadata = [
                delivery[name] for name in ("feed_id", "landed_at", "delivery_id")
            ]
            expected.append((*metadata, dataset, "raw", *report_fields))
    result = report_history_append(spark, data_dir)
    assert_schema(
        result,
        "feed_id bigint, run_ts timestamp_ntz, delivery_id bigint, dataset string, stage string, row_count bigint, "
        "missing_columns array<string>, new_columns array<string>, invalid_values bigint, ok boolean",
    )
    assert_same_rows(result, expected)


def test_load_and_prepare_sources(spark, data_dir):
    result = plans.load_and_prepare_sources(spark, data_dir)
    assert_schema(
        result,
        "dataset string, delivery_id bigint, line_no bigint, day date, position bigint, value_prop string, "
        "user_id bigint, total double",
    )
    files = get_accepted_files(data_dir)
    expected = [
        (f.dataset, f.delivery_id, line.number, *line.flat())
        for f in files
        for line in f.records
    ]
    assert_same_rows(result, expected)


def test_full_run_builds_features_from_accepted_files(spark, data_dir, tmp_path):
    typed_dir = write_typed_tables(tmp_path, get_accepted_files(data_dir))
    assert_matches_sql(
        plans.full_run_from_files(spark, data_dir), typed_dir, FEATURE_TABLE
    )


def test_feature_lineage(spark, data_dir):
    def get_week_start(day):
        return day and day - timedelta(days=day.weekday())

    records = [
        (file, line.number, *line.flat())
        for file in get_accepted_files(data_dir)
        for line in file.records
    ]
    weeks = {
        name: {
            get_week_start(record[2]) for record in records if record[0].dataset == name
        }
        for name in TABLES
    }
    weeks = {
        name: sorted(starts, key=lambda week: (week is not None, week))
        for name, starts in weeks.items()
    }
    last_week = set(filter(None, weeks["prints"][-1:]))
    print_keys = {
        record[4:6]
        for record in records
        if record[0].dataset == "prints" and get_week_start(record[2]) in last_week
    }
    lineage = defaultdict(list)
    for file, line_no, day, _, value_prop, user_id, total in records:
        if (
            day
            and get_week_start(day) in weeks[file.dataset][-4:][:3]
            and (value_prop, user_id) in print_keys
        ):
            lineage[user_id, value_prop, file.dataset, file.delivery_id].append(
                (line_no, round_to_cents(total))
            )
    expected = [
        (*key, len(rows), rows[0][0], rows[-1][0], sum(amount for _, amount in rows))
        for key, rows in lineage.items()
        if None not in key
    ]
    result = plans.feature_lineage(spark, data_dir)
    assert_schema(
        result,
        "user_id bigint, value_prop string, dataset string, delivery_id bigint, record_count bigint, "
        "first_line bigint, last_line bigint, spend decimal(28,2)",
    )
    assert_same_rows(result, expected)


def test_raw_failure_summary(spark, data_dir):
    stats_by_cause = defaultdict(list)
    for delivery in read_table_rows(data_dir, "deliveries"):
        reports = {
            name: report(read_files(data_dir).get((name, delivery["delivery_id"])))
            for name in TABLES
        }
        failure_count = sum(not fields[-1] for fields in reports.values())
        for name, (
            row_count,
            _,
            _,
            missing,
            _,
            mistyped,
            read_failed,
            ok,
        ) in reports.items():
            verdict = (
                "raw_read_error"
                if read_failed
                else "raw_schema_ok" if ok else "raw_schema_error"
            )
            file_stats = (delivery["feed_id"], row_count, not ok and failure_count == 1)
            stats_by_cause[name, verdict, ",".join(missing), ",".join(mistyped)].append(
                file_stats
            )
    expected = []
    for cause, stats in stats_by_cause.items():
        feed_ids, row_count, sole_failure_flags = zip(*stats, strict=True)
        expected.append(
            (
                *cause,
                len(stats),
                len(set(feed_ids)),
                sum(row_count),
                sum(sole_failure_flags),
            )
        )
    assert_same_rows(quality.raw_failure_summary(spark, data_dir), expected)


def test_run_from_files_on_disk_matches_reference_features(spark, sample_dir, tmp_path):
    files_by_delivery = defaultdict(lambda: defaultdict(list))
    for dataset, table in TABLES.items():
        for key, _, line in sorted(to_tuples(read_table_rows(sample_dir, table))):
            files_by_delivery[key][dataset].append(line)
    for key, files in files_by_delivery.items():
        write_delivery(
            tmp_path / "raw" / str(key),
            **{dataset: files.get(dataset) for dataset in TABLES},
        )
    export = run_from_files(
        spark, f"{tmp_path}/raw", f"{tmp_path}/out", f"{tmp_path}/reports"
    )
    typed_dir = write_typed_tables(tmp_path / "typed", get_accepted_files(sample_dir))
    assert_matches_sql(export.read_csv(spark), typed_dir, FEATURE_TABLE)


def test_unchecked_export_builds_features_from_all_files(spark, data_dir, tmp_path):
    typed_dir = write_typed_tables(tmp_path, read_dataset_files(data_dir))
    expected_sql = f"SELECT *, DATE '2025-01-20' AS run_date FROM ({FEATURE_TABLE})"
    assert_matches_sql(
        plans.unchecked_dated_export(spark, data_dir), typed_dir, expected_sql
    )


def test_stream_delivery_ingest(spark, data_dir):
    daily_records = defaultdict(list)
    listed_ids = set(read_delivery_ids(data_dir))
    for file in (
        file for file in get_accepted_files(data_dir) if file.delivery_id in listed_ids
    ):
        for day, _, _, user_id, total in (line.flat() for line in file.records):
            daily_records[file.dataset, day].append(
                (file.delivery_id, user_id, round_to_cents(total))
            )
    expected = []
    for key, records in daily_records.items():
        delivery_ids, user_ids, amounts = zip(*records, strict=True)
        expected.append(
            (
                *key,
                len(records),
                len(set(delivery_ids)),
                len(set(user_ids) - {None}),
                sum(amounts),
            )
        )
    result = streaming.stream_delivery_ingest(spark, data_dir)
    assert_schema(
        result,
        "dataset string, day date, record_count bigint, delivery_count bigint, users bigint, spend decimal(28,2)",
    )
    assert_same_rows(result, expected)


def test_stream_line_quality(spark, data_dir):
    expected = [
        (
            file.dataset,
            file.delivery_id,
            file.line_count - len(file.data),
            len(file.records),
            len(file.data) - len(file.records),
            *[
                sum(line.invalid(*column) for line in file.data)
                for column in (("day", "date"), ("user_id", "int"))
            ],
        )
        for file in read_dataset_files(data_dir, EVENT_DATASETS)
    ]
    result = streaming.stream_line_quality(spark, data_dir)
    assert_schema(
        result,
        "dataset string, delivery_id bigint, blank_lines bigint, object_lines bigint, malformed_lines bigint, "
        "invalid_day bigint, invalid_user_id bigint",
    )
    assert_same_rows(result, expected)
