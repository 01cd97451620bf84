"""Generators for small tables of edge-case rows. All data, including the corrupt lines, is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_INT = pa.int64()
_TEXT = pa.string()
_REAL = pa.float64()
_DAY = pa.date32()
_TIME = pa.timestamp("us")
_STRING_LIST = pa.list_(_TEXT)
_EVENT_COLUMNS = {
    "day": _DAY,
    "event_data": pa.struct({"position": _INT, "value_prop": _TEXT}),
    "user_id": _INT,
    "landed_at": _TIME,
}
_LINE_COLUMNS = {"delivery_id": _INT, "line_no": _INT, "line": _TEXT}
TABLE_SCHEMAS = {
    "prints": _EVENT_COLUMNS,
    "taps": _EVENT_COLUMNS,
    "pays": {
        "pay_date": _DAY,
        "total": _REAL,
        "user_id": _INT,
        "value_prop": _TEXT,
        "landed_at": _TIME,
    },
    "deliveries": {"delivery_id": _INT, "feed_id": _INT, "landed_at": _TIME},
    "print_lines": _LINE_COLUMNS,
    "tap_lines": _LINE_COLUMNS,
    "pay_lines": _LINE_COLUMNS,
    "report_history": {
        "report_id": _INT,
        "feed_id": _INT,
        "run_ts": _TIME,
        "dataset": _TEXT,
        "stage": _TEXT,
        "row_count": _INT,
        "present_columns": _STRING_LIST,
        "missing_columns": _STRING_LIST,
        "new_columns": _STRING_LIST,
        "wrong_types": pa.list_(
            pa.struct({"column_name": _TEXT, "expected": _TEXT, "invalid": _INT})
        ),
        "read_error": _TEXT,
        "ok": pa.bool_(),
    },
    "dataset_specs": {
        "spec_id": _INT,
        "dataset": _TEXT,
        "raw_schema": pa.list_(pa.struct({"column_name": _TEXT, "expected": _TEXT})),
        "flat_columns": _STRING_LIST,
        "allow_new_columns": pa.bool_(),
    },
    "value_rules": {
        "rule_id": _INT,
        "dataset": _TEXT,
        "column_name": _TEXT,
        "rule_type": _TEXT,
        "min_value": _REAL,
        "max_value": _REAL,
        "allowed": _STRING_LIST,
    },
    "events": {
        "event_id": _INT,
        "ts": _TIME,
        "user_id": _INT,
        "event_type": _TEXT,
        "value": _REAL,
        "props": _TEXT,
    },
    "orders": {
        "o_orderkey": _INT,
        "o_custkey": _INT,
        "o_totalprice": _REAL,
        "o_orderdate": _TIME,
    },
}

USERS = [7] * 6 + [1, 2, 3, 0, -5, 2**63 - 1, -(2**63), None]
CATEGORIES = (
    ["loans"] * 14
    + ["cards"] * 6
    + [
        "Loans",
        " loans",
        "",
        " ",
        "null",
        None,
        "café",
        "café",
        "CAFÉ",
        "\U0001f381",
        "～",
        'a "b", c',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "#hash",
        '""',
        "\ttab",
    ]
)
TOTALS = [
    0.1,
    0.2,
    0.7,
    19.99,
    19.99,
    250.5,
    -3.75,
    -0.4,
    0.0,
    123456.78,
    1e16,
    math.nan,
    math.inf,
    -math.inf,
    None,
]

CSV_CELLS = {
    "pay_date": [
        "2024-02-30",
        "2024",
        "0000-01-01",
        " 2024-12-02",
        "02/12/2024",
        "2024-12-02T10:00:00",
        "2024-1-2",
    ],
    "total": [
        "NaN",
        "inf",
        "1d",
        " 1.5",
        "1,5",
        ".",
        "1e",
        "0x10",
        "5.",
        ".5",
        "-1E+2",
        "1e999",
    ],
    "user_id": [
        "x",
        "1.0",
        " 7",
        "٣",
        "+",
        "9223372036854775808",
        "-9223372036854775808",
        "+007",
    ],
    "value_prop": ['a "b", c', "back\\", " pad ", "null", '"', ","],
    "flag": ["TRUE", "no", "t", "maybe", " 1", "0", "2"],
    "at": [
        "2024-12-02T23:59:59",
        "2024-12-02 10:00:00.5+23:30",
        "2024-12-02T24:00:00",
        "2024-12-02",
        "noon",
    ],
}
JSON_VALUES = [
    "null",
    "true",
    "false",
    "0",
    "-0",
    "1",
    "1.0",
    "-0.0",
    "5.0",
    "1e3",
    "1e999",
    "9223372036854775808",
    "7" * 50,
    "3" * 1100,
    '"true"',
    '" +17 "',
    '"17\\n"',
    '"\\u0031"',
    '""',
    '" "',
    '"5."',
    '"NaN"',
    '"Infinity"',
    '"Yes"',
    '"1.0"',
    '"\\"Infinity\\""',
    '"\\u00a07"',
    "[]",
    "[1]",
    "{}",
    '{"position":1}',
    '"{\\"position\\":1}"',
    '"2024-12-02"',
    '"\\t2024-12-02 "',
    '"2024-12-02T23:30:00-05:00"',
    '"2024-12-02 10:00:00.1234567Z"',
    '"2024-02-30"',
    '"2024-12-02T10:00"',
    '"2024-12-02 x"',
    "20241202",
    '"a\\\\"',
    '"q\\": \\""',
    '"\\u0022 x"',
]
INVALID_JSON_OBJECTS = [
    "",
    " \t",
    "null",
    "42",
    '"text"',
    "[{}]",
    "<html>",
    "{",
    '{"day":',
    '{"a":1} x',
    '{"a":1}{"b":2}',
    '{"a":1}]',
    '{"a":1},{"end":null}]',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":1,}',
    '{"a":"\\x"}',
    '{"a":"\t"}',
    " ",
    '{"a":1} // note',
    "﻿{}",
]
PROPS = [
    '{"k": 7}',
    '{"k": 3}',
    '{"k": -8}',
    '{"k": "7"}',
    '{"k": 7.0}',
    '{"k": true}',
    "[7]",
    "{",
    None,
    '{"k": 9223372036854775808}',
    '{"K": 7}',
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in ``TABLE_SCHEMAS`` as Parquet. Tables missing from ``tables`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        **_generate_typed_sources(rng),
        **_generate_raw_files(rng),
        "report_history": _generate_reports(rng),
        "dataset_specs": _build_specs(),
        "value_rules": _build_rules(),
        "events": [
            (
                rng.randint(-20, 200),
                _maybe_null(rng, _random_timestamp(rng, 40)),
                rng.choice(USERS),
                rng.choice(["view", "view", "click", "purchase", "View", None]),
                rng.choice(TOTALS),
                rng.choice(PROPS[:3] * 4 + PROPS),
            )
            for _ in range(600)
        ],
        "orders": [
            (
                key,
                rng.choice(USERS),
                rng.choice(TOTALS),
                _maybe_null(rng, _random_timestamp(rng, 900)),
            )
            for key in range(300)
        ],
    }


def _maybe_null(rng, value):
    return None if rng.random() < 0.05 else value


def _random_timestamp(rng, days: int) -> datetime:
    return datetime(2024, 11, 1) + timedelta(hours=6 * rng.randrange(4 * days))


def _generate_typed_sources(rng) -> dict[str, list[tuple]]:
    def generate_day_and_landed_at(weeks):
        day = date(2024, 10, 28) + timedelta(
            weeks=rng.choice(weeks), days=rng.choice([0, 0, 1, 2, 6])
        )
        delay = timedelta(
            days=rng.choice([0, 0, 0, 0, 1, 2, 4, 7, 8, 30, -1]),
            hours=rng.choice([0, 0, 12]),
            microseconds=rng.choice([0, 0, 1, -1]),
        )
        return _maybe_null(rng, day), datetime.combine(day, datetime.min.time()) + delay

    def generate_event(weeks):
        day, landed_at = generate_day_and_landed_at(weeks)
        event_data = _maybe_null(
            rng, (rng.choice([0, 0, 0, 1, 2, 9, None]), rng.choice(CATEGORIES))
        )
        return day, event_data, rng.choice(USERS), landed_at

    def generate_payment(weeks):
        day, landed_at = generate_day_and_landed_at(weeks)
        return (
            day,
            rng.choice(TOTALS),
            rng.choice(USERS),
            rng.choice(CATEGORIES),
            landed_at,
        )

    tables = {
        "prints": [
            generate_event([0, 1, 2, 4, 5, 6, 8, 9, 10, 11]) for _ in range(1500)
        ],
        "taps": [generate_event([1, 9, 11]) for _ in range(400)],
        "pays": [generate_payment([2, 3, 5, 6, 9, 10, 11, 14]) for _ in range(500)],
    }
    return {name: rows + rng.sample(rows, 40) for name, rows in tables.items()}


def _generate_raw_files(rng) -> dict[str, list[tuple]]:
    line_generators = {
        "pay_lines": _generate_csv_lines,
        "tap_lines": _generate_json_lines,
        "print_lines": _generate_json_lines,
    }
    tables = {
        "deliveries": [
            (delivery_id, delivery_id % 3, _random_timestamp(rng, 2))
            for delivery_id in range(3, 75)
        ]
    }
    for name, generate_lines in line_generators.items():
        files = {
            delivery_id: generate_lines(rng, rng.choice([0, 0, 0, 0, 0.01, 0.4]))
            for delivery_id in range(60)
            if rng.random() < 0.95
        }
        files |= {
            60: files[max(files)],
            61: [" ", ""],
            62: ["pay_date,total,user_id,value_prop"],
        }
        files |= {
            63: files[60],
            66: files[60],
            69: files[60][::-1],
            72: [*files[60], ""],
            64: files[60],
        }
        tables[name] = [
            (delivery_id, line_no, line)
            for delivery_id, lines in files.items()
            for line_no, line in zip(
                sorted(rng.sample(range(-(10**5), 10**6), len(lines))),
                lines,
                strict=True,
            )
        ]
        rng.shuffle(tables[name])
    return tables


def _random_date_string(rng) -> str:
    return _random_timestamp(rng, 42).date().isoformat()


def _generate_csv_lines(rng, dirt: float) -> list[str]:
    def maybe_quote(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or '"' in text or rng.random() < 0.2
            else text
        )

    def generate_cell(column):
        valid_values = {
            "pay_date": _random_date_string(rng),
            "total": "12.75",
            "user_id": rng.choice("127"),
            "value_prop": "loans",
        }
        use_edge_case = rng.random() < dirt or column not in valid_values
        return (
            _maybe_null(
                rng,
                (
                    rng.choice(CSV_CELLS.get(column, ["1"]))
                    if use_edge_case
                    else valid_values[column]
                ),
            )
            or ""
        )

    header = [
        column
        for column in ("pay_date", "total", "user_id", "value_prop")
        if rng.random() >= dirt / 4
    ]
    header += rng.sample(
        ["flag", "at", "", "", "total", "Total", "a.b", "x,y", " user_id"],
        rng.randrange(4),
    )
    rng.shuffle(header)
    rows = [
        [generate_cell(column) for column in header] for _ in range(rng.randrange(40))
    ]
    lines = [
        ",".join(
            map(maybe_quote, rng.choice([row] * 18 + [row[:-1], [*row, "more"], []]))
        )
        for row in rows
    ]
    return [*rng.choice([[], ["", " \t"]]), ",".join(map(maybe_quote, header)), *lines]


def _generate_json_lines(rng, dirt: float) -> list[str]:
    def generate_object(valid_fields, extra_keys, corruption_rate):
        pairs = [
            (key, rng.choice(JSON_VALUES) if rng.random() < corruption_rate else text)
            for key, text in valid_fields.items()
        ]
        pairs += [
            (key, rng.choice(JSON_VALUES))
            for key in rng.sample(extra_keys, rng.randrange(3))
        ]
        rng.shuffle(pairs)
        duplicate_key_pairs = [
            (key, rng.choice(JSON_VALUES))
            for key in valid_fields
            if rng.random() < 0.05
        ]
        whitespace = rng.choice(["", " ", "\t"])
        output_pairs = (
            duplicate_key_pairs + pairs
            if duplicate_key_pairs or rng.random() < 0.9
            else pairs[1:]
        )
        return (
            "{"
            + ",".join(
                f'{whitespace}"{key}"{whitespace}:{whitespace}{text}'
                for key, text in output_pairs
            )
            + "}"
        )

    def generate_line():
        if rng.random() < max(dirt / 2, 0.01):
            return rng.choice(INVALID_JSON_OBJECTS)
        category = json.dumps(rng.choice(CATEGORIES), ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.4:
            extra_fields = rng.choice(
                [
                    "",
                    "",
                    ',"flag":true',
                    ',"ratio":"x","at":[1]',
                    ',"position":2',
                    ',"flag":null',
                ]
            )
            event_data = f'{{"position":0,"value_prop":{category}}}'
            return f'{{"day":"{_random_date_string(rng)}","event_data":{event_data},"user_id":7{extra_fields}}}'
        nested_object = generate_object(
            {"position": "1", "value_prop": category},
            ["user_id", "Position", "flag"],
            0.2,
        )
        valid_fields = {
            rng.choice(["day", "d\\u0061y"]): f'"{_random_date_string(rng)}"',
            "event_data": nested_object,
            "user_id": "7",
        }
        extra_keys = ["flag", "at", "ratio", "", "a.b", " day", "Day", "end", 'q\\"']
        return generate_object(valid_fields, extra_keys, dirt) + rng.choice(
            ["", " ", "\r"]
        )

    return [generate_line() for _ in range(rng.choice([1, 20, 40, 40]))]


def _generate_reports(rng) -> list[tuple]:
    column_lists = [["a", "b"]] * 8 + [
        ["b", "a", "a", None],
        ["a"],
        ["a", "b", "\U0001f381", "～"],
        [],
        None,
    ]
    wrong_types = [
        [],
        [],
        None,
        [("a", "int", 3), ("b", "date", None), None],
        [("a", "int", 40)],
    ]
    dataset_stages = [
        name.split("/")
        for name in "pays/raw taps/raw taps/flat prints/raw prints/flat pays/Raw".split()
    ]
    rows = []
    for _ in range(200):
        feed_id = rng.choice([1, 1, 1, 2, 3])
        run_ts = datetime(2024, 3, 10, 2) + timedelta(
            weeks=rng.choice([0, 0, 1, 2, 7, 12]), minutes=rng.randrange(150)
        )
        for dataset, stage in dataset_stages:
            rows += [
                (
                    feed_id,
                    run_ts,
                    dataset,
                    stage,
                    rng.choice([100, 100, 101, 200, 201, 50, 49, 0, -4, None]),
                    rng.choice(column_lists),
                    rng.choice(column_lists),
                    None,
                    rng.choice(wrong_types),
                    rng.choice([None] * 10 + ["", "unreadable"]),
                    rng.random() < 0.8,
                )
                for _ in range(rng.choice([1] * 8 + [0, 2]))
            ]
    rng.shuffle(rows)
    return [(report_id - 5, *row) for report_id, row in enumerate(rows)]


def _build_specs() -> list[tuple]:
    event_schema = [("day", "date"), ("event_data", "struct"), ("user_id", "int")]
    payment_schema = [
        ("pay_date", "date"),
        ("total", "float"),
        ("user_id", "int"),
        ("value_prop", "string"),
    ]
    return [
        (1, "pays", payment_schema, [], False),
        (
            2,
            "pays",
            [
                ("flag", "bool"),
                ("at", "datetime"),
                ("flag", "int"),
                (None, "int"),
                None,
            ],
            [],
            True,
        ),
        (
            3,
            "pays",
            [
                ("total", "int"),
                ("a.b", None),
                ("at", "date"),
                ("it's `${x}`", "int"),
                ("", "int"),
            ],
            [],
            True,
        ),
        (
            4,
            "taps",
            event_schema,
            ["user_id", None, "day", "user_id", "landed_at"],
            False,
        ),
        (5, "taps", [], [], False),
        (
            6,
            "prints",
            [*event_schema, ("flag", "bool"), ("at", "datetime"), ("ratio", "float")],
            ["day", "Day"],
            True,
        ),
        (
            7,
            "prints",
            [("a.b", "int"), ("", "date"), ("flag", "list"), ("day", "INT")],
            ["event_data"],
            True,
        ),
        (8, "Prints", event_schema, ["day"], True),
    ]


def _build_rules() -> list[tuple]:
    rules = [
        ("prints", "day", "not_null", None, None, None),
        ("prints", "position", "range", 0.5, 2.5, None),
        ("prints", "user_id", "range", math.nan, 5.0, None),
        ("prints", "user_id", "range", -math.inf, 1e300, None),
        ("prints", "value_prop", "in_set", None, None, ["loans", None, "", "it's"]),
        ("taps", "value_prop", "in_set", None, None, None),
        ("taps", "position", "range", math.inf, None, None),
        ("pays", "total", "range", None, None, None),
        ("pays", "total", "range", 0.0, 250.5, None),
        ("pays", "total", "not_null", None, None, None),
        ("pays", "pay_date", "not_null", 1.0, 0.0, []),
        ("pays", "day", "not_null", None, None, None),
        ("pays", "value_prop", "range", 0.0, 1.0, None),
        ("taps", "user_id", "in_set", None, None, ["7"]),
        ("taps", "landed_at", "not_null", None, None, None),
        ("taps", "event_data", "not_null", None, None, None),
        ("Taps", "day", "not_null", None, None, None),
        ("taps", "day", "unique", None, None, None),
    ]
    return [(2**40 - 3 * index, *rule) for index, rule in enumerate(rules)]
