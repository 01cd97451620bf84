"""Line-by-line reference parsers for the file formats, built on the standard library to verify the Spark jobs."""

import csv
import json
from dataclasses import dataclass, field
from datetime import date, time
from functools import cache

from tests.helpers import read_table_rows

WHITESPACE = " \t\r\n"
TYPES = ("int", "float", "bool", "date", "datetime")
TABLES = {"pays": "pay_lines", "taps": "tap_lines", "prints": "print_lines"}
_EVENT_COLUMNS = {"day": "date", "event_data": "struct", "user_id": "int"}
EXPECTED_SCHEMAS = {
    "pays": {
        "pay_date": "date",
        "total": "float",
        "user_id": "int",
        "value_prop": "string",
    },
    "taps": _EVENT_COLUMNS,
    "prints": _EVENT_COLUMNS,
}


def _is_digits(text: str) -> bool:
    return text.isascii() and text.isdigit()


def _strip_sign(text: str) -> str:
    return text[1:] if text[:1] in ("+", "-") else text


def _can_parse(parse, text: str, digit_mask: str) -> bool:
    if "".join("9" if _is_digits(char) else char for char in text) != digit_mask:
        return False
    try:
        parse(text)
    except ValueError:
        return False
    return True


def _is_datetime(text: str) -> bool:
    suffix = text[19:]
    if suffix.endswith("Z"):
        suffix = suffix[:-1]
    elif suffix[-6:-5] in ("+", "-") and _can_parse(
        time.fromisoformat, suffix[-5:], "99:99"
    ):
        suffix = suffix[:-6]
    return (
        valid_text(text[:10], "date")
        and text[10:11] in ("T", " ")
        and _can_parse(time.fromisoformat, text[11:19], "99:99:99")
        and (not suffix or (suffix[0] == "." and _is_digits(suffix[1:])))
    )


def valid_text(text: str, kind: str | None) -> bool:
    if kind == "int":
        return _is_digits(_strip_sign(text))
    if kind == "float":
        mantissa, has_exponent, exponent = (
            _strip_sign(text).replace("E", "e").partition("e")
        )
        return _is_digits(mantissa.replace(".", "", 1)) and (
            not has_exponent or _is_digits(_strip_sign(exponent))
        )
    if kind == "bool":
        return text.lower() in ("true", "false", "t", "f", "yes", "no", "1", "0")
    if kind == "date":
        return _can_parse(date.fromisoformat, text, "9999-99-99")
    return kind != "datetime" or _is_datetime(text)


def valid_json(value, kind: str | None) -> bool:
    if kind not in TYPES:
        return True
    if isinstance(value, str):
        candidate_types = ("date", "datetime") if kind.startswith("date") else (kind,)
        return any(
            valid_text(value.strip(WHITESPACE), candidate)
            for candidate in candidate_types
        )
    accepted_types = {"int": int, "float": (int, float), "bool": (int, float)}.get(
        kind, ()
    )
    return isinstance(value, accepted_types) and (kind != "bool" or value in (0, 1))


def parse_json_object(text: str) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@dataclass
class ParsedLine:
    """A parsed data line. ``values`` is ``None`` if the line could not be parsed as a record."""

    dataset: str
    number: int
    text: str
    values: dict | None
    fits_header: bool = True

    def invalid(self, column: str, kind: str | None) -> bool:
        value = (self.values or {}).get(column)
        return value is not None and not self.accepts(value, kind)

    def accepts(self, value, kind: str | None) -> bool:
        return (valid_text if self.dataset == "pays" else valid_json)(value, kind)

    def typed(self, value, kind: str):
        if value is None or not self.accepts(value, kind):
            return None
        if kind == "int":
            return int(value) if -(2**63) <= int(value) < 2**63 else None
        if kind == "float":
            return float(value)
        if kind == "date":
            return date.fromisoformat(value.strip(WHITESPACE)[:10])
        if kind == "struct":
            if not isinstance(value, dict):
                return None
            return self.typed(value.get("position"), "int"), self.typed(
                value.get("value_prop"), "string"
            )
        return value if isinstance(value, str) else None

    def record(self) -> tuple:
        return tuple(
            self.typed(self.values.get(name), kind)
            for name, kind in EXPECTED_SCHEMAS[self.dataset].items()
        )

    def flat(self) -> tuple:
        """Flatten the record to ``(day, position, category, user_id, total)``."""
        if self.dataset == "pays":
            day, total, user_id, category = self.record()
            return day, None, category, user_id, total
        day, event_data, user_id = self.record()
        return day, *(event_data or (None, None)), user_id, None


@dataclass
class ParsedFile:
    dataset: str
    delivery_id: int
    line_count: int = 0
    columns: set[str] = field(default_factory=set)
    data: list[ParsedLine] = field(default_factory=list)

    @property
    def records(self) -> list[ParsedLine]:
        return [line for line in self.data if line.values is not None]

    def invalid_counts(self, schema: dict) -> dict[str, int]:
        present_columns = sorted(self.columns.intersection(schema))
        return {
            name: sum(line.invalid(name, schema[name]) for line in self.data)
            for name in present_columns
        }

    def findings(self, schema: dict | None = None) -> tuple[list, list, list]:
        """Return the missing columns, new columns and columns with type mismatches."""
        schema = EXPECTED_SCHEMAS[self.dataset] if schema is None else schema
        type_mismatches = [
            name for name, count in self.invalid_counts(schema).items() if count
        ]
        return (
            sorted(set(schema) - self.columns),
            sorted(self.columns - set(schema)),
            type_mismatches,
        )

    @property
    def ok(self) -> bool:
        missing_columns, _, type_mismatches = self.findings()
        return not missing_columns and not type_mismatches


@cache
def read_files(data_dir: str) -> dict[tuple[str, int], ParsedFile]:
    files: dict[tuple[str, int], ParsedFile] = {}
    headers: dict[int, list[str]] = {}
    for dataset, table in TABLES.items():
        for delivery_id, line_number, text in sorted(
            tuple(row.values()) for row in read_table_rows(data_dir, table)
        ):
            file = files.setdefault(
                (dataset, delivery_id), ParsedFile(dataset, delivery_id)
            )
            file.line_count += 1
            if not text.strip(WHITESPACE):
                continue
            if dataset != "pays":
                file.data.append(
                    ParsedLine(dataset, line_number, text, parse_json_object(text))
                )
                file.columns.update(file.data[-1].values or ())
                continue
            fields = next(csv.reader([text]))
            if delivery_id not in headers:
                headers[delivery_id] = fields
                file.columns = set(fields) - {""}
                continue
            values = {
                name: value or None
                for name, value in reversed(
                    list(zip(headers[delivery_id], fields, strict=False))
                )
            }
            file.data.append(
                ParsedLine(
                    dataset,
                    line_number,
                    text,
                    values,
                    len(fields) == len(headers[delivery_id]),
                )
            )
    return files


def get_accepted_files(data_dir: str) -> list[ParsedFile]:
    valid_keys = {key for key, file in read_files(data_dir).items() if file.ok}
    return [
        file
        for file in read_files(data_dir).values()
        if all((name, file.delivery_id) in valid_keys for name in TABLES)
    ]


def read_registered_specs(data_dir: str) -> list[tuple[int, str, dict, bool]]:
    specs = []
    for row in read_table_rows(data_dir, "dataset_specs"):
        named_entries = [
            entry
            for entry in row["raw_schema"]
            if entry and entry["column_name"] is not None
        ]
        schema = {
            entry["column_name"]: entry["expected"] for entry in reversed(named_entries)
        }
        if row["dataset"] in TABLES:
            specs.append(
                (row["spec_id"], row["dataset"], schema, row["allow_new_columns"])
            )
    return specs
