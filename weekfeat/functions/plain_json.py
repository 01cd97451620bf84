"""A fast path for simple, valid JSON lines.

JSON parsing is the largest cost of validation and loading, and most lines don't need it. A line is *plain* if
it contains every declared column, each with a valid value in its simplest form, and any extra members are
simple and free of escapes. A single regex verifies this at a fraction of the parser's cost, and the values
are then extracted by a substring search for their keys.

This only affects how a line is read. All other lines fall back to the full parser (see ``json_text``).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekfeat.specs import SPARK_TYPES, Field

_COMMA = ", *"
_UP_TO_18_DIGITS = r"\d+(?<!\d{19})"
_INTEGER = rf"-?(?!0\d){_UP_TO_18_DIGITS}"
_NUMBER = rf"{_INTEGER}(?:\.{_UP_TO_18_DIGITS})?"
_STRING = r'"[^"\\\p{Cntrl}]*"'
_SHORT_WORD = r"\w+(?<!\w{64})"
_NON_LEAP_MONTH_DAY = (
    r"(?!02-29|02-3|(?:04|06|09|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
)
_SCALAR = f"(?:{_STRING}|{_NUMBER}|true|false|null)"
_UNDECLARED_VALUE = rf"(?:{_SCALAR}|\[(?:{_SCALAR}(?:{_COMMA}{_SCALAR})*+)?\])"

# Regex for the plain form of each declared type.
_PATTERNS_BY_TYPE = {
    "int": f'(?:{_INTEGER}|"{_INTEGER}")',
    "float": f'(?:{_NUMBER}|"{_NUMBER}")',
    "bool": "(?:true|false)",
    "date": rf'"(?!0000)\d\d\d\d-{_NON_LEAP_MONTH_DAY}"',
    "string": _STRING,
}

# Nested objects with up to this many fields match in any field order; larger ones only in the declared order.
_MAX_PERMUTED_FIELDS = 3


def is_plain(line: Column, columns: Sequence[Field]) -> Column:
    """Check whether a line is plain. Always false if the fast path does not support the declared schema."""
    if not _are_searchable(columns):
        return F.lit(False)
    declared_key = "|".join(field.name for field in _flatten_fields(columns))
    undeclared = rf'"(?!(?:{declared_key})"){_SHORT_WORD}": *{_UNDECLARED_VALUE}'
    # Each declared member captures an empty group. Its backreference matches only if that member was present.
    declared = "|".join(
        f"{_build_member_pattern(field)}(?<has{index}>)"
        for index, field in enumerate(columns)
    )
    has_all = "".join(rf"\k<has{index}>" for index in range(len(columns)))
    comma_or_end = rf'(?:{_COMMA}(?=")|\}}\z)'
    return line.rlike(
        rf"\A\{{(?:(?:{declared}|{undeclared}){comma_or_end})++\z{has_all}"
    )


def has_only_declared_keys(line: Column, columns: Sequence[Field]) -> Column:
    """Return true if the key count guarantees that a plain line has no undeclared keys."""
    return F.substring_index(line, '":', len(_flatten_fields(columns)) + 1) == line


def extract_undeclared_keys(line: Column, columns: Sequence[Field]) -> Column:
    """Return the top-level keys of a plain line that are not in the declared schema."""
    undeclared_keys = F.array_except(
        F.json_object_keys(line), F.lit([field.name for field in columns])
    )
    return F.when(has_only_declared_keys(line, columns), F.array()).otherwise(
        undeclared_keys
    )


def value(line: Column, field: Field) -> Column:
    """Extract the typed value of a declared column or nested field from a plain line. Structs yield null."""
    if field.type not in _PATTERNS_BY_TYPE:
        return F.lit(None)
    after_key = F.substring_index(line, f'"{field.name}":', -1)
    if field.type == "string":
        return F.substring_index(F.substring_index(after_key, '"', 2), '"', -1)
    literal = F.substring_index(F.substring_index(after_key, ",", 1), "}", 1)
    return F.replace(literal, F.lit('"')).try_cast(SPARK_TYPES[field.type])


def _flatten_fields(fields: Sequence[Field]) -> list[Field]:
    return [
        flat_field
        for field in fields
        for flat_field in (field, *_flatten_fields(field.fields))
    ]


def _are_searchable(fields: Sequence[Field]) -> bool:
    """Check whether every field has a plain form and a unique name made of ASCII word characters."""
    all_fields = _flatten_fields(fields)
    return 0 < len(all_fields) == len({field.name for field in all_fields}) and all(
        re.fullmatch(r"\w+", field.name, re.ASCII)
        and (field.fields or field.type in _PATTERNS_BY_TYPE)
        for field in all_fields
    )


def _build_member_pattern(field: Field) -> str:
    if not field.fields:
        return f'"{field.name}": *{_PATTERNS_BY_TYPE[field.type]}'
    members = [_build_member_pattern(child) for child in field.fields]
    orderings = (
        permutations(members) if len(members) <= _MAX_PERMUTED_FIELDS else [members]
    )
    any_order = "|".join(_COMMA.join(ordering) for ordering in orderings)
    return rf'"{field.name}": *\{{(?:{any_order})\}}'
