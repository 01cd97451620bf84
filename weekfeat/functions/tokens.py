"""Validate strings against a declared type and convert them to typed values.

The quality checks and the readers share this module, so they accept exactly the same values. Spark's
casts alone would be too lenient: they accept ``NaN`` and ``1d`` as numbers and ``2024`` as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekfeat.specs import SPARK_TYPES

WHITE_SPACE = " \t\r\n"

# Accepted boolean literals (case-insensitive).
TRUE_WORDS = ("true", "t", "yes", "1")
FALSE_WORDS = ("false", "f", "no", "0")

_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME = rf"[T ]{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]+)?"
_ZONE = rf"(?:Z|[+-]{_HOUR_MINUTE})?"

# Validation regex for each checked type.
PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "float": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
    "bool": f"(?i:{'|'.join(TRUE_WORDS + FALSE_WORDS)})",
    "date": _DAY,
    "datetime": _DAY + _TIME + _ZONE,
}
CHECKED_TYPES = tuple(PATTERNS)

_TEMPORAL_TYPES = ("date", "datetime")


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only whitespace."""
    return _matches(text, "", padded=True)


def is_valid(text: Column, type_name: str, relaxed: bool = False) -> Column:
    """Check whether a string is valid for one of ``CHECKED_TYPES``, returning null for null input.

    ``relaxed`` allows surrounding whitespace and accepts date and datetime formats interchangeably.
    """
    matches_pattern = _matches_type_pattern(text, type_name, relaxed)
    if type_name in _TEMPORAL_TYPES:
        return F.when(matches_pattern, text.try_cast("date").isNotNull()).otherwise(
            matches_pattern
        )
    return matches_pattern


def convert(text: Column, type_name: str, relaxed: bool = False) -> Column:
    """Cast a string to the given type, returning null for invalid input or 64-bit integer overflow.

    Dates and times are parsed as written, ignoring any UTC offset.
    """
    if type_name == "bool":
        value = _matches(text, f"(?i:{'|'.join(TRUE_WORDS)})", relaxed)
    elif type_name == "datetime":
        value = F.regexp_extract(text, f"{_DAY}(?:{_TIME})?", 0).try_cast(
            SPARK_TYPES[type_name]
        )
    else:
        value = text.try_cast(SPARK_TYPES[type_name])
    return F.when(_matches_type_pattern(text, type_name, relaxed), value)


def _matches_type_pattern(text: Column, type_name: str, relaxed: bool) -> Column:
    if relaxed and type_name in _TEMPORAL_TYPES:
        return _matches(text, f"{_DAY}(?:{_TIME}{_ZONE})?", relaxed)
    return _matches(text, PATTERNS[type_name], relaxed)


def _matches(text: Column, pattern: str, padded: bool) -> Column:
    padding = f"[{WHITE_SPACE}]*+" if padded else ""
    return text.rlike(rf"\A{padding}{pattern}{padding}\z")
