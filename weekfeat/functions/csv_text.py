"""Parse CSV lines into cells.

Spark's CSV reader applies one column order to all files in a read, but each delivered file has its own
header. Lines are therefore split into arrays, and cells are looked up by name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekfeat.functions import tokens
from weekfeat.specs import Field

_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf"\G({_QUOTED_PATTERN}|[^,]*+),"


def split(line: Column) -> Column:
    """Split a line into unquoted fields. Inside quotes, ``""`` is an escaped quote; backslashes are literal."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def is_filled(cell: Column) -> Column:
    """Check whether a cell has a value. Empty fields, quoted or not, are treated as missing."""
    return cell != ""


def is_valid(cell: Column, type_name: str) -> Column:
    """Check whether a non-empty cell is valid for a checked type, without trimming whitespace."""
    return tokens.is_valid(cell, type_name)


def convert(cell: Column, field: Field) -> Column:
    """Cast a cell to the field's type, returning null if it is empty or invalid."""
    if field.type in tokens.CHECKED_TYPES:
        return tokens.convert(cell, field.type)
    return F.when(is_filled(cell), cell)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
