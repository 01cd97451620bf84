"""Parse JSON lines into cells.

Parsing into a map of strings with ``from_json`` preserves every key, including duplicates, and never formats a
float as an integer. This module works around its two limitations:

* It strips the quotes from strings, making ``"true"`` and ``true`` indistinguishable. A space is therefore
  inserted after every quote that follows a colon. After a closing quote it has no effect; after an opening
  quote it marks the value. A cell is thus a JSON string if and only if it starts with a space.
* It ignores trailing content after the first value. The line is therefore parsed as the first element of an
  array whose second element must contain a sentinel: an unmarked string, which no input line can produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekfeat.functions import oversized_json, tokens
from weekfeat.functions.columns import with_column_evaluated_once
from weekfeat.specs import Field

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}
_OPTIONS_SQL = (
    "map("
    + ", ".join(f"'{name}', '{value}'" for name, value in _STRICT_JSON_OPTIONS.items())
    + ")"
)
_MEMBERS_SCHEMA = "map<string,string>"
_QUOTE_AFTER_COLON = f':[{tokens.WHITE_SPACE}]*+"'

# Non-string cells that are valid for a type despite not matching its pattern, mapped to equivalent tokens.
_BOOLEANS_AS_NUMBERS = {"true": "1", "false": "0"}
_COERCIONS_BY_TYPE = {
    "int": _BOOLEANS_AS_NUMBERS,
    "float": {**_BOOLEANS_AS_NUMBERS, '"Infinity"': "1e999", '"-Infinity"': "-1e999"},
    "bool": {"1.0": "1", "0.0": "0", "-0.0": "0"},
}


def split(df: DataFrame, text: Column) -> DataFrame:
    """Add ``is_object``, ``names`` and ``cells``. Both arrays are null unless ``text`` is a single JSON object."""
    wrapped = f"""concat('[', regexp_replace(_text, '{_QUOTE_AFTER_COLON}', '$0 '), ',{{"end_of_line":"end"}}]')"""
    parse_expr = F.expr(
        f"from_json({wrapped}, 'array<{_MEMBERS_SCHEMA}>', {_OPTIONS_SQL})"
    )
    parsed = with_column_evaluated_once(
        df.withColumn("_text", text), "_parsed", parse_expr
    )
    members = "IF(get(_parsed, 1)['end_of_line'] = 'end', _parsed[0], NULL)"
    needs_fallback = f"octet_length(_text) >= {oversized_json.MIN_OVERSIZED_LENGTH} AND {members} IS NULL"
    fallback_expr = F.expr(
        f"IF({needs_fallback}, {oversized_json.parse_members_sql(wrapped, _OPTIONS_SQL)}, NULL)"
    )
    names = f"coalesce(map_keys({members}), _again.names)"
    cells = f"coalesce(map_values({members}), _again.cells)"
    return with_column_evaluated_once(parsed, "_again", fallback_expr).selectExpr(
        "* EXCEPT (_text, _parsed, _again)",
        f"{cells} IS NOT NULL AS is_object",
        *_reverse_members(names, cells),
    )


def split_nested(df: DataFrame, column: str) -> DataFrame:
    """Parse a cell column into ``<column>_names`` and ``<column>_cells``, both null unless it holds an object."""
    cell = F.col(column)
    parsed = with_column_evaluated_once(
        df,
        "_parsed",
        F.when(
            is_object(cell), F.from_json(cell, _MEMBERS_SCHEMA, _STRICT_JSON_OPTIONS)
        ),
    )
    members = _reverse_members("map_keys(_parsed)", "map_values(_parsed)", f"{column}_")
    return parsed.selectExpr("* EXCEPT (_parsed)", *members)


def is_object(cell: Column) -> Column:
    """Check whether a cell holds a nested object, as opposed to a string that looks like one."""
    return cell.startswith("{")


def is_filled(cell: Column) -> Column:
    """Check whether a cell has a value. JSON null is treated as missing, but an empty string is not."""
    return cell.isNotNull()


def is_valid(cell: Column, type_name: str) -> Column:
    """Check whether a non-null cell is valid for a checked type. Strings may be padded with whitespace."""
    return tokens.is_valid(_cell_to_token(cell, type_name), type_name, relaxed=True)


def convert(cell: Column, field: Field) -> Column:
    """Cast a cell to the field's type, returning null for invalid values and for non-strings in a string field."""
    if field.type in tokens.CHECKED_TYPES:
        return tokens.convert(
            _cell_to_token(cell, field.type), field.type, relaxed=True
        )
    return F.when(cell.startswith(" "), F.substr(cell, F.lit(2)))


def _reverse_members(names: str, cells: str, prefix: str = "") -> list[str]:
    """Reverse both arrays so that lookups, which take the first match, use the last of any duplicate JSON keys."""
    return [f"reverse({names}) AS {prefix}names", f"reverse({cells}) AS {prefix}cells"]


def _cell_to_token(cell: Column, type_name: str) -> Column:
    token = cell
    for literal, equivalent in _COERCIONS_BY_TYPE.get(type_name, {}).items():
        token = F.when(cell == literal, equivalent).otherwise(token)
    return token
