"""Fallback parsing for JSON objects that exceed the hard-coded limits of Spark's parser.

The parser rejects keys over 50,000 characters and cannot copy values nested over 1,000 levels deep. A long line that
fails to parse is therefore rewritten: each long key is moved into a value, the parser validates the text without
copying anything, and containers nested deeper than any check or reader inspects are emptied.
"""

from __future__ import annotations

# Shorter input cannot reach either limit.
MIN_OVERSIZED_LENGTH = 1_900

_LONG_KEY_LENGTH = 10_000
_MAX_DEPTH = 100

_CHARACTER = r'(?:[^"\\]|\\.)'
_STRING = f'"{_CHARACTER}*+"'
_KEY = rf'{_CHARACTER}{{{_LONG_KEY_LENGTH},}}+"(?=\s*+:)'
_UP_TO_LONG_KEY = rf'(?s)\G((?:[^"]++|(?!"{_KEY}){_STRING})*+)"({_KEY})'
_UP_TO_BRACKET = rf'(?s)\G(?:[^"\[\]{{}}]++|{_STRING})*+[\[\]{{}}]'


def parse_members_sql(wrapped: str, options: str) -> str:
    """Build SQL that extracts ``names`` and ``cells`` from an object wrapped by ``json_text``, or nulls if invalid.

    A moved key becomes a cell prefixed with ``=``. Original cells never start with ``=``, because strings are marked
    with a leading space.
    """
    depth_delta = "IF(right(piece, 1) IN ('[', '{'), 1, -1)"
    pruned_json = f"""aggregate(
        regexp_extract_all(text, r'{_UP_TO_BRACKET}', 0),
        struct(0 AS depth, '' AS kept),
        (so_far, piece) -> struct(
            so_far.depth + {depth_delta} AS depth,
            CASE WHEN so_far.depth <= {_MAX_DEPTH} THEN so_far.kept || piece
                 WHEN so_far.depth + {depth_delta} = {_MAX_DEPTH} THEN so_far.kept || right(piece, 1)
                 ELSE so_far.kept END AS kept)).kept"""
    is_valid = f"get(from_json(text, 'array<struct<end_of_line: string>>', {options}), 1).end_of_line = 'end'"
    members = f"""transform(
        array(regexp_replace({wrapped}, r'{_UP_TO_LONG_KEY}', '$1"":"=$2,""')),
        text -> IF({is_valid}, from_json({pruned_json}, 'array<map<string,string>>', {options})[0], NULL))"""
    names = """zip_with(
        map_entries(members),
        slice(array_prepend(map_values(members), ''), 1, size(members)),
        (own, before) -> CASE WHEN own.value LIKE '=%' THEN NULL WHEN before LIKE '=%' THEN substr(before, 2)
                              ELSE own.key END)"""
    return f"transform({members}, members -> struct({names} AS names, map_values(members) AS cells))[0]"
