"""Type inference for string columns, based on all of their values.

Each cell maps to a bit flag, and the bitwise OR of a column's flags determines its type. OR is order-independent,
so the same rule works in a distributed aggregation over a dataset and in a fold over one uploaded file.
"""

from __future__ import annotations

from assaymill.functions.numbers import is_number, to_integer, to_number

_NULL = 1
_INTEGER = 2
_NUMBER = 4
_BOOLEAN = 8
_TEXT = 16


def cell_type_flag(cell: str) -> str:
    """Return the bit flag for the inferred type of ``cell``."""
    return rf"""CASE
        WHEN {cell} IS NULL THEN {_NULL}
        WHEN {is_number(cell)} THEN if(contains({cell}, '.') OR {to_integer(cell)} IS NULL, {_NUMBER}, {_INTEGER})
        WHEN octet_length({cell}) <= 5 AND rlike({cell}, r'\A(?i:true|false)\z') THEN {_BOOLEAN}
        ELSE {_TEXT} END"""


def inferred_type(type_flags: str) -> str:
    """Return the SQL type name for the bitwise OR of a column's ``cell_type_flag`` values.

    Integer columns with nulls and all-null columns are inferred as double. A column with no rows is a string.
    """
    return f"""CASE
        WHEN {type_flags} = {_INTEGER} THEN 'bigint'
        WHEN {type_flags} > 0 AND {type_flags} <= {_NULL | _INTEGER | _NUMBER} THEN 'double'
        WHEN {type_flags} = {_BOOLEAN} THEN 'boolean'
        ELSE 'string' END"""


def cast_to_inferred_type(text: str, type_name: str) -> str:
    """Cast ``text`` to the type that ``inferred_type`` returned for its column."""
    parsers = {"bigint": to_integer, "double": to_number}
    return (
        parsers[type_name](text)
        if type_name in parsers
        else f"CAST({text} AS {type_name})"
    )
