"""DuckDB SQL equivalents of the parsing and cleaning rules.

Most jobs have a sibling ``sql`` module with simple reference queries that are not designed to scale.
The tests compare Spark results against those queries, which are built from the fragments here.
"""

from __future__ import annotations

from assaymill.functions.columns import sql_literals
from assaymill.functions.text import NULL_MARKERS

_SPACE = r"[\t-\r\x{85}\p{Z}]"
_NUMBER = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)"


def missing_to_null(text: str) -> str:
    return f"CASE WHEN {text} NOT IN ({sql_literals(*NULL_MARKERS)}) THEN {text} END"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def lower_case(text: str) -> str:
    """Lowercase ``text`` using full Unicode case mapping, in which a dotted capital I keeps its dot."""
    return f"lower(replace({text}, 'İ', 'i' || chr(775)))"


def number(text: str) -> str:
    return f"CASE WHEN regexp_full_match({strip_whitespace(text)}, '{_NUMBER}') THEN TRY_CAST({strip_whitespace(text)} AS DOUBLE) END"


def nan_to_null(value: str) -> str:
    """Replace NaN with null by string match, as DuckDB may evaluate ``isnan`` from Parquet stats, which omit NaN."""
    return f"CASE WHEN {value}::VARCHAR NOT LIKE '%nan' THEN {value} END"


def parse_date(text: str) -> str:
    return f"""CASE
        WHEN {text} LIKE '0000-%' OR {text} LIKE '%/0000' THEN NULL
        WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({text}, '%Y-%m-%d')
        WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({text}, '%d/%m/%Y')
    END::DATE"""
