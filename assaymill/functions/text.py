"""Null marker handling, whitespace trimming, keyword matching and header normalization."""

from __future__ import annotations

import re

from assaymill.functions.columns import sql_literals

# Strings that represent null in spreadsheet and statistics exports. Matching is case- and whitespace-sensitive.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

WHITE_SPACE = r"\p{IsWhite_Space}"
# The lookbehind ensures each whitespace run is tried only once, which keeps the search linear.
_PADDING = rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z"
# A header annotation, such as a unit. Matches the shortest parenthesized span within a line.
_PARENTHETICAL = r"\([^)\n]*\)"
_WORD = r"[\p{L}\p{N}]+"


def unless_missing(text: str) -> str:
    """Return ``text``, or null if it is one of the ``NULL_MARKERS``."""
    return f"CASE WHEN {text} NOT IN ({sql_literals(*NULL_MARKERS)}) THEN {text} END"


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return f"regexp_replace({text}, r'{_PADDING}', '')"


def contains_keyword(text: str, keyword: str) -> str:
    """Check whether ``text`` contains the literal Python string ``keyword``, ignoring case for ASCII letters only."""
    return f"rlike({text}, {sql_literals('(?i)' + re.escape(keyword))})"


def header_name(field: str) -> str:
    """Convert a header field to a column name: lowercase it, drop parentheticals and join words with underscores."""
    without_parentheticals = f"regexp_replace(lower({field}), r'{_PARENTHETICAL}', '')"
    return (
        f"array_join(regexp_extract_all({without_parentheticals}, r'{_WORD}', 0), '_')"
    )


def normalized_name(header: str) -> str:
    """Apply the ``header_name`` normalization to a Python string, such as a schema field name."""
    return "_".join(re.findall(r"[^\W_]+", re.sub(_PARENTHETICAL, "", header.lower())))
