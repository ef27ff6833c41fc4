"""CSV parsing expressions for uploaded files stored in a column and for lines read from stored files.

``from_csv`` needs one record per row and one schema for all rows, while each uploaded file has many
records and its own header. These expressions split the raw text instead. Lines end in LF or CRLF. A field
that starts with a quote may contain commas, line breaks and doubled quotes; any other quote is literal.

All quantifiers are possessive, so matching takes linear time and constant stack space for any input length.
"""

from __future__ import annotations

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_INSIDE_QUOTES}"'
_FIELD = rf'(?:{_QUOTED}|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
# Fast path: most lines contain no quotes and do not need field-by-field matching.
_LINE = rf'\G{_BYTE_ORDER_MARK}([^"\r\n]*+|{_RECORD})(?:\r?\n|\z)'
_ALL_QUOTES_CLOSE = rf"{_RECORD}(?:\r?\n{_RECORD})*+\z"


def all_quotes_closed(text: str, prefix_pattern: str = "") -> str:
    """Check that every quoted field in ``text`` is closed, after skipping ``prefix_pattern``."""
    return rf"""(NOT contains({text}, '"') OR rlike({text}, r'\A{prefix_pattern}{_ALL_QUOTES_CLOSE}'))"""


def split_records(content: str) -> str:
    """Split CSV content into records, keeping the header and dropping empty lines. Null if a quote is unclosed."""
    return f"CASE WHEN {all_file_quotes_closed(content)} THEN {split_complete_records(content)} END"


def split_complete_records(content: str) -> str:
    """Split like ``split_records``, but on an unclosed quote return the records before the malformed one."""
    return f"array_remove(regexp_extract_all({content}, r'{_LINE}', 1), '')"


def all_file_quotes_closed(content: str) -> str:
    return all_quotes_closed(content, _BYTE_ORDER_MARK)


def split_fields(record: str) -> str:
    """Split a record into fields and unquote them."""
    unquoted_fields = f"transform({_raw_fields(record)}, raw -> {_unquote('raw')})"
    return f"""if(contains({record}, '"'), {unquoted_fields}, split({record}, ','))"""


def count_fields(record: str) -> str:
    comma_count = f"octet_length({record}) - octet_length(replace({record}, ','))"
    return f"""if(contains({record}, '"'), size({_raw_fields(record)}), {comma_count} + 1)"""


def _raw_fields(record: str) -> str:
    return rf"regexp_extract_all(concat({record}, ','), r'\G({_FIELD}),', 1)"


def _unquote(field: str) -> str:
    unescaped = (
        rf"""replace(regexp_extract({field}, r'\A"({_INSIDE_QUOTES})', 1), '""', '"')"""
    )
    suffix = rf"regexp_replace({field}, r'\A{_QUOTED}', '')"
    return f"""if(startswith({field}, '"'), concat({unescaped}, {suffix}), {field})"""
