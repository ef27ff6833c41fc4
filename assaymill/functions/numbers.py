"""Number and ID parsing for manually entered text.

Spark's casts accept Java formats such as ``1d``, ``0x1p3`` and ``NAN``, and reject Unicode whitespace padding,
so every cast here is applied only to the substring matched by a validation regex.
"""

from __future__ import annotations

from assaymill.functions.text import WHITE_SPACE


def _with_padding(pattern: str) -> str:
    return rf"\A{WHITE_SPACE}*+{pattern}{WHITE_SPACE}*+\z"


_NUMBER = _with_padding(
    r"([+-]?(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf(?:inity)?)))"
)
_INTEGER = _with_padding(r"([+-]?[0-9]++)")
_WHOLE_NUMBER = _with_padding(r"([+-]?[0-9]++)(?:\.0*+)?")
# Nearly all values match these formats and can be cast directly, which takes half the time.
_FAST_PATH_PATTERNS = {"DOUBLE": r"\A[0-9]++\.?+[0-9]*+\z", "BIGINT": r"\A[0-9]++\z"}


def _parse(text: str, pattern: str, data_type: str) -> str:
    return f"""try_cast(
        CASE WHEN rlike({text}, r'{_FAST_PATH_PATTERNS[data_type]}') THEN {text}
             WHEN rlike({text}, r'{pattern}') THEN regexp_extract({text}, r'{pattern}', 1) END
        AS {data_type})"""


def is_number(text: str) -> str:
    """Check whether ``text`` is a decimal number or infinity, allowing a sign, padding and an exponent."""
    return f"(rlike({text}, r'{_FAST_PATH_PATTERNS['DOUBLE']}') OR rlike({text}, r'{_NUMBER}'))"


def to_number(text: str) -> str:
    """Parse ``text`` as a double, or return null if it fails ``is_number``."""
    return _parse(text, _NUMBER, "DOUBLE")


def to_integer(text: str) -> str:
    """Parse ``text`` as a bigint, or return null unless it is an optionally signed integer that fits in 64 bits."""
    return _parse(text, _INTEGER, "BIGINT")


def to_whole_id(text: str) -> str:
    """Parse like ``to_integer``, but also accept ``12.0``, which is how spreadsheets export IDs."""
    return _parse(text, _WHOLE_NUMBER, "BIGINT")


def canonical_number(text: str) -> str:
    """Normalize equivalent representations of a number, such as ``0.5`` and ``5e-1``, to the same string.

    IDs retain full 64-bit precision, which a cast to double would lose.
    """
    value = to_number(text)
    return rf"""CASE
        WHEN rlike({text}, r'\A[1-9][0-9]{{0,17}}+\z') THEN {text}
        WHEN rlike({text}, r'\A0\.[0-9]{{0,14}}[1-9]\z') THEN string(double({text}))
        ELSE coalesce(
            string({to_whole_id(text)}), if({value} % 1 = 0, string(try_cast({value} AS BIGINT)), NULL), string({value})
        ) END"""


def is_finite(value: str) -> str:
    """Check whether ``value`` is finite. False for NaN, which Spark sorts above infinity; null for null input."""
    return f"(abs(double({value})) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Cast ``value`` to double if it is finite, otherwise return null."""
    return f"CASE WHEN {is_finite(value)} THEN double({value}) END"


def nan_to_null(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def percentage(numerator: str, denominator: str) -> str:
    """Return the unrounded percentage, or null if ``denominator`` is 0."""
    return f"(try_divide({numerator}, {denominator}) * 100)"
