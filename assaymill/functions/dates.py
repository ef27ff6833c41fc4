"""Date parsing for manually entered text."""

from __future__ import annotations

_YEAR = r"(?!0000)[0-9]{4}"
_ISO = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
_DAY_FIRST = rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})\z"


def to_day(text: str) -> str:
    """Parse an ISO (``2024-02-03``) or day-first (``3/2/2024``) date. Other formats and invalid dates return null."""
    return f"""try_cast(
        CASE WHEN rlike({text}, r'{_ISO}') THEN {text}
             WHEN rlike({text}, r'{_DAY_FIRST}') THEN regexp_replace({text}, r'{_DAY_FIRST}', '$3-$2-$1') END
        AS DATE)"""
