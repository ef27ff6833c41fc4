"""Repeated rows and repeated keys.

Everything here is an aggregate rather than a window, so each task combines its own rows first and a hot
key sends only one row per task into the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from assaymill.functions.columns import named, quoted
from assaymill.operators.joins import union_all


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row with its number of ``surplus_copies``. Nulls compare as equal."""
    return (
        df.groupBy(*map(quoted, df.columns))
        .agg(*named(surplus_copies="count(*) - 1"))
        .filter("surplus_copies > 0")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key that appears in multiple rows, with its row count as ``versions``."""
    return df.groupBy(*keys).agg(*named(versions="count(*)")).filter("versions > 1")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str], count_as: str) -> DataFrame:
    """Return one row per key along with the key's row count. The row is only meaningful when that count is 1."""
    aggregated = df.groupBy(*keys).agg(
        *named(_row=f"min({_row(df, without=keys)})", **{count_as: "count(*)"})
    )
    return aggregated.select(*keys, "_row.*", count_as)


def align_by_key(
    tables: Mapping[str, DataFrame], keys: Sequence[str], flags: Sequence[str] = ()
) -> DataFrame:
    """Align the named tables by key in a single shuffle, to validate a one-to-one join.

    For each key and table, ``<name>_rows`` is the row count, ``<name>_disputed`` flags conflicting rows, and the
    struct ``<name>`` holds one of the rows, or null. Each column in ``flags`` is true if it is true in any row.
    """
    combined = union_all(
        df.selectExpr(*keys, *flags, f"{_row(df, without=[*keys, *flags])} AS {name}")
        for name, df in tables.items()
    )
    aggregates = {flag: f"bool_or({flag})" for flag in flags}
    for name in tables:
        aggregates[name] = f"min({name})"
        aggregates[f"{name}_rows"] = f"count({name})"
        aggregates[f"{name}_disputed"] = f"NOT min({name}) <=> max({name})"
    return combined.groupBy(*keys).agg(*named(**aggregates))


def drop_conflicting_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, dropping keys whose rows are not all identical."""
    return (
        align_by_key({"_row": df}, keys)
        .filter("NOT _row_disputed")
        .select(*keys, "_row.*")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the latest full row for each key by ``order``, with nulls sorted first. Supports streaming DataFrames.

    ``aggregates`` are additional SQL aggregates computed over all rows of the key.
    """
    latest = df.groupBy(*keys).agg(
        *named(_row=f"max({_row(df, without=keys, first=order)})", **aggregates)
    )
    return latest.select(*keys, *aggregates, "_row.*")


def _row(df: DataFrame, without: Sequence[str], first: Sequence[str] = ()) -> str:
    """Return a SQL expression that packs columns of ``df`` into a struct, which compares field by field."""
    remaining_cols = [name for name in df.columns if name not in (*without, *first)]
    return f"struct({', '.join(map(quoted, [*first, *remaining_cols]))})"
