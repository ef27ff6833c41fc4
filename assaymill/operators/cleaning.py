"""Row-level DataFrame cleaning. None of these transformations require a shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from assaymill.functions.columns import floating_columns, quoted, text_columns
from assaymill.functions.numbers import is_finite, nan_to_null
from assaymill.functions.text import normalized_name, unless_missing


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Like ``withColumns`` for SQL expressions: replace existing columns in place and append new ones."""
    columns = {name: quoted(name) for name in df.columns}
    return df.selectExpr(
        *(
            columns
            | {name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
        ).values()
    )


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize all column names. Raise ``ValueError`` if any resulting name is empty or duplicated."""
    names = [normalized_name(name) for name in df.columns]
    name_counts = Counter(names)
    invalid_headers = [
        raw for raw, name in zip(df.columns, names) if not name or name_counts[name] > 1
    ]
    if invalid_headers:
        raise ValueError(
            f"These headers give empty or clashing column names: {invalid_headers}"
        )
    return df.toDF(*names)


def nullify_markers(df: DataFrame) -> DataFrame:
    """Replace missing-value markers with null in all string columns."""
    return with_expressions(
        df, {name: unless_missing(quoted(name)) for name in text_columns(df)}
    )


def nullify_nans(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark treats NaN as a non-null value greater than any other number."""
    return with_expressions(
        df, {name: nan_to_null(quoted(name)) for name in floating_columns(df)}
    )


def zero_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null, NaN and infinities in the numeric ``columns`` with 0, preserving their types."""
    return with_expressions(
        df,
        {
            name: f"if({is_finite(quoted(name))}, {quoted(name)}, 0Y)"
            for name in columns
        },
    )
