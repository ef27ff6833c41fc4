"""Helpers for escaping data-derived SQL identifiers and literals, and for selecting columns by type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots, spaces and backticks are treated literally."""
    identifier = "`" + name.replace("`", "``") + "`"
    return f"IDENTIFIER({sql_literals(identifier)})" if "${" in name else identifier


def sql_literals(*values: str) -> str:
    """Format ``values`` as comma-separated SQL string literals, escaped to prevent ``${variable}`` substitution."""
    escaped = (
        value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        for value in values
    )
    return ", ".join(f"'{value}'" for value in escaped)


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for use in ``agg`` and ``select``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of numeric columns, including numeric IDs but not booleans."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of float and double columns, which can contain NaN."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]
