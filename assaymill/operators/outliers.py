"""Box plot statistics and outlier detection using Tukey's fences on exact quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from assaymill.functions.columns import sql_literals, named, quoted
from assaymill.functions.numbers import finite_or_null
from assaymill.operators.joins import Lookup
from assaymill.operators.quantiles import exact_quantiles, unpivot_finite

QUARTILES = {"q1": 0.25, "q3": 0.75}
# The fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5
# Values within this tolerance of a fence are inliers, so rounding errors do not produce false outliers.
FENCE_TOLERANCE = 1e-9


def _outlier_side(value: str, q1: str = "q1", q3: str = "q3") -> str:
    fence_offset = f"({q3} - {q1}) * {IQR_MULTIPLIER}D"
    return f"""CASE WHEN {value} < {q1} - {fence_offset} - {FENCE_TOLERANCE}D THEN 'low'
                    WHEN {value} > {q3} + {fence_offset} + {FENCE_TOLERANCE}D THEN 'high' END"""


def with_outlier_side(values_df: DataFrame, quartiles: Lookup) -> DataFrame:
    """Join each value to its quartiles and add ``side``: 'low' or 'high' for outliers, otherwise null."""
    return quartiles.join(values_df).selectExpr(
        "*", f"{_outlier_side('value')} AS side"
    )


def boxplots(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, quartiles, whiskers and outlier count of the finite values per group and column."""
    keys = [*by, "column_name"]
    values_df = unpivot_finite(df, columns, by)
    labeled_df = with_outlier_side(
        values_df,
        Lookup(exact_quantiles(values_df, keys, {**QUARTILES, "median": 0.5}), keys),
    )
    aggregates = named(
        whisker_low="min(value) FILTER (WHERE side IS NULL)",
        whisker_high="max(value) FILTER (WHERE side IS NULL)",
        outlier_count="count(side)",
    )
    return labeled_df.groupBy(*keys, "value_count", "q1", "median", "q3").agg(
        *aggregates
    )


def find_outliers(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], identity: Sequence[str]
) -> DataFrame:
    """Return ``identity``, ``by``, column_name, value and side for each finite value outside its group's fences."""
    keys = [*by, "column_name"]
    values_df = unpivot_finite(df, columns, [*identity, *by])
    labeled_df = with_outlier_side(
        values_df, Lookup(exact_quantiles(values_df, keys, QUARTILES), keys)
    )
    return labeled_df.filter("side IS NOT NULL").select(
        *identity, *keys, "value", "side"
    )


def with_outlier_flag(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], flag_column: str
) -> DataFrame:
    """Add ``flag_column``, which is true if any of ``columns`` is outside the fences of the row's group."""
    quartiles_df = exact_quantiles(
        unpivot_finite(df, columns, by), [*by, "column_name"], QUARTILES
    )
    aliases = {f"_box{position}": name for position, name in enumerate(columns)}
    pivot_exprs = {
        alias: f"max(struct(q1, q3)) FILTER (WHERE column_name = {sql_literals(name)})"
        for alias, name in aliases.items()
    }
    side_exprs = [
        _outlier_side(finite_or_null(quoted(name)), f"{alias}.q1", f"{alias}.q3")
        for alias, name in aliases.items()
    ]
    joined_df = Lookup(quartiles_df.groupBy(*by).agg(*named(**pivot_exprs)), by).join(
        df, "left"
    )
    return joined_df.selectExpr(
        "*", f"coalesce({', '.join(side_exprs)}) IS NOT NULL AS {flag_column}"
    ).drop(*aliases)
