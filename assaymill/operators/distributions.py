"""Histograms and exact two-sample distribution comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaymill.functions.columns import named, numeric_columns, quoted, text_columns
from assaymill.functions.numbers import is_finite
from assaymill.operators.cleaning import with_expressions
from assaymill.operators.joins import union_all
from assaymill.operators.ordered import running_totals
from assaymill.operators.quantiles import unpivot_finite
from assaymill.session import empty_dataframe

# SQL templates that convert each timestamp type to epoch microseconds. TIMESTAMP_NTZ is interpreted as UTC.
_MICROSECONDS = {
    "timestamp": "unix_micros({})",
    "timestamp_ntz": "(({} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MICROSECOND)",
}


def column_histograms(
    df: DataFrame, columns: Sequence[str] | None = None, bins: int = 10
) -> DataFrame:
    """Compute a histogram per column: bins for numeric and timestamp columns, value counts for the rest.

    Timestamps are binned as epoch seconds. ``columns`` defaults to all columns.
    """
    subset = df if columns is None else df.select(*map(quoted, dict.fromkeys(columns)))
    micros = {
        name: _MICROSECONDS[dtype].format(quoted(name))
        for name, dtype in subset.dtypes
        if dtype in _MICROSECONDS
    }
    subset = with_expressions(
        subset, {name: f"{expr} / 1e6" for name, expr in micros.items()}
    )
    numeric_cols = numeric_columns(subset)
    categorical_cols = [name for name in subset.columns if name not in numeric_cols]
    histograms = union_all(
        [
            numeric_histograms(subset, numeric_cols, bins),
            count_values(subset, categorical_cols),
        ]
    )
    return histograms.select(
        "column_name", "bin", "column_value", "bin_start", "bin_end", "row_count"
    )


def numeric_histograms(
    df: DataFrame, columns: Sequence[str] | None = None, bins: int = 10
) -> DataFrame:
    """Compute equal-width histograms over the range of each column's finite values, including empty bins.

    Bins are half-open, ``[start, end)``, except the last, which is closed. A constant column's range is padded
    by 0.5 on each side. ``columns`` defaults to all numeric columns.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    values = unpivot_finite(df, numeric_columns(df) if columns is None else columns)
    padding = "if(min(value) = max(value), 0.5D, 0D)"
    bounds = values.groupBy("column_name").agg(
        *named(low=f"min(value) - {padding}", high=f"max(value) + {padding}")
    )
    starts = ["low", *(f"low + {i} * ((high - low) / {bins})" for i in range(1, bins))]
    # Compare against the bin edges, since dividing by the bin width would round some values into the wrong bin.
    tail_counts = [f"count_if(value >= {start})" for start in starts]
    aggregates = named(
        edges=f"array({', '.join(starts)}, high)",
        from_edge=f"array({', '.join(tail_counts)}, 0)",
    )
    # One row per column, so the broadcast size is bounded by the schema.
    counts = (
        values.join(F.broadcast(bounds), "column_name")
        .groupBy(bounds.columns)
        .agg(*aggregates)
    )
    return counts.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin"
    ).selectExpr(
        "column_name",
        "bin",
        "edges[bin] AS bin_start",
        "edges[bin + 1] AS bin_end",
        "from_edge[bin] - from_edge[bin + 1] AS row_count",
    )


def count_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count the occurrences of each non-null value per column. ``columns`` defaults to all string columns."""
    values = unpivot_as_text(df, text_columns(df) if columns is None else columns)
    return values.groupBy("column_name", "column_value").agg(
        *named(row_count="count(*)")
    )


def unpivot_as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``column_value``, dropping nulls."""
    if not columns:
        return empty_dataframe(
            df.sparkSession, "column_name string, column_value string"
        )
    string_cols = named(**{name: f"string({quoted(name)})" for name in columns})
    return df.unpivot([], string_cols, "column_name", "column_value").dropna()


def roc_curve(
    df: DataFrame, score: str, is_positive: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC curve, with each distinct score as a cutoff. Scores >= the cutoff predict positive."""
    return _cumulative_counts(df, score, is_positive, by).selectExpr(
        *by,
        "value AS cutoff",
        "total_first - running_first + first AS true_positives",
        "total_second - running_second + second AS false_positives",
        "try_divide(true_positives, total_first) AS sensitivity",
        "try_divide(total_second - false_positives, total_second) AS specificity",
    )


def area_under_roc(
    df: DataFrame, score: str, is_positive: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``auc``, the probability that a positive row scores above a negative one. Ties count as half."""
    auc = "try_divide(sum(first * (running_second - second / 2)), double(sum(first)) * sum(second))"
    return (
        _cumulative_counts(df, score, is_positive, by).groupBy(*by).agg(*named(auc=auc))
    )


def compare_distributions(
    first: DataFrame, second: DataFrame, measure: str, by: Sequence[str]
) -> DataFrame:
    """Compute counts, means and the Kolmogorov-Smirnov ``max_gap`` per group with finite values in both inputs."""
    pooled = first.selectExpr(*by, measure, "true AS _first").union(
        second.selectExpr(*by, measure, "false")
    )
    counts = _cumulative_counts(pooled, measure, "_first", by).filter(
        "total_first > 0 AND total_second > 0"
    )
    aggregates = named(
        first_count="sum(first)",
        second_count="sum(second)",
        first_mean="sum(value * first) / sum(first)",
        second_mean="sum(value * second) / sum(second)",
        max_gap="max(abs(running_first / total_first - running_second / total_second))",
    )
    return counts.groupBy(*by).agg(*aggregates)


def _cumulative_counts(
    df: DataFrame, measure: str, in_first: str, by: Sequence[str]
) -> DataFrame:
    """Count the rows of the ``first`` and ``second`` class at or below each finite value, per group."""
    grouped = df.filter(is_finite(measure)).groupBy(*by, *named(value=measure))
    counts = grouped.agg(
        *named(first=f"count_if({in_first})", second=f"count_if(NOT ({in_first}))")
    )
    return running_totals(counts, by, "value", ["first", "second"])
