"""Data quality profiling for tables of any schema. Both null and NaN are treated as missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaymill.functions.columns import sql_literals, named, numeric_columns, quoted
from assaymill.functions.numbers import finite_or_null, percentage
from assaymill.operators.anomalies import IsolationForest
from assaymill.operators.cleaning import nullify_nans, with_expressions
from assaymill.operators.joins import union_all
from assaymill.operators.keys import duplicate_rows
from assaymill.operators.quantiles import (
    exact_quantiles,
    unpivot_finite,
    unpivot_numeric,
)
from assaymill.session import empty_dataframe
from assaymill.sources.workspace import checkpoint_with_metrics

_REPORT_SCHEMA = (
    "finding string, column_name string, row_count bigint, flagged_rows bigint"
)


def missing_values(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``missing_count`` and ``missing_pct`` (of the group's rows) per group and column with missing values."""
    null_counts = ", ".join(
        f"{sql_literals(name)}, count_if({quoted(name)} IS NULL)" for name in df.columns
    )
    counts_df = (
        nullify_nans(df)
        .groupBy(*by)
        .agg(*named(_rows="count(*)", _gaps=f"map({null_counts})"))
    )
    by_column_df = counts_df.selectExpr(
        *by, "explode(_gaps) AS (column_name, missing_count)", "_rows"
    )
    profile_df = by_column_df.selectExpr(
        "*", f"{percentage('missing_count', '_rows')} AS missing_pct"
    )
    return profile_df.filter("missing_count > 0").drop("_rows")


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return a single row with ``duplicate_rows``: the total row count minus the distinct row count."""
    duplicates_df = duplicate_rows(_alias_by_position(nullify_nans(df), df.columns))
    return duplicates_df.selectExpr(
        "coalesce(sum(surplus_copies), 0) AS duplicate_rows"
    )


def quality_report(df: DataFrame) -> DataFrame:
    """Report missing values per column, duplicate rows and, if there is numeric data to score, anomalous rows."""
    missing_df = missing_values(df).selectExpr(
        "'missing_values' AS finding", "column_name", "missing_count AS row_count"
    )
    findings = [empty_dataframe(df.sparkSession, _REPORT_SCHEMA), missing_df]
    duplicate_candidates_df = df
    if numeric_columns(df):
        numeric_df = _alias_by_position(nullify_nans(df), numeric_columns(df))
        counts_df, metrics = checkpoint_with_metrics(
            numeric_df.groupBy(numeric_df.columns).count(),
            repeats="count_if(count > 1)",
        )
        findings.append(_count_anomalies(counts_df, numeric_df.columns))
        if not metrics["repeats"]:
            # Rows that are unique on their numeric columns cannot be duplicates, so skip shuffling the full rows.
            duplicate_candidates_df = df.limit(0)
    duplicates_df = count_duplicates(duplicate_candidates_df).selectExpr(
        "'duplicate_rows' AS finding", "duplicate_rows AS row_count"
    )
    return union_all([*findings, duplicates_df]).fillna({"column_name": "*"})


def _count_anomalies(counts_df: DataFrame, features: Sequence[str]) -> DataFrame:
    _, flagged_df = IsolationForest(features, identity=features, weight="count").fit(
        counts_df
    )
    aggregates = named(
        finding="'anomalies'",
        row_count="sum(count)",
        flagged_rows="sum(if(is_anomaly, count, 0))",
    )
    return flagged_df.agg(*aggregates).filter("row_count > 0")


def describe_numeric_columns(df: DataFrame) -> DataFrame:
    """Return counts per numeric column, plus the mean, sample stddev, min, max and exact median of finite values."""
    columns = numeric_columns(df)
    values_df = with_expressions(
        unpivot_numeric(df, columns),
        {"value": finite_or_null("value"), "is_cell": "true"},
    )
    # Include the column names so that every column gets an output row, even if the table is empty.
    column_names_df = df.sparkSession.sql(
        f"SELECT explode(CAST(array({sql_literals(*columns)}) AS ARRAY<STRING>)) AS column_name"
    )
    aggregates = named(
        value_count="count(value)",
        skipped_count="count(is_cell) - count(value)",
        mean_value="avg(value)",
        std_value="stddev_samp(value)",
        min_value="min(value)",
        max_value="max(value)",
    )
    stats_df = (
        union_all([values_df, column_names_df]).groupBy("column_name").agg(*aggregates)
    )
    medians_df = exact_quantiles(
        unpivot_finite(df, columns), ["column_name"], {"median_value": 0.5}
    )
    # One row per column, so this broadcast is bounded by the schema.
    summary_df = stats_df.join(
        F.broadcast(medians_df.drop("value_count")), "column_name", "left"
    )
    return summary_df.select(*stats_df.columns[:-1], "median_value", "max_value")


def _alias_by_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` with positional aliases to avoid name collisions with columns that an operator adds."""
    return df.selectExpr(
        *(
            f"{quoted(name)} AS column{position}"
            for position, name in enumerate(columns)
        )
    )
