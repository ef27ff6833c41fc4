"""Analysis tools that take the path of a CSV or Parquet dataset with any schema and process it without sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from assaymill.functions.columns import quoted
from assaymill.functions.csv_text import split_fields
from assaymill.functions.text import unless_missing
from assaymill.operators.cleaning import nullify_markers, with_expressions
from assaymill.operators.distributions import column_histograms, count_values
from assaymill.operators.outliers import boxplots
from assaymill.operators.profiling import quality_report
from assaymill.operators.search import run_sql, search
from assaymill.sources.csv_files import CsvFiles
from assaymill.sources.datasets import load_dataset, open_dataset
from assaymill.study import IS_POSITIVE


def with_detected_flag(df: DataFrame) -> DataFrame:
    """Add a non-null ``cancer_detected_bool`` column if ``df`` has a ``cancer_detected`` string column."""
    if ("cancer_detected", "string") not in df.dtypes:
        return df
    return with_expressions(df, {"cancer_detected_bool": IS_POSITIVE})


def search_dataset(
    spark: SparkSession, path: str, predicates: Mapping[str, str]
) -> DataFrame:
    """Return the rows matching each named Spark SQL predicate, plus one row per empty or invalid search."""
    return search(with_detected_flag(open_dataset(spark, path)), predicates)


def query_dataset(spark: SparkSession, path: str, query: str) -> DataFrame:
    """Run a Spark SQL query against the dataset, which is exposed as the table ``dataset``."""
    return run_sql(load_dataset(spark, path), query)


def dataset_histograms(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    bins: int = 10,
    marks_are_missing: bool = False,
) -> DataFrame:
    """Compute histograms of ``columns`` (default: all): bins for numeric and temporal types, otherwise value counts."""
    df = load_dataset(spark, path)
    return column_histograms(
        nullify_markers(df) if marks_are_missing else df, columns, bins
    )


def dataset_value_counts(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count the rows per value for each of ``columns`` (default: all string columns)."""
    return count_values(load_dataset(spark, path), columns)


def dataset_boxplots(
    spark: SparkSession, path: str, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute box plot statistics for each of ``columns``, grouped by the ``group_by`` columns."""
    aliases = {name: f"_group{index}" for index, name in enumerate(group_by)}
    df = with_expressions(
        load_dataset(spark, path),
        {alias: quoted(name) for name, alias in aliases.items()},
    )
    stats = boxplots(df, columns, list(aliases.values()))
    return stats.withColumnsRenamed({alias: name for name, alias in aliases.items()})


def monitor_dataset(
    spark: SparkSession, path: str, marks_are_missing: bool = False
) -> DataFrame:
    """Build a data quality report. Set ``marks_are_missing`` for Parquet that still has null markers such as NA."""
    df = load_dataset(spark, path)
    return quality_report(nullify_markers(df) if marks_are_missing else df)


def validate_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Validate a CSV file, or each file in a directory separately, using the rules applied on every load.

    Reports each file's first ``fault`` and its record number. For a valid file, reports the number of ``records``
    excluding the header, the number of non-missing cells, and the total ``characters`` in those cells.
    """
    values = (
        f"filter({split_fields('text')}, cell -> {unless_missing('cell')} IS NOT NULL)"
    )
    row_metrics = {
        "filled_cells": f"size({values})",
        "characters": f"length(array_join({values}, ''))",
    }
    aggregations = {
        name: f"sum(if(number > 0, {expr}, 0))" for name, expr in row_metrics.items()
    }
    return (
        CsvFiles(spark, path)
        .report(records="count(*) - 1", **aggregations)
        .drop("header")
    )
