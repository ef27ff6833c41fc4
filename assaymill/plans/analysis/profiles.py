"""Distribution, outlier and data quality profiles of the lab's tables. Plot queries return the data to plot."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaymill.operators.distributions import count_values
from assaymill.operators.joins import union_all
from assaymill.operators.outliers import boxplots, find_outliers
from assaymill.operators.profiling import (
    count_duplicates,
    describe_numeric_columns,
    missing_values,
)
from assaymill.operators.sketches import approximate_quantiles, frequent_values
from assaymill.operators.trimming import trim_outliers
from assaymill.plans.analysis.tools import dataset_histograms, monitor_dataset
from assaymill.plans.batch.inputs import INPUT_TABLES
from assaymill.session import run_concurrently
from assaymill.sources.tables import (
    has_null_markers,
    read_archive,
    read_table,
    table_path,
)
from assaymill.study import COHORT_KEY, IDS, MEASURES, MERGED_CONTRACT, READINGS

MONITORED_TABLES = ("sample_archive", "subject_samples", "project_cohorts")


def quality_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Report missing values, duplicate rows and anomalous rows in the archive, registrations and catalog."""

    def monitor_table(name: str) -> DataFrame:
        report_df = monitor_dataset(
            spark, table_path(tables, name), marks_are_missing=has_null_markers(name)
        )
        return report_df.select(F.lit(name).alias("dataset"), "*")

    return union_all(
        run_concurrently(
            spark, *(partial(monitor_table, name) for name in MONITORED_TABLES)
        )
    )


def _profile_inputs(
    spark: SparkSession, tables: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        profile_fn(read_table(spark, tables, name)).selectExpr(
            f"'{name}' AS dataset", "*"
        )
        for name in INPUT_TABLES
    )


def input_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Report missing values, including null markers, per column of the three batch inputs."""
    return _profile_inputs(spark, tables, missing_values)


def input_duplicate_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count duplicate rows, excluding first occurrences, in each of the three batch inputs."""
    return _profile_inputs(spark, tables, count_duplicates)


def input_check_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows of each batch input that fail each check in the merged table's contract, before any cleaning."""
    return _profile_inputs(spark, tables, MERGED_CONTRACT.check_counts)


def project_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Report missing values in the archive by project and column."""
    return missing_values(read_archive(spark, tables), by=["project_code"])


def column_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a ten-bin histogram for every numeric column of the archive."""
    return dataset_histograms(
        spark, table_path(tables, "sample_archive"), [*IDS, *MEASURES]
    ).drop("column_value")


def histogram_any_column(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a histogram suited to the data type of each column in the archive and the registration feed."""

    def compute_histograms(name: str) -> DataFrame:
        histograms_df = dataset_histograms(
            spark, table_path(tables, name), marks_are_missing=has_null_markers(name)
        )
        return histograms_df.select(F.lit(name).alias("dataset"), "*")

    return union_all(map(compute_histograms, ("sample_archive", "registration_feed")))


def value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count samples per value for every string column of the archive."""
    return count_values(read_archive(spark, tables))


def numeric_column_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact median of every numeric archive column."""
    return describe_numeric_columns(read_archive(spark, tables))


def boxplot_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute box plot statistics for the detection value by project."""
    return boxplots(
        read_archive(spark, tables), ["detection_value"], by=["project_name"]
    ).drop("column_name")


def extreme_values(spark: SparkSession, tables: str) -> DataFrame:
    """Return samples whose detection value or quality lies outside their project's Tukey fences."""
    outliers_df = find_outliers(
        read_archive(spark, tables),
        READINGS,
        by=["project_name"],
        identity=["sample_id"],
    )
    return outliers_df.select(
        "sample_id",
        "column_name",
        "project_name",
        F.col("value").alias("measured_value"),
        "side",
    )


def iterated_outlier_trimming(spark: SparkSession, tables: str) -> DataFrame:
    """Find each project's normal range of detection values by removing outliers until none remain."""
    return trim_outliers(
        read_archive(spark, tables), "detection_value", by=["project_name"]
    )


def approx_cohort_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile per cohort in a single pass, with at most 0.5% rank error."""
    quantiles = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}
    return approximate_quantiles(
        read_archive(spark, tables), READINGS, COHORT_KEY, quantiles, rank_error=0.005
    )


def approx_frequent_values(spark: SparkSession, tables: str) -> DataFrame:
    """Find values making up at least 1% of a high-cardinality column, e.g. control donors and standard fail reasons."""
    return frequent_values(
        read_archive(spark, tables),
        ["subject_id", "fail_reason", "study_cohort_name"],
        share=0.01,
    )
