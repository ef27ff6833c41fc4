"""Progress and quality reports for cohorts and projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaymill.functions.columns import named
from assaymill.functions.numbers import finite_or_null, percentage
from assaymill.functions.text import strip
from assaymill.operators.cleaning import nullify_nans
from assaymill.operators.joins import shuffle_join
from assaymill.operators.outliers import with_outlier_flag
from assaymill.operators.ranking import top_rows
from assaymill.plans.batch.inputs import StudyInputs
from assaymill.plans.batch.summary import metric_aggregations, summarize
from assaymill.sources.tables import read_archive
from assaymill.study import (
    COHORT_KEY,
    IS_LOW_QUALITY,
    READINGS,
    REGISTRATIONS,
    RUN_DATE,
    has_status,
)


def summary_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up the archive's summary metrics by cohort, study and project, with a grand total.

    Pre-aggregating by cohort means the rollup expands one row per cohort rather than one per sample.
    """
    level_expr = """CASE
        WHEN grouping(project_code) = 1 THEN 'total'
        WHEN grouping(study_code) = 1 THEN 'project'
        WHEN grouping(study_cohort_code) = 1 THEN 'study'
        ELSE 'cohort' END"""
    cohort_summary = summarize(read_archive(spark, tables), COHORT_KEY)
    rollup_df = cohort_summary.rollup(*COHORT_KEY).agg(
        *named(summary_level=level_expr), *metric_aggregations()
    )
    return rollup_df.select("summary_level", *cohort_summary.columns)


def cohort_completion(spark: SparkSession, tables: str) -> DataFrame:
    """Report each catalog cohort's progress from registration to finished result, including cohorts with no samples."""
    inputs = StudyInputs.from_tables(spark, tables)
    key_cols = list(COHORT_KEY)
    registrations = inputs.registrations.filter(REGISTRATIONS.is_identified)
    runs = inputs.results.groupBy("sample_id").agg(
        *named(finished=f"bool_or({has_status('Finished')})")
    )
    metrics = named(
        registered_samples="count(*)",
        samples_with_result="count(finished)",
        finished_samples="count_if(finished)",
    )
    samples = shuffle_join(
        registrations.select(*key_cols, "sample_id").distinct(),
        runs,
        ["sample_id"],
        "left",
    )
    subject_counts = registrations.groupBy(key_cols).agg(
        *named(subjects="count(DISTINCT subject_id)")
    )
    catalog = inputs.cohorts.select(key_cols).dropna().distinct()
    return (
        catalog.join(subject_counts, key_cols, "left")
        .join(samples.groupBy(key_cols).agg(*metrics), key_cols, "left")
        .fillna(0)
    )


def cohort_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count failed, low-quality, incomplete and outlier samples per cohort, and samples with any of these issues."""
    samples = with_outlier_flag(
        nullify_nans(read_archive(spark, tables)),
        READINGS,
        ["project_name"],
        "is_extreme",
    )
    issue_conditions = {
        "failed": has_status("Failed"),
        "low_quality": IS_LOW_QUALITY,
        "finished_without_value": f"({has_status('Finished')} AND detection_value IS NULL)",
        "extreme": "is_extreme",
    }
    issue_conditions["needs_review"] = " OR ".join(issue_conditions.values())
    count_exprs = {
        name: f"count_if({condition})" for name, condition in issue_conditions.items()
    }
    return samples.groupBy(*COHORT_KEY).agg(*named(samples="count(*)", **count_exprs))


def top_fail_reasons(spark: SparkSession, tables: str, count: int = 3) -> DataFrame:
    """Return the most common run failure reasons per project, ignoring case and surrounding whitespace."""
    failed = read_archive(spark, tables).filter(has_status("Failed"))
    failure_totals = failed.groupBy("project_code").agg(*named(all_failed="count(*)"))
    by_reason = failed.groupBy(
        "project_code", *named(reason=f"lower({strip('fail_reason')})")
    )
    reason_counts = by_reason.agg(*named(failed_samples="count(*)")).filter(
        "reason != ''"
    )
    top_reasons = top_rows(
        reason_counts, [F.desc("failed_samples"), "reason"], count, by=["project_code"]
    )
    failed_pct = named(failed_pct=percentage("failed_samples", "all_failed"))
    return top_reasons.join(failure_totals, "project_code").select(
        "project_code", "position", "reason", "failed_samples", *failed_pct
    )


def monthly_run_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Count runs per project and month, with the percentage finished, mean quality and a running total."""
    metrics = named(
        samples="count(*)",
        finished_pct=percentage(f"count_if({has_status('Finished')})", "count(*)"),
        mean_quality=f"avg({finite_or_null('sample_quality')})",
    )
    by_month = read_archive(spark, tables).groupBy(
        "project_code", *named(run_month=f"trunc({RUN_DATE}, 'month')")
    )
    running_total = F.sum("samples").over(
        Window.partitionBy("project_code").orderBy("run_month")
    )
    return (
        by_month.agg(*metrics)
        .dropna(subset="run_month")
        .withColumn("samples_to_date", running_total)
    )
