"""Summary metrics per cohort: sample count, percentage finished and minimum detection value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from assaymill.functions.columns import named
from assaymill.functions.numbers import percentage
from assaymill.operators.cleaning import with_expressions
from assaymill.operators.joins import shuffle_join
from assaymill.plans.batch.inputs import StudyInputs
from assaymill.session import TASK_ROWS
from assaymill.sources.datasets import write_csv
from assaymill.sources.workspace import checkpoint_with_metrics, new_temp_path
from assaymill.study import COHORT_KEY, MERGED_CONTRACT, has_status

SUMMARY_KEY = ("project_name", "study_name", "study_cohort_name", *COHORT_KEY)
SAMPLES = "samples_detected"
FINISHED = "sample_with_status_finished"
LOWEST = "lowest_detection_value"
METRICS_SCHEMA = (
    f"{SAMPLES} bigint, {FINISHED} bigint, finished_pct double, {LOWEST} double"
)
SUMMARY_SCHEMA = f"{MERGED_CONTRACT.only(SUMMARY_KEY).schema}, {METRICS_SCHEMA}"


def compute_sample_metrics(samples: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-sample metrics for aggregation. ``samples_detected`` counts every sample, regardless of lab result."""
    metric_exprs = {
        SAMPLES: "1L",
        FINISHED: f"bigint({has_status('Finished')})",
        LOWEST: "detection_value",
    }
    return (
        MERGED_CONTRACT.only(["detection_value"])
        .coerce(samples)
        .select(*group_cols, *named(**metric_exprs))
    )


def metric_aggregations() -> list[Column]:
    """Return aggregate expressions that roll up per-sample or pre-aggregated metrics to group level."""
    sum_exprs = {name: f"sum({name})" for name in (SAMPLES, FINISHED)}
    return named(
        **sum_exprs,
        finished_pct=percentage(sum_exprs[FINISHED], sum_exprs[SAMPLES]),
        **{LOWEST: f"min({LOWEST})"},
    )


def summarize(samples: DataFrame, group_cols: Sequence[str] = SUMMARY_KEY) -> DataFrame:
    """Compute summary metrics for raw or typed ``samples``, grouped by ``group_cols``."""
    return (
        compute_sample_metrics(samples, group_cols)
        .groupBy(*group_cols)
        .agg(*metric_aggregations())
    )


def summarize_inputs(inputs: StudyInputs) -> DataFrame:
    """Compute the summary from unvalidated inputs. A duplicate key counts once per registration-result pair.

    Counts are multiplied instead of materializing the join fan-out, so even a key with millions of rows on
    both sides is cheap. Cohort names are joined last, after aggregating to one row per cohort.
    """
    cohorts, registrations, results = inputs.extracted()
    registration_counts = registrations.groupBy("sample_id", *COHORT_KEY).count()
    per_sample = shuffle_join(
        registration_counts, summarize(results, ["sample_id"]), ["sample_id"]
    )
    weighted_metrics = with_expressions(
        per_sample, {name: f"{name} * count" for name in (SAMPLES, FINISHED)}
    )
    return join_cohort_names(
        weighted_metrics.groupBy(*COHORT_KEY).agg(*metric_aggregations()), cohorts
    )


def join_cohort_names(cohort_metrics: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Build the summary from metrics per cohort key, counted once per matching ``cohorts`` row with no null names."""
    with_names = cohort_metrics.join(
        cohorts.dropna(subset=SUMMARY_KEY), list(COHORT_KEY)
    )
    return with_names.groupBy(*SUMMARY_KEY).agg(*metric_aggregations())


def sort_summary(summary: DataFrame) -> DataFrame:
    """Materialize the summary and sort it ascending by ``SUMMARY_KEY``, in one partition unless it exceeds ``TASK_ROWS``."""
    summary, metrics = checkpoint_with_metrics(summary)
    if metrics["rows"] <= TASK_ROWS.of(summary.sparkSession):
        return summary.coalesce(1).sortWithinPartitions(*SUMMARY_KEY)
    return summary.orderBy(*SUMMARY_KEY)


def cohort_summary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the cohort summary of the raw, unvalidated inputs, and overwrite the summary CSV with it."""
    summary = sort_summary(summarize_inputs(StudyInputs.from_tables(spark, tables)))
    write_csv(
        summary, f"{output or new_temp_path(spark, 'summary')}/summary_statistics.csv"
    )
    return summary
