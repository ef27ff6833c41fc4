"""Audits of data the batch job drops or repairs. No input is rejected here: duplicate keys fan out in joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaymill.functions.columns import named
from assaymill.functions.numbers import is_number
from assaymill.operators.cleaning import with_expressions
from assaymill.operators.joins import union_all
from assaymill.operators.keys import duplicate_rows
from assaymill.plans.batch.inputs import (
    INPUT_LAYOUTS,
    INPUT_STAGES,
    StudyInputs,
    join_cohorts,
)
from assaymill.plans.batch.outputs import INVALID_STATUS, ORPHANS, OutputFolder
from assaymill.plans.batch.steps import joined_samples
from assaymill.sources.tables import read_table
from assaymill.study import (
    COHORTS,
    COHORT_KEY,
    HAS_INVALID_STATUS,
    IS_ORPHAN,
    MEASURES,
    REGISTRATIONS,
    REPAIRED_STATUS,
    RESULTS,
    Layout,
)


def orphan_samples(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine the joined samples that have no project, preserving their raw values."""
    outputs = OutputFolder(spark, output)
    outputs.write(ORPHANS, StudyInputs.from_tables(spark, tables).orphans())
    return outputs.read(ORPHANS)


def invalid_status_samples(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Record the samples whose status the batch job replaces with Unknown, preserving the original status."""
    outputs = OutputFolder(spark, output)
    joined = joined_samples(spark, tables)
    outputs.write(
        INVALID_STATUS, joined.filter(f"{HAS_INVALID_STATUS} AND NOT {IS_ORPHAN}")
    )
    return outputs.read(INVALID_STATUS)


def stage_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row count after each stage for batch reconciliation.

    Join cardinalities are computed by multiplying per-sample counts, which avoids joining wide rows.
    """
    inputs = StudyInputs.from_tables(spark, tables)
    grouped_cohorts = COHORTS.extract(inputs.cohorts).groupBy(*COHORT_KEY)
    cohort_counts = grouped_cohorts.agg(
        *named(projects="count(project_name)", blanks=f"count_if({IS_ORPHAN})")
    )
    registrations = join_cohorts(
        _distinct_with_counts(REGISTRATIONS, inputs.registrations), cohort_counts
    ).selectExpr(
        "sample_id",
        "subjects_read",
        "subjects_extracted",
        "subjects_extracted * coalesce(projects, 0) AS with_project",
        "subjects_extracted * coalesce(blanks, 1) AS without_project",
    )
    results = _distinct_with_counts(RESULTS, inputs.results).selectExpr(
        "sample_id",
        "results_read",
        "results_extracted",
        f"if({HAS_INVALID_STATUS}, results_extracted, 0) AS invalid",
    )
    combined = union_all([registrations, results])
    sample_counts = combined.groupBy("sample_id").agg(
        *named(**{name: f"sum({name})" for name in combined.columns[1:]})
    )
    join_count_exprs = {
        "joined": "results_extracted * (with_project + without_project)",
        "orphans": "results_extracted * without_project",
        "cleaned": "results_extracted * with_project",
        "invalid_status": "invalid * with_project",
    }
    counts = union_all(
        [
            with_expressions(sample_counts, join_count_exprs),
            _distinct_with_counts(COHORTS, inputs.cohorts),
        ]
    )
    totals = counts.selectExpr(
        *(
            f"coalesce(sum({stage}), 0) AS {stage}"
            for stage in (*INPUT_STAGES, *join_count_exprs)
        )
    )
    return totals.unpivot([], None, "stage", "row_count")


def _distinct_with_counts(layout: Layout, df: DataFrame) -> DataFrame:
    """Return the distinct rows with their contributions to the ``<input>_read`` and ``<input>_extracted`` counts."""
    counts = {
        f"{layout.name}_read": "count(*)",
        f"{layout.name}_extracted": f"bigint({layout.is_identified})",
    }
    return df.groupBy(*layout.columns).agg(*named(**counts))


def unmatched_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Return the samples that the join silently drops because they lack a result or a complete registration."""
    inputs = StudyInputs.from_tables(spark, tables)
    registered = inputs.registrations.selectExpr(
        "sample_id", f"{REGISTRATIONS.is_identified} AS complete"
    )
    combined = union_all(
        [registered, inputs.results.selectExpr("sample_id", "true AS run")]
    ).dropna(subset="sample_id")
    reason = """CASE
        WHEN count(run) = 0 THEN if(bool_or(complete), 'no_result', NULL)
        WHEN count(complete) = 0 THEN 'no_registration'
        WHEN NOT bool_or(complete) THEN 'incomplete_registration' END"""
    return (
        combined.groupBy("sample_id").agg(*named(reason=reason)).dropna(subset="reason")
    )


def numeric_coercion_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count occurrences of each raw measure value that cleaning silently coerces to null."""
    results = read_table(spark, tables, "sample_run_results")
    raw_values = results.unpivot(
        "sample_id", list(MEASURES), "column_name", "raw_value"
    )
    non_numeric = raw_values.filter(f"NOT {is_number('raw_value')}")
    counts = named(row_count="count(*)", sample_count="count(DISTINCT sample_id)")
    return non_numeric.groupBy("column_name", "raw_value").agg(*counts)


def status_repair_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Return each raw status in the extracted results with its cleaned value and row count."""
    results = RESULTS.extract(read_table(spark, tables, "sample_run_results"))
    by_status = results.groupBy(
        *named(raw_status="sample_status", sample_status=REPAIRED_STATUS)
    )
    return by_status.agg(*named(row_count="count(*)"))


def unidentified_row_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows dropped from each input before the join, grouped by which identifier columns are null."""

    def find_missing_keys(layout: Layout, df: DataFrame) -> DataFrame:
        null_key_exprs = ", ".join(
            f"CASE WHEN {name} IS NULL THEN '{name}' END"
            for name in sorted(layout.identifiers)
        )
        dropped = df.filter(f"NOT {layout.is_identified}")
        return dropped.selectExpr(
            f"'{layout.name}' AS input_name",
            f"concat_ws(',', {null_key_exprs}) AS missing_columns",
        )

    dropped_rows = union_all(
        map(find_missing_keys, INPUT_LAYOUTS, StudyInputs.from_tables(spark, tables))
    )
    return dropped_rows.groupBy("input_name", "missing_columns").agg(
        *named(row_count="count(*)")
    )


def duplicate_result_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the duplicated result rows with the number of extra copies of each."""
    return duplicate_rows(read_table(spark, tables, "sample_run_results"))
