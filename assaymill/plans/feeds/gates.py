"""The batch job's validation checks, applied to the feeds before ingestion."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaymill.operators.joins import Lookup, shuffle_join, union_all
from assaymill.operators.keys import find_duplicate_keys
from assaymill.plans.batch.gates import log_refusal
from assaymill.plans.batch.inputs import INPUT_LAYOUTS, StudyInputs, join_cohorts
from assaymill.plans.batch.outputs import FAILURES, OutputFolder
from assaymill.plans.feeds.merge import read_feed_inputs, publish_feeds
from assaymill.session import run_concurrently
from assaymill.sources.tables import read_table
from assaymill.sources.workspace import checkpoint, checkpoint_with_metrics
from assaymill.study import (
    COHORTS,
    COHORT_KEY,
    INTAKE_CONTRACT,
    IS_ORPHAN,
    REGISTRATIONS,
    RESULTS,
)

_LATE_ARRIVAL_TABLES = ("cohort_amendments", "registration_feed", "result_feed")


def find_key_violations(inputs: StudyInputs) -> tuple[DataFrame, list[str]]:
    """Return every key with conflicting rows in its input, and the names of the affected inputs."""
    violations = union_all(
        find_duplicate_keys(df, layout.key).withColumn("input_name", F.lit(layout.name))
        for layout, df in zip(INPUT_LAYOUTS, inputs.extracted())
    )
    projected = violations.select("input_name", "sample_id", *COHORT_KEY, "versions")
    violations, metrics = checkpoint_with_metrics(
        projected, at_fault="collect_set(input_name)"
    )
    return violations, sorted(metrics["at_fault"])


def read_inputs_with_late_arrivals(spark: SparkSession, tables: str) -> StudyInputs:
    """Read the current inputs and append the cohort amendments and both feeds."""
    combined_inputs = (
        df.unionByName(
            read_table(spark, tables, late_arrival_table).select(*df.columns)
        )
        for df, late_arrival_table in zip(
            StudyInputs.from_tables(spark, tables), _LATE_ARRIVAL_TABLES
        )
    )
    return StudyInputs(*combined_inputs)


def join_key_violations(
    spark: SparkSession, tables: str, on_refusal: Callable[[str], None] = log_refusal
) -> DataFrame:
    """Return every key that would violate join cardinality once late-arriving rows are appended to the inputs."""
    violations, failed_inputs = find_key_violations(
        read_inputs_with_late_arrivals(spark, tables)
    )
    if failed_inputs:
        on_refusal(
            f"the cardinality gate failed, as keys repeat in {', '.join(failed_inputs)}"
        )
    return violations


def find_contract_failures(inputs: StudyInputs) -> DataFrame:
    """Return the distinct rule violations in the join of results, registrations and cohorts that have a project.

    Each rule checks a single column, so each side is validated separately and a failure counts if its sample is on
    both sides. This avoids materializing the join, whose size is quadratic in the number of messages per sample.
    """
    cohorts_with_project = COHORTS.extract(inputs.cohorts).filter(f"NOT {IS_ORPHAN}")
    registrations = join_cohorts(
        inputs.registrations.filter(REGISTRATIONS.is_identified),
        cohorts_with_project,
        "inner",
    )
    results = inputs.results.filter(RESULTS.is_identified)
    matched_ids = shuffle_join(
        registrations.select("sample_id").distinct(),
        results.select("sample_id").distinct(),
        ["sample_id"],
    )
    failures = union_all(
        INTAKE_CONTRACT.failure_cases(df, "sample_id")
        for df in (registrations, results)
    )
    failures, matched_id_lookup = run_concurrently(
        results.sparkSession,
        partial(checkpoint, failures.distinct()),
        partial(Lookup, matched_ids, ["sample_id"]),
    )
    return matched_id_lookup.join(failures, "left_semi")


def contract_failure_cases(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    on_refusal: Callable[[str], None] = log_refusal,
) -> DataFrame:
    """Validate the feeds as one batch and return every rule violation. Publish only if there are none."""
    inputs = read_feed_inputs(spark, tables)
    outputs = OutputFolder(spark, output)
    failure_count = outputs.write(FAILURES, find_contract_failures(inputs))
    if failure_count:
        on_refusal(
            f"the validation gate failed with {failure_count} failures, so nothing is published"
        )
    else:
        publish_feeds(inputs, outputs.folder)
    return outputs.read(FAILURES)
