"""Validation checks that a batch must pass: expected columns, unique keys and valid rows.

A failed check raises ``BatchRejectedError`` with every failure it found, not only the first.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaymill.functions.text import normalized_name
from assaymill.operators.cleaning import normalize_columns, with_expressions
from assaymill.operators.joins import Lookup, union_all
from assaymill.operators.keys import align_by_key, find_duplicate_keys
from assaymill.operators.validation import FAILURE_FIELDS
from assaymill.plans.batch.inputs import INPUT_LAYOUTS, INPUT_STAGES, StudyInputs
from assaymill.session import empty_dataframe, run_concurrently
from assaymill.sources.workspace import new_temp_path, observe_metrics, stage
from assaymill.study import (
    COHORTS,
    HAS_INVALID_STATUS,
    INTAKE_CONTRACT,
    IS_ORPHAN,
    MEASURES,
    MERGED_CONTRACT,
    REGISTRATIONS,
    RESULTS,
    INTEGER_ID_CONTRACT,
    Layout,
    to_merged_schema,
)

log = logging.getLogger(__name__)

FAILURES_SCHEMA = f"sample_id bigint, {FAILURE_FIELDS}"

# Rejection verdicts, in the order the checks run.
UNREADABLE = "unreadable"
WRONG_COLUMNS = "wrong_columns"
BAD_ID = "bad_id"
REPEATED_KEY = "repeated_key"
BROKEN_RULE = "broken_rule"

_IS_PAIRED = "subjects_rows > 0 AND results_rows > 0 AND sample_id IS NOT NULL"


class BatchRejectedError(Exception):
    """Raised when a batch fails validation. ``failures`` has one ``FAILURES_SCHEMA`` row per failure."""

    def __init__(self, verdict: str, reason: str, failures: DataFrame) -> None:
        super().__init__(reason)
        self.verdict = verdict
        self.failures = failures


def log_refusal(reason: str) -> None:
    """Log the rejection reason as a warning. This is the default ``on_refusal`` callback."""
    log.warning("Refused: %s", reason)


def validate_columns(inputs: StudyInputs) -> StudyInputs:
    """Check for missing, extra or duplicate columns, and return the inputs with normalized column names."""
    column_errors = [
        (None, name, error, layout.name)
        for layout, df in zip(INPUT_LAYOUTS, inputs)
        for name, error in MERGED_CONTRACT.only(layout.columns)
        .column_problems(map(normalized_name, df.columns))
        .items()
    ]
    if column_errors:
        reason = "; ".join(
            f"column {name!r} is {error} in {source}"
            for _, name, error, source in column_errors
        )
        failures = inputs.cohorts.sparkSession.createDataFrame(
            column_errors, FAILURES_SCHEMA
        )
        raise BatchRejectedError(WRONG_COLUMNS, reason, failures)
    return StudyInputs(*map(normalize_columns, inputs))


class DeduplicatedInputs(NamedTuple):
    """Inputs with validated unique keys: one row per sample with its cohort, plus row counts for the stages so far."""

    samples: DataFrame
    counts: dict[str, int]

    def joined(self) -> DataFrame:
        """Return samples that have both a registration and a result, with cohort names where a cohort matches."""
        return self.samples.select(*MERGED_CONTRACT.columns)

    def merged(self) -> DataFrame:
        """Return the ``joined`` samples that have a project, in the merged table's schema."""
        return to_merged_schema(
            self.samples.filter(f"NOT {IS_ORPHAN}")
            .drop(*MEASURES)
            .select("*", "parsed.*")
        )

    def rule_failures(self) -> DataFrame:
        """Return every rule violation in the ``merged`` rows, with the raw input value."""
        return INTAKE_CONTRACT.failure_cases(
            self._broken().filter(f"NOT {IS_ORPHAN}"), "sample_id"
        )

    def anomalous(self, staging_dir: str) -> DeduplicatedInputs:
        """Filter to samples with no project, an invalid status or a rule violation, staged in ``staging_dir``.

        This scans the batch once, so the anomaly tables can then be written from the staged rows alone.
        """
        return self._replace(
            samples=stage(
                self._broken(also=[IS_ORPHAN, HAS_INVALID_STATUS]), staging_dir
            )
        )

    def _broken(self, also: Sequence[str] = ()) -> DataFrame:
        """Return the ``samples`` that violate a rule or match a predicate in ``also``, without reparsing measures."""
        parsed = (
            self.samples.withColumn("delivered", F.struct(*MEASURES))
            .drop(*MEASURES)
            .select("*", "parsed.*")
        )
        anomalies = parsed.filter(
            " OR ".join([*also, INTAKE_CONTRACT.is_broken(parsed)])
        )
        return anomalies.drop(*MEASURES).select("*", "delivered.*").drop("delivered")


def validate_unique_keys(inputs: StudyInputs, staging_dir: str) -> DeduplicatedInputs:
    """Extract the inputs into ``staging_dir``, checking that all ids are integers and no key has conflicting rows.

    Each input is read and shuffled once. That shuffle drops duplicate rows, checks both matched and unmatched
    keys, and co-locates each sample's registration and result, so the join needs no further shuffle.
    Measures are parsed once and stored alongside their raw strings. Conflicting keys are kept for the failure report.
    """
    cohorts, registrations, results = map(_with_join_key, INPUT_LAYOUTS, inputs)
    by_cohort = align_by_key({COHORTS.name: cohorts}, COHORTS.key, ["bad_id"])
    by_sample = align_by_key(
        {REGISTRATIONS.name: registrations, RESULTS.name: results},
        RESULTS.key,
        ["bad_id"],
    )
    metric_exprs = {"joined": f"count_if({_IS_PAIRED})", "bad_ids": "count_if(bad_id)"}
    by_sample, observation = observe_metrics(
        by_sample,
        **metric_exprs,
        **_key_metrics(REGISTRATIONS),
        **_key_metrics(RESULTS),
    )
    measure_exprs = (
        f"{field.typed('string')} AS {field.name}"
        for field in MERGED_CONTRACT.only(MEASURES).fields
    )
    conflict_cols = [f"{layout.name}_disputed" for layout in (REGISTRATIONS, RESULTS)]
    staging_df = (
        by_sample.filter(" OR ".join([_IS_PAIRED, *conflict_cols]))
        .filter("sample_id IS NOT NULL")
        .select("*", "results.*")
    )
    staging_df = staging_df.selectExpr(
        "sample_id",
        "subjects",
        "results",
        f"struct({', '.join(measure_exprs)}) AS parsed",
        *conflict_cols,
    )
    cohort_lookup, samples = run_concurrently(
        cohorts.sparkSession,
        partial(Lookup, by_cohort, COHORTS.key, **_key_metrics(COHORTS)),
        partial(stage, staging_df, staging_dir),
    )
    metrics = cohort_lookup.metrics | observation.get
    failed_inputs = ", ".join(
        layout.name for layout in INPUT_LAYOUTS if metrics[f"{layout.name}_faults"]
    )
    if failed_inputs or metrics["bad_ids"]:
        # Rows with invalid ids are reported with their raw value and excluded from key conflicts, which requires a second read.
        if metrics["bad_ids"]:
            failures = union_all(map(_key_failures, INPUT_LAYOUTS, inputs))
        else:
            failures = union_all(
                map(
                    _conflicting_keys,
                    INPUT_LAYOUTS,
                    (cohort_lookup.table, samples, samples),
                )
            )
        if failed_inputs:
            raise BatchRejectedError(
                REPEATED_KEY, f"keys repeat in {failed_inputs}", failures
            )
        raise BatchRejectedError(BAD_ID, "some ids are not whole numbers", failures)
    return DeduplicatedInputs(
        _join_inputs(cohort_lookup, samples),
        {name: metrics[name] for name in (*INPUT_STAGES, "joined")},
    )


def _join_inputs(cohort_lookup: Lookup, samples: DataFrame) -> DataFrame:
    paired = samples.select("sample_id", "subjects.*", "results.*", "parsed")
    return (
        cohort_lookup.join(paired, "left")
        .select("*", "cohorts.*")
        .select(*MERGED_CONTRACT.columns, "parsed")
    )


def _with_join_key(layout: Layout, rows: DataFrame) -> DataFrame:
    """Cast ids to integers. Rows missing an id or a code get a null join key and are only used for counts."""
    typed = INTEGER_ID_CONTRACT.coerce(
        rows.selectExpr(*layout.columns, f"{layout.is_identified} AS was_identified")
    )
    key_exprs = {
        name: f"CASE WHEN was_identified THEN {name} END" for name in layout.key
    }
    bad_id_expr = f"was_identified AND NOT {layout.is_identified}"
    return with_expressions(typed, {**key_exprs, "bad_id": bad_id_expr}).drop(
        "was_identified"
    )


def _key_metrics(layout: Layout) -> dict[str, str]:
    name = layout.name
    has_key = f"{layout.key[0]} IS NOT NULL"
    return {
        f"{name}_read": f"coalesce(sum({name}_rows), 0)",
        f"{name}_extracted": f"count_if({has_key} AND {name}_rows > 0)",
        f"{name}_faults": f"count_if({has_key} AND {name}_disputed)",
    }


def _conflicting_keys(layout: Layout, lined_up: DataFrame) -> DataFrame:
    return _to_conflict_failures(
        layout,
        lined_up.filter(f"{layout.key[0]} IS NOT NULL AND {layout.name}_disputed"),
    )


def _key_failures(layout: Layout, rows: DataFrame) -> DataFrame:
    identified = rows.filter(layout.is_identified)
    conflicts = _to_conflict_failures(
        layout,
        find_duplicate_keys(
            layout.extract(INTEGER_ID_CONTRACT.coerce(identified)), layout.key
        ),
    )
    return (
        union_all([conflicts, INTEGER_ID_CONTRACT.failure_cases(identified)])
        if "sample_id" in layout.key
        else conflicts
    )


def _to_conflict_failures(layout: Layout, conflicts: DataFrame) -> DataFrame:
    key_cols = ",".join(layout.key)
    return conflicts.selectExpr(
        "sample_id" if "sample_id" in layout.key else "bigint(NULL) AS sample_id",
        f"'{key_cols}' AS column_name",
        f"'unique_in_{layout.name}' AS check_name",
        f"concat_ws(',', {key_cols}) AS failure_case",
    )


def validate_samples(inputs: StudyInputs, staging_dir: str) -> DataFrame:
    """Return the rows the batch job would publish, staged in ``staging_dir``, or raise ``BatchRejectedError``."""
    deduplicated = validate_unique_keys(inputs, staging_dir)
    if deduplicated.rule_failures().count():
        raise BatchRejectedError(
            BROKEN_RULE,
            "rows break the rules of the merged table",
            deduplicated.rule_failures(),
        )
    return deduplicated.merged()


def merged_samples(
    spark: SparkSession,
    tables: str,
    scratch: str | None = None,
    on_refusal: Callable[[str], None] = log_refusal,
) -> DataFrame:
    """Join, clean and validate the current batch without publishing it. Return no rows if it is rejected.

    The result is backed by a new staging directory. Callers that only need it temporarily pass their own ``scratch``.
    """
    try:
        return validate_samples(
            StudyInputs.from_tables(spark, tables),
            scratch or new_temp_path(spark, "batch"),
        )
    except BatchRejectedError as error:
        on_refusal(str(error))
        return empty_dataframe(spark, MERGED_CONTRACT.schema)
