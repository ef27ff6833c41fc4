"""The batch job: reads three CSV inputs and writes the merged table, cohort summary and anomaly tables.

The job is all-or-nothing and idempotent. Outputs depend only on the inputs, so an interrupted run can be
recovered by rerunning it with the same arguments.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from assaymill.plans.batch.gates import (
    BROKEN_RULE,
    FAILURES_SCHEMA,
    UNREADABLE,
    BatchRejectedError,
    log_refusal,
    validate_columns,
    validate_unique_keys,
)
from assaymill.plans.batch.inputs import INPUT_TABLES, StudyInputs
from assaymill.plans.batch.outputs import (
    FAILURES,
    INVALID_STATUS,
    MERGED_DATA,
    ORPHANS,
    REJECTED_INPUTS,
    SUMMARY,
    OutputFolder,
)
from assaymill.plans.batch.summary import sort_summary, summarize
from assaymill.session import empty_dataframe, run_concurrently, ensure_parallelism
from assaymill.sources.csv_files import MalformedCsvError
from assaymill.sources.datasets import read_csv_text, write_csv
from assaymill.sources.filesystem import exists
from assaymill.sources.tables import read_raw_table
from assaymill.sources.workspace import scratch_folder
from assaymill.study import HAS_INVALID_STATUS, IS_ORPHAN, MERGED_CONTRACT

log = logging.getLogger(__name__)


class InputPaths(NamedTuple):
    """Paths to the CSV inputs, which have header rows. Each is a file or a directory of part files."""

    cohorts: str
    registrations: str
    results: str


def run_batch(
    spark: SparkSession,
    paths: InputPaths,
    output: str,
    on_written: Callable[[str], None] = lambda name: None,
) -> dict[str, int]:
    """Run the job and return the row count after each stage.

    A missing input raises ``FileNotFoundError``. A validation failure raises ``BatchRejectedError`` and leaves the
    previous merged table and summary unchanged. Rule violations are written to ``schema_anomalies``. Failures
    before the join are written to ``refused_inputs`` and also leave the previous anomaly tables unchanged.
    ``on_written`` is called with the name of each main output as soon as it is written.
    """
    outputs = OutputFolder(spark, output)
    with scratch_folder(spark, "extracted") as scratch:
        try:
            deduplicated = validate_unique_keys(
                validate_columns(read_inputs(spark, paths)), f"{scratch}/samples"
            )
        except BatchRejectedError as error:
            outputs.write(REJECTED_INPUTS, error.failures)
            raise _build_rejection_error(
                error.verdict, str(error), outputs, REJECTED_INPUTS
            ) from None
        anomalies = deduplicated.anomalous(f"{scratch}/anomalous")
        joined = anomalies.joined()
        cleaned = joined.filter(f"NOT {IS_ORPHAN}")
        orphan_count, invalid_status_count, failure_count = run_concurrently(
            spark,
            partial(outputs.write, ORPHANS, joined.filter(IS_ORPHAN)),
            partial(outputs.write, INVALID_STATUS, cleaned.filter(HAS_INVALID_STATUS)),
            partial(outputs.write, FAILURES, anomalies.rule_failures()),
        )
        counts = deduplicated.counts | {
            "orphans": orphan_count,
            "cleaned": deduplicated.counts["joined"] - orphan_count,
        }
        counts["invalid_status"] = invalid_status_count
        for step, row_count in counts.items():
            log.info("%s: %d rows", step, row_count)
        if failure_count:
            raise _build_rejection_error(
                BROKEN_RULE,
                f"the merged table would have {failure_count} failed checks",
                outputs,
                FAILURES,
            )
        with outputs.publishing():
            outputs.write(MERGED_DATA, deduplicated.merged())
            on_written(MERGED_DATA)
            outputs.write(
                SUMMARY, sort_summary(summarize(outputs.written(MERGED_DATA)))
            )
            on_written(SUMMARY)
    return counts


def read_inputs(spark: SparkSession, paths: InputPaths) -> StudyInputs:
    missing_paths = [path for path in paths if not exists(spark, path)]
    if missing_paths:
        raise FileNotFoundError(
            f"The batch lacks its input {' and '.join(missing_paths)}"
        )

    def try_read_csv(path: str) -> DataFrame | MalformedCsvError:
        try:
            return read_csv_text(spark, path)
        except MalformedCsvError as error:
            return error

    inputs = run_concurrently(spark, *(partial(try_read_csv, path) for path in paths))
    if errors := [
        str(error) for error in inputs if isinstance(error, MalformedCsvError)
    ]:
        failures = spark.createDataFrame(
            [(None, None, UNREADABLE, error) for error in errors], FAILURES_SCHEMA
        )
        raise BatchRejectedError(UNREADABLE, "; ".join(errors), failures)
    return StudyInputs(*inputs)


def _build_rejection_error(
    verdict: str, reason: str, outputs: OutputFolder, report_name: str
) -> BatchRejectedError:
    log.error("The batch is refused: %s. See %s", reason, outputs.path(report_name))
    return BatchRejectedError(verdict, reason, outputs.read(report_name))


def write_inputs(inputs: StudyInputs, export_dir: str) -> InputPaths:
    """Write the three inputs as CSV with headers, leaving values unchanged."""
    paths = InputPaths(*(f"{export_dir}/{name}.csv" for name in INPUT_TABLES))
    run_concurrently(
        inputs.cohorts.sparkSession,
        *(partial(write_csv, df, path) for df, path in zip(inputs, paths)),
    )
    return paths


def export_inputs(spark: SparkSession, tables: str, export_dir: str) -> InputPaths:
    """Export the raw contents of the three current tables with ``write_inputs``."""
    return write_inputs(
        StudyInputs(
            *(
                ensure_parallelism(read_raw_table(spark, tables, name))
                for name in INPUT_TABLES
            )
        ),
        export_dir,
    )


def study_batch_run(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    on_refusal: Callable[[str], None] = log_refusal,
) -> DataFrame:
    """Run the full batch job on the current tables and return the merged table, or no rows if rejected."""
    outputs = OutputFolder(spark, output)
    with scratch_folder(spark, "inputs") as export_dir:
        try:
            run_batch(spark, export_inputs(spark, tables, export_dir), outputs.folder)
        except BatchRejectedError as error:
            on_refusal(str(error))
            return empty_dataframe(spark, MERGED_CONTRACT.schema)
    return outputs.read(MERGED_DATA)
