"""Run batches sequentially and unattended, writing to a single output directory."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from assaymill.plans.batch.gates import BatchRejectedError
from assaymill.plans.batch.job import InputPaths, run_batch
from assaymill.plans.batch.outputs import MERGED_DATA, SUMMARY, OutputFolder

ACCEPTED = "accepted"
EXIT_REJECTED = 1

_REPORT_SCHEMA = "batch_name string, verdict string, faults bigint, exit_status int, merged_rows bigint, summary_rows bigint"


class BatchOutcome(NamedTuple):
    verdict: str
    faults: int
    exit_status: int


def attempt_batch(spark: SparkSession, paths: InputPaths, output: str) -> BatchOutcome:
    """Call ``run_batch`` as the CLI does, returning a verdict and exit status instead of raising on rejection."""
    try:
        run_batch(spark, paths, output)
    except BatchRejectedError as error:
        return BatchOutcome(error.verdict, error.failures.count(), EXIT_REJECTED)
    return BatchOutcome(ACCEPTED, 0, 0)


def run_queue(
    spark: SparkSession, batches: Mapping[str, InputPaths], output: str
) -> DataFrame:
    """Run the named batches in order, and report the outcome and published row counts after each.

    A rejected batch leaves the last accepted one published and does not block the next.
    """
    outputs = OutputFolder(spark, output)
    report_rows = []
    cached_part_files, cached_counts = {}, {}

    def count_published_rows(table: str) -> int:
        if not outputs.is_published():
            return 0
        df = outputs.read(table)
        # Every write generates new part file names, so the cached count is valid while the names are unchanged.
        part_files = set(df.inputFiles())
        if part_files != cached_part_files.get(table):
            cached_part_files[table], cached_counts[table] = part_files, df.count()
        return cached_counts[table]

    for name, paths in batches.items():
        outcome = attempt_batch(spark, paths, output)
        report_rows.append(
            (
                name,
                *outcome,
                count_published_rows(MERGED_DATA),
                count_published_rows(SUMMARY),
            )
        )
    return spark.createDataFrame(report_rows, _REPORT_SCHEMA)
