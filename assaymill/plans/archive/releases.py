"""Upsert a validated batch into the published table."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaymill.operators.cleaning import nullify_nans
from assaymill.operators.joins import shuffle_join
from assaymill.plans.archive.store import refresh_summary, stored_archive, summary_table
from assaymill.plans.batch.gates import merged_samples
from assaymill.session import run_concurrently
from assaymill.sources.tables import read_archive
from assaymill.sources.versioned import VersionedTable
from assaymill.sources.workspace import new_temp_path, scratch_folder

log = logging.getLogger(__name__)


class UpsertCounts(NamedTuple):
    inserted: int
    replaced: int


def upsert_samples(table: VersionedTable, batch: DataFrame) -> UpsertCounts:
    """Upsert ``batch``, inserting new samples and replacing the entire row for rerun samples.

    The operation is atomic and idempotent.
    """
    version = table.merge(batch)
    existing_ids = table.read(version - 1).select(
        "sample_id", F.lit(True).alias("known")
    )
    joined = shuffle_join(
        table.written_in(version), existing_ids, ["sample_id"], "left"
    )
    counts = UpsertCounts(
        *joined.agg(F.count_if(F.col("known").isNull()), F.count("known")).first()
    )
    log.info(
        "Version %d of %s: %d samples inserted, %d replaced",
        version,
        table.path,
        *counts,
    )
    return counts


def compare_release(batch: DataFrame, published: DataFrame) -> DataFrame:
    """Classify each sample in ``batch`` as new, changed or unchanged, and list the changed columns."""
    value_columns = sorted(set(batch.columns) - {"sample_id"})
    existing = nullify_nans(published).selectExpr(
        "sample_id", f"struct({', '.join(value_columns)}) AS earlier"
    )
    diff_exprs = ", ".join(
        f"CASE WHEN NOT {name} <=> earlier.{name} THEN '{name}' END"
        for name in value_columns
    )
    joined = shuffle_join(batch, existing, ["sample_id"], "left")
    diffs = joined.selectExpr(
        "sample_id", f"if(earlier IS NULL, NULL, concat_ws(',', {diff_exprs})) AS names"
    )
    return diffs.selectExpr(
        "sample_id",
        "CASE WHEN names IS NULL THEN 'new' WHEN names = '' THEN 'unchanged' ELSE 'changed' END AS change_kind",
        "nullif(names, '') AS changed_columns",
    )


def release_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Preview the inserts and updates that publishing the current batch would apply to the archive."""
    return compare_release(merged_samples(spark, tables), read_archive(spark, tables))


def archive_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the current batch into the stored archive and return the full table."""
    store = output or new_temp_path(spark, "archive")
    with scratch_folder(spark, "batch") as scratch_dir:
        table, batch = run_concurrently(
            spark,
            partial(stored_archive, spark, tables, store),
            partial(merged_samples, spark, tables, scratch_dir),
        )
        upsert_samples(table, batch)
    return table.read()


def summary_incremental_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the current batch into the stored archive and incrementally refresh the stored summary."""
    store = output or new_temp_path(spark, "archive")
    summary = summary_table(spark, store)

    def prepare_archive_and_summary() -> VersionedTable:
        archive = stored_archive(spark, tables, store)
        refresh_summary(archive, summary)
        return archive

    with scratch_folder(spark, "batch") as scratch_dir:
        table, batch = run_concurrently(
            spark,
            prepare_archive_and_summary,
            partial(merged_samples, spark, tables, scratch_dir),
        )
        table.merge(batch)
    refresh_summary(table, summary)
    return summary.read()
