"""Apply cohort catalog amendments and propagate them to published and quarantined samples."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assaymill.operators.joins import Lookup, union_all
from assaymill.operators.keys import (
    latest_per_key,
    deduplicate_by_key,
    drop_conflicting_keys,
)
from assaymill.plans.archive.store import merged_table, stored_archive
from assaymill.plans.batch.audits import orphan_samples
from assaymill.plans.batch.inputs import join_cohorts, join_single_cohort
from assaymill.plans.batch.outputs import ORPHANS, IncompleteOutputError, OutputFolder
from assaymill.session import run_concurrently
from assaymill.sources.datasets import write_parquet
from assaymill.sources.filesystem import exists, is_complete
from assaymill.sources.tables import read_table
from assaymill.sources.versioned import VersionedTable
from assaymill.sources.workspace import checkpoint, new_temp_path
from assaymill.study import (
    COHORTS,
    COHORT_KEY,
    COHORT_NAMES,
    INTAKE_CONTRACT,
    IS_ORPHAN,
    JOINED,
    MERGED_CONTRACT,
    to_merged_schema,
)

_IS_RECOVERED = "outcome = 'recovered'"
_QUARANTINE_SNAPSHOT_FILE = "replayed_orphans.parquet"


def merge_amendments(catalog: DataFrame, amendments: DataFrame) -> DataFrame:
    """Upsert each cohort's latest amendment into the catalog, recording its ``amendment_id``.

    Cohorts without an amendment keep all their distinct rows, including conflicting ones.
    """
    latest = latest_per_key(
        amendments.filter(COHORTS.is_identified),
        COHORT_KEY,
        ["amended_at", "amendment_id"],
    )
    unamended = COHORTS.extract(catalog).join(latest, list(COHORT_KEY), "left_anti")
    return union_all([latest, unamended]).select(*COHORTS.columns, "amendment_id")


def _read_amended_catalog(spark: SparkSession, tables: str) -> DataFrame:
    return merge_amendments(
        *(
            read_table(spark, tables, name)
            for name in ("project_cohorts", "cohort_amendments")
        )
    )


def cohort_catalog_merge(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge the amendments into the cohort catalog and write the result to Parquet."""
    path = f"{output or new_temp_path(spark, 'catalog')}/cohort_catalog.parquet"
    catalog = _read_amended_catalog(spark, tables)
    write_parquet(catalog, path)
    return spark.read.schema(catalog.schema).parquet(path)


def backfill_cohort_names(table: VersionedTable, catalog: DataFrame) -> DataFrame:
    """Backfill the stored samples' cohort names from ``catalog`` and return the updated rows.

    Only cohorts with a single, complete catalog entry are used, and only samples whose names differ are written.
    """
    entries = drop_conflicting_keys(catalog.select(*COHORTS.columns), COHORT_KEY)
    names_struct = f"struct({', '.join(COHORT_NAMES)})"
    valid_entries = entries.filter(
        f"NOT {MERGED_CONTRACT.is_broken(entries)}"
    ).selectExpr(*COHORT_KEY, f"{names_struct} AS new_names")
    outdated = join_cohorts(table.read(), valid_entries, "inner").filter(
        f"NOT {names_struct} <=> new_names"
    )
    return table.written_in(
        table.merge(outdated.drop(*COHORT_NAMES).select("*", "new_names.*"))
    )


def archive_name_restatement(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Apply catalog corrections to the stored archive and return the updated samples with their new names."""
    table = stored_archive(spark, tables, output or new_temp_path(spark, "archive"))
    return backfill_cohort_names(table, _read_amended_catalog(spark, tables)).select(
        "sample_id", *COHORT_KEY, *COHORT_NAMES
    )


def replay_orphans(
    outputs: OutputFolder, catalog: DataFrame, table: VersionedTable
) -> DataFrame:
    """Reprocess the batch job's quarantined samples against ``catalog`` and move recovered ones into ``table``.

    Returns each quarantined sample in the merged schema with its ``outcome``. To avoid data loss if interrupted,
    the quarantine is snapshotted before it is overwritten, and samples are removed only after the upsert succeeds.
    """
    orphans = _snapshot_quarantine(outputs)
    samples = deduplicate_by_key(
        orphans.drop(*COHORT_NAMES), ["sample_id"], "orphan_rows"
    )
    enriched = join_single_cohort(samples, catalog.select(*COHORTS.columns))
    outcome = f"""CASE
        WHEN orphan_rows > 1 OR cohort_rows > 1 THEN 'repeated_key'
        WHEN {IS_ORPHAN} THEN 'still_orphan'
        WHEN {INTAKE_CONTRACT.is_broken(enriched)} THEN 'broken_rule'
        ELSE 'recovered' END"""
    replayed = checkpoint(
        to_merged_schema(enriched.selectExpr("*", f"{outcome} AS outcome"), "outcome")
    )
    recovered = replayed.filter(_IS_RECOVERED)
    _, recovered_ids = run_concurrently(
        outputs.spark,
        partial(table.upsert, recovered),
        partial(Lookup, recovered.select("sample_id"), ["sample_id"]),
    )
    outputs.write(ORPHANS, recovered_ids.join(orphans, "left_anti"))
    return replayed


def _snapshot_quarantine(outputs: OutputFolder) -> DataFrame:
    """Snapshot the quarantine, or reuse the previous snapshot if an interrupted replay left it incomplete."""
    path = f"{outputs.folder}/{_QUARANTINE_SNAPSHOT_FILE}"
    try:
        write_parquet(outputs.read(ORPHANS), path)
    except IncompleteOutputError:
        if not is_complete(outputs.spark, path):
            raise
    return outputs.spark.read.schema(JOINED.schema).parquet(path)


def orphan_recovery(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Reprocess quarantined samples against the amended catalog and report each orphan's outcome.

    If the output directory has never held a quarantine, seed it with the orphans from the current tables.
    """
    outputs = OutputFolder(spark, output)
    has_quarantine = exists(spark, outputs.path(ORPHANS)) or exists(
        spark, f"{outputs.folder}/{_QUARANTINE_SNAPSHOT_FILE}"
    )
    seed_tasks = (
        []
        if has_quarantine
        else [partial(orphan_samples, spark, tables, outputs.folder)]
    )
    catalog, *_ = run_concurrently(
        spark, partial(checkpoint, _read_amended_catalog(spark, tables)), *seed_tasks
    )
    replayed = replay_orphans(
        outputs, catalog, merged_table(spark, outputs.folder, "completed_samples")
    )
    detail_columns = (
        "project_name",
        "study_cohort_name",
        "sample_status",
        "detection_value",
    )
    detail_exprs = [
        f"CASE WHEN {_IS_RECOVERED} THEN {name} END AS {name}"
        for name in detail_columns
    ]
    return replayed.selectExpr("sample_id", "outcome", *detail_exprs)
