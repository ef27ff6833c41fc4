"""Versioned storage for the merged table and its incrementally refreshed summary."""

from __future__ import annotations

from pyspark.sql import SparkSession

from assaymill.functions.columns import named
from assaymill.operators.cleaning import nullify_nans, with_expressions
from assaymill.operators.joins import Lookup, union_all
from assaymill.plans.batch.summary import (
    FINISHED,
    LOWEST,
    SAMPLES,
    SUMMARY_KEY,
    SUMMARY_SCHEMA,
    metric_aggregations,
    compute_sample_metrics,
    summarize,
)
from assaymill.sources.tables import read_archive
from assaymill.sources.versioned import Changes, VersionedTable
from assaymill.sources.workspace import checkpoint_with_metrics
from assaymill.study import MERGED_CONTRACT


def merged_table(
    spark: SparkSession, store: str, name: str = "archive"
) -> VersionedTable:
    return VersionedTable(
        spark, f"{store}/{name}", MERGED_CONTRACT.schema, ["sample_id"]
    )


def summary_table(spark: SparkSession, store: str) -> VersionedTable:
    return VersionedTable(spark, f"{store}/summary", SUMMARY_SCHEMA, SUMMARY_KEY)


def stored_archive(spark: SparkSession, tables: str, store: str) -> VersionedTable:
    """Return the archive table in ``store``, initializing it from the source archive on first use."""
    table = merged_table(spark, store)
    if table.version() < 0:
        table.replace(nullify_nans(read_archive(spark, tables)))
    return table


def refresh_summary(
    samples: VersionedTable,
    summary: VersionedTable,
    last_changes: Changes | None = None,
) -> None:
    """Incrementally refresh ``summary`` to the latest version of ``samples``, grouping by the summary's keys.

    Summary version n always corresponds to samples version n, so a refresh is idempotent and catches up on
    missed versions. The old values of changed samples are subtracted and their new values added.
    A minimum cannot be retracted, so any group that may have lost its minimum is recomputed.
    Pass the latest version's changes as ``last_changes``, if available, to avoid looking up the old rows.
    """
    summary_version = summary.version()
    latest_version = samples.version()
    if summary_version == latest_version:
        return
    changes = None
    if summary_version >= 0:
        changes = (
            last_changes
            if last_changes and summary_version == latest_version - 1
            else samples.changes(summary_version, latest_version)
        )
    if changes is None:
        summary.replace(
            summarize(samples.read(latest_version), summary.keys), latest_version
        )
        return
    removed, added = (compute_sample_metrics(df, summary.keys) for df in changes)
    retractions = with_expressions(
        removed, {name: f"-{name}" for name in (SAMPLES, FINISHED)}
    )
    summary_with_deltas = union_all(
        [
            summary.read(summary_version),
            added.selectExpr("*", f"{LOWEST} AS lowest_added"),
            retractions.withColumnRenamed(LOWEST, "lowest_removed"),
        ]
    )
    needs_recompute = f"coalesce(min(lowest_removed) <= min({LOWEST}) AND NOT min(lowest_added) <=> min({LOWEST}), false)"
    aggregated = summary_with_deltas.groupBy(*summary.keys).agg(
        *metric_aggregations(), *named(in_doubt=needs_recompute)
    )
    groups, metrics = checkpoint_with_metrics(
        aggregated.filter(f"{SAMPLES} > 0"), in_doubt="count_if(in_doubt)"
    )
    if metrics["in_doubt"]:
        keys_to_recompute = Lookup(
            groups.filter("in_doubt").select(*summary.keys), summary.keys
        )
        recomputed = summarize(
            keys_to_recompute.join(samples.read(latest_version), "left_semi"),
            summary.keys,
        )
        groups = union_all([groups.filter("NOT in_doubt"), recomputed])
    summary.replace(groups, latest_version)
