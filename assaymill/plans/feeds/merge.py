"""Build merged rows from the feeds. Invalid samples are quarantined instead of failing the whole run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaymill.operators.joins import shuffle_join, union_all
from assaymill.operators.keys import latest_per_key, drop_conflicting_keys
from assaymill.plans.archive.store import merged_table
from assaymill.plans.batch.inputs import StudyInputs, join_single_cohort
from assaymill.session import run_concurrently
from assaymill.sources.datasets import write_parquet
from assaymill.sources.tables import read_table
from assaymill.sources.workspace import new_temp_path, scratch_folder, stage
from assaymill.study import (
    COHORTS,
    INTAKE_CONTRACT,
    IS_ORPHAN,
    MERGED_CONTRACT,
    MESSAGE_ORDER,
    REGISTRATIONS,
    RESULTS,
    Layout,
    to_merged_schema,
)

PUBLISHED = "published"


def read_feed_inputs(spark: SparkSession, tables: str) -> StudyInputs:
    table_names = ("project_cohorts", "registration_feed", "result_feed")
    return StudyInputs(*(read_table(spark, tables, name) for name in table_names))


def get_latest_messages(feed: DataFrame, layout: Layout) -> DataFrame:
    """Return the ``layout`` columns and ``message_id`` of each sample's latest message with no missing ID or code."""
    identified = feed.filter(layout.is_identified).select(
        *MESSAGE_ORDER, *layout.columns
    )
    return latest_per_key(identified, layout.key, MESSAGE_ORDER).select(
        *layout.columns, "message_id"
    )


def _pair_outcome_expr(joined: DataFrame) -> str:
    return f"""CASE
        WHEN cohort_rows > 1 THEN 'ambiguous_cohort'
        WHEN {IS_ORPHAN} THEN 'orphan'
        WHEN {INTAKE_CONTRACT.is_broken(joined)} THEN 'broken_rule'
        ELSE '{PUBLISHED}' END"""


def triage_samples(feeds: StudyInputs) -> DataFrame:
    """Return one raw joined row per sample in either feed, with an ``outcome`` of published or a quarantine reason."""
    registrations = get_latest_messages(
        feeds.registrations, REGISTRATIONS
    ).withColumnRenamed("message_id", "registration")
    results = get_latest_messages(feeds.results, RESULTS).withColumnRenamed(
        "message_id", "result"
    )
    joined = join_single_cohort(
        results.join(registrations, "sample_id", "full"), COHORTS.extract(feeds.cohorts)
    )
    outcome_expr = f"""CASE
        WHEN registration IS NULL THEN 'no_registration'
        WHEN result IS NULL THEN 'no_result'
        ELSE {_pair_outcome_expr(joined)} END"""
    return joined.selectExpr(*MERGED_CONTRACT.columns, f"{outcome_expr} AS outcome")


def publish_feeds(feeds: StudyInputs, output: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite the merged and quarantine tables in ``output``, then read back and return both."""
    spark = feeds.results.sparkSession
    merged_path = f"{output}/feed_samples.parquet"
    quarantine_path = f"{output}/feed_quarantine.parquet"
    with scratch_folder(spark, "triage") as scratch_dir:
        samples = stage(triage_samples(feeds), scratch_dir)
        is_published = F.col("outcome") == PUBLISHED
        run_concurrently(
            spark,
            partial(
                write_parquet,
                to_merged_schema(samples.filter(is_published)),
                merged_path,
            ),
            partial(write_parquet, samples.filter(~is_published), quarantine_path),
        )
    merged = spark.read.schema(MERGED_CONTRACT.schema).parquet(merged_path)
    return merged, spark.read.schema(samples.schema).parquet(quarantine_path)


def feed_quarantine_run(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the merged table from the feeds and return each sample's outcome."""
    merged, quarantine = publish_feeds(
        read_feed_inputs(spark, tables), output or new_temp_path(spark, "feeds")
    )
    published = merged.select(
        "sample_id",
        F.lit(PUBLISHED).alias("outcome"),
        "sample_status",
        "detection_value",
    )
    return union_all([published, quarantine.select("sample_id", "outcome")])


def get_late_samples(batch: StudyInputs, result_feed: DataFrame) -> DataFrame:
    """Return merged rows for samples with an unambiguous registration in ``batch`` and a result only in the feed."""
    ids_with_results = batch.results.select("sample_id").distinct()
    late_results = shuffle_join(
        get_latest_messages(result_feed, RESULTS),
        ids_with_results,
        ["sample_id"],
        "left_anti",
    )
    registrations = drop_conflicting_keys(
        batch.registrations.filter(REGISTRATIONS.is_identified), REGISTRATIONS.key
    )
    joined = join_single_cohort(
        shuffle_join(late_results, registrations, ["sample_id"]),
        COHORTS.extract(batch.cohorts),
    )
    return to_merged_schema(
        joined.filter(f"{_pair_outcome_expr(joined)} = '{PUBLISHED}'")
    )


def late_result_backfill(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Backfill samples with late-arriving results by upserting them into a stored merged table."""
    table = merged_table(
        spark, output or new_temp_path(spark, "backfill"), "completed_samples"
    )
    late_samples = get_late_samples(
        StudyInputs.from_tables(spark, tables), read_table(spark, tables, "result_feed")
    )
    return table.written_in(table.upsert(late_samples))
