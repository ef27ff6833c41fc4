"""Streaming jobs that join results to their registrations and cohorts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaymill.operators.joins import Lookup, band_join, shuffle_join, union_all
from assaymill.operators.keys import latest_per_key
from assaymill.plans.archive.store import refresh_summary
from assaymill.plans.batch.summary import (
    METRICS_SCHEMA,
    SUMMARY_KEY,
    SUMMARY_SCHEMA,
    join_cohort_names,
)
from assaymill.plans.feeds.merge import get_latest_messages
from assaymill.sources.tables import read_table, stream_table
from assaymill.sources.versioned import Changes
from assaymill.sources.workspace import checkpoint, observe_metrics
from assaymill.streaming.histories import SampleHistoryJob
from assaymill.streaming.job import StreamJob
from assaymill.study import (
    COHORTS,
    COHORT_KEY,
    MERGED_CONTRACT,
    MESSAGE_ORDER,
    REGISTRATIONS,
    REPAIRED_STATUS,
    RESULTS,
)

_WEEK_IN_MICROSECONDS = 7 * 24 * 3600 * 10**6
# ``received_at`` as epoch microseconds, independent of the session time zone.
_ARRIVAL = (
    "(received_at - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MICROSECOND AS arrival"
)
# Only the registration columns needed to assign a sample to a cohort.
_REGISTRATION_ID_LAYOUT = replace(
    REGISTRATIONS, columns=tuple(REGISTRATIONS.identifiers)
)


class SampleJoin(StreamJob):
    """Joins each result to every registration of its sample that arrived up to a week before or after it.

    A stream-stream join would either keep both feeds in state indefinitely or drop data behind the watermark.
    Instead, messages are appended to a table, and each micro-batch is joined only to the rows within a week
    of its arrival time range.
    """

    def __init__(
        self, spark: SparkSession, catalog: DataFrame, folder: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.catalog = catalog
        id_fields = "result_message_id bigint, registration_message_id bigint"
        sample_fields = MERGED_CONTRACT.only(
            ["sample_id", "subject_id", *COHORT_KEY, "sample_status"]
        ).schema
        self.messages = self.table(
            "messages", f"{id_fields}, {sample_fields}, arrival bigint"
        )
        self.pairs = self.table(
            "pairs", f"{id_fields}, {sample_fields}, project_name string"
        )

    def transform(self, registrations: DataFrame, results: DataFrame) -> DataFrame:
        registration_messages = registrations.filter(
            REGISTRATIONS.is_identified
        ).selectExpr(
            "message_id AS registration_message_id",
            "sample_id",
            "subject_id",
            *COHORT_KEY,
            _ARRIVAL,
        )
        result_messages = results.filter(RESULTS.is_identified).selectExpr(
            "message_id AS result_message_id",
            "sample_id",
            f"{REPAIRED_STATUS} AS sample_status",
            _ARRIVAL,
        )
        return union_all([registration_messages, result_messages])

    def store(self, batch_df: DataFrame, version: int) -> None:
        batch_df, bounds = observe_metrics(
            batch_df, first="min(arrival)", last="max(arrival)"
        )
        incoming = self.messages.written_in(self.messages.append(batch_df, version))
        in_window = F.col("arrival").between(
            F.lit(bounds.get["first"]) - _WEEK_IN_MICROSECONDS,
            F.lit(bounds.get["last"]) + _WEEK_IN_MICROSECONDS,
        )
        existing = self.messages.read(version - 1).filter(in_window)
        pairs = _join_within_window(
            incoming, incoming.unionByName(existing)
        ).unionByName(_join_within_window(existing, incoming))
        projects = (
            COHORTS.extract(self.catalog)
            .groupBy(*COHORT_KEY)
            .agg(F.min("project_name").alias("project_name"))
        )
        self.pairs.append(Lookup(projects, COHORT_KEY).join(pairs, "left"), version)


def _join_within_window(
    result_side: DataFrame, registration_side: DataFrame
) -> DataFrame:
    results = result_side.select(
        "result_message_id", "sample_id", "arrival", "sample_status"
    ).dropna()
    registrations = registration_side.drop(
        "result_message_id", "sample_status"
    ).dropna()
    return band_join(
        results, registrations, ["sample_id"], "arrival", _WEEK_IN_MICROSECONDS
    )


class LiveCohortSummary(SampleHistoryJob):
    """Incrementally maintains a cohort summary of each sample's latest result, retracting superseded results.

    Registrations are static, so the sample-to-cohort mapping is computed once, in the first micro-batch.
    """

    event_schema = "sample_id bigint, reported_at timestamp_ntz, message_id bigint, sample_status string, detection_value string"

    def __init__(
        self,
        spark: SparkSession,
        catalog: DataFrame,
        registration_feed: DataFrame,
        folder: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.cohort_names = catalog.select(*SUMMARY_KEY).distinct()
        self.registration_feed = registration_feed
        key_fields = MERGED_CONTRACT.only(["sample_id", *COHORT_KEY]).schema
        self.placements = self.table("placements", key_fields, ["sample_id"])
        self.samples = self.table(
            "samples",
            f"{key_fields}, sample_status string, detection_value double",
            RESULTS.key,
        )
        self.by_codes = self.table(
            "by_codes",
            f"{MERGED_CONTRACT.only(COHORT_KEY).schema}, {METRICS_SCHEMA}",
            COHORT_KEY,
        )
        self.summary = self.table("summary", SUMMARY_SCHEMA, SUMMARY_KEY)

    def counted(self, messages: DataFrame) -> DataFrame:
        return messages.filter(RESULTS.is_identified)

    def update(self, events: DataFrame, version: int) -> None:
        if self.placements.version() < 0:
            # Sorting within partitions lets lookups skip Parquet pages by id, without an extra shuffle.
            sample_cohorts = get_latest_messages(
                self.registration_feed, _REGISTRATION_ID_LAYOUT
            )
            self.placements.replace(sample_cohorts.sortWithinPartitions("sample_id"))
        # One aggregation finds each sample's latest result and the one it replaces. The join reuses its partitioning.
        previous = f"max(struct({', '.join(MESSAGE_ORDER)}, sample_status, detection_value)) FILTER (WHERE NOT is_new)"
        results = latest_per_key(
            events, RESULTS.key, [*MESSAGE_ORDER, "is_new"], earlier=previous
        )
        joined = checkpoint(
            shuffle_join(
                results, self.placements.rows_for(events, RESULTS.key, 0), RESULTS.key
            )
        )
        before = MERGED_CONTRACT.coerce(
            joined.filter("earlier IS NOT NULL").select(
                *self.placements.columns, "earlier.*"
            )
        )
        self.samples.upsert(MERGED_CONTRACT.coerce(joined), version)
        refresh_summary(
            self.samples,
            self.by_codes,
            Changes(before, self.samples.written_in(version)),
        )
        self.summary.replace(
            join_cohort_names(self.by_codes.read(version), self.cohort_names), version
        )


def stream_sample_join(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Join streaming results to registrations and cohorts, regardless of which side arrives first."""
    job = SampleJoin(spark, read_table(spark, tables, "project_cohorts"), output)
    job.drain(
        stream_table(spark, tables, "registration_feed"),
        stream_table(spark, tables, "result_feed"),
    )
    return job.pairs.read()


def stream_cohort_summary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Follow the result feed, and return the cohort summary of each sample's latest result."""
    catalog, registrations = (
        read_table(spark, tables, name)
        for name in ("project_cohorts", "registration_feed")
    )
    job = LiveCohortSummary(spark, catalog, registrations, output)
    job.drain(stream_table(spark, tables, "result_feed"))
    return job.summary.read()
