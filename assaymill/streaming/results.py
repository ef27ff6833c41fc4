"""Streaming jobs for lab results: ingestion, latest results, daily quality metrics and anomaly scoring."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaymill.functions.columns import named
from assaymill.functions.numbers import is_number
from assaymill.operators.anomalies import AnomalyModel, model_table
from assaymill.operators.cleaning import zero_fill
from assaymill.plans.feeds.merge import get_latest_messages
from assaymill.plans.models.anomalies import fit_measure_model
from assaymill.session import run_concurrently
from assaymill.sources.tables import read_archive, stream_table
from assaymill.sources.workspace import checkpoint, new_temp_path
from assaymill.streaming.job import StreamJob
from assaymill.study import (
    HAS_INVALID_STATUS,
    INTAKE_CONTRACT,
    IS_LOW_QUALITY,
    MEASURES,
    MERGED_CONTRACT,
    RESULTS,
    repair_results,
)

_TYPED_RESULT_SCHEMA = MERGED_CONTRACT.only(RESULTS.columns).schema


class ResultIntake(StreamJob):
    """Deduplicates and cleans reports, however late the duplicates arrive, and quarantines invalid ones."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.results = self.table(
            "results",
            f"reported_at timestamp_ntz, route string, {_TYPED_RESULT_SCHEMA}",
        )
        self.quarantine = self.table(
            "quarantine", f"reported_at timestamp_ntz, route string, {RESULTS.schema}"
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        # Unlike dropDuplicates, an aggregate combines duplicates before the shuffle. The timestamp is fixed per
        # micro-batch, even on replay, so a report is new if and only if its min and max seen_at are equal.
        grouped = messages.withColumn("seen_at", F.current_timestamp()).groupBy(
            "reported_at", *RESULTS.columns
        )
        reports = grouped.agg(*named(is_new="min(seen_at) = max(seen_at)")).filter(
            "is_new"
        )
        route = f"""CASE
            WHEN sample_id IS NULL THEN 'no_sample_id'
            WHEN {INTAKE_CONTRACT.is_broken(reports)} THEN 'broken_rule'
            WHEN {HAS_INVALID_STATUS} THEN 'status_repaired'
            ELSE 'clean' END"""
        return reports.selectExpr("*", f"{route} AS route")

    def store(self, batch_df: DataFrame, version: int) -> None:
        reports = checkpoint(batch_df)
        is_valid = "(route IN ('clean', 'status_repaired'))"
        run_concurrently(
            self.spark,
            partial(
                self.results.append, repair_results(reports.filter(is_valid)), version
            ),
            partial(self.quarantine.append, reports.filter(f"NOT {is_valid}"), version),
        )

    def reports(self) -> DataFrame:
        """Return all accepted and quarantined reports in cleaned form, with their routes."""
        combined = self.results.read().unionByName(
            repair_results(self.quarantine.read())
        )
        return combined.select(
            "sample_id",
            "reported_at",
            "route",
            "sample_status",
            "detection_value",
            "sample_quality",
        )


class LatestResults(StreamJob):
    """Upserts the latest result for each sample. An older message never overwrites a newer one."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.current = self.table(
            "current_results",
            f"{_TYPED_RESULT_SCHEMA}, message_id bigint",
            ["sample_id"],
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return repair_results(get_latest_messages(messages, RESULTS))

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.current.upsert(batch_df, version)


class DailyQuality(StreamJob):
    """Aggregates data quality metrics by UTC report date. Late messages still count toward their report date."""

    output_mode = "update"
    _COUNTED = {
        "messages": "true",
        "invalid_status": HAS_INVALID_STATUS,
        "junk_measures": "has_junk",
        "low_quality": IS_LOW_QUALITY,
        "late_messages": "received_at - reported_at > INTERVAL 24 HOURS",
    }

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        count_fields = ", ".join(f"{name} bigint" for name in self._COUNTED)
        self.days = self.table(
            "daily_quality", f"report_day date, {count_fields}", ["report_day"]
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        has_non_numeric = " OR ".join(f"NOT {is_number(name)}" for name in MEASURES)
        typed = MERGED_CONTRACT.only(MEASURES).coerce(
            messages.selectExpr("*", f"{has_non_numeric} AS has_junk")
        )
        counts = {
            name: f"count_if({condition})" for name, condition in self._COUNTED.items()
        }
        return typed.groupBy(
            *named(report_day="date(coalesce(reported_at, received_at))")
        ).agg(*named(**counts))

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.days.upsert(batch_df, version)


class AnomalyScoring(StreamJob):
    """Scores every message with a fixed, pretrained model and appends anomalies to an alerts table."""

    def __init__(
        self, spark: SparkSession, model_path: str, folder: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.model = AnomalyModel.load(spark, model_path)
        input_fields = MERGED_CONTRACT.only(["sample_id", *MEASURES]).schema
        schema = f"message_id bigint, {input_fields}, anomaly_score double, cutoff double, is_anomaly boolean"
        self.scores, self.alerts = self.table("scores", schema), self.table(
            "alerts", schema
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        measures = zero_fill(MERGED_CONTRACT.only(MEASURES).coerce(messages), MEASURES)
        return (
            self.model.flag(measures)
            .withColumn("cutoff", F.lit(self.model.cutoff))
            .select(*self.scores.columns)
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.scores.append(batch_df, version)
        self.alerts.append(
            self.scores.written_in(version).filter("is_anomaly"), version
        )


def stream_result_intake(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest the result feed and return each distinct report with its route."""
    job = ResultIntake(spark, output)
    job.drain(stream_table(spark, tables, "result_feed"))
    return job.reports()


def stream_latest_results(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Follow the result feed, and return each sample's current result."""
    job = LatestResults(spark, output)
    job.drain(stream_table(spark, tables, "result_feed"))
    return job.current.read()


def stream_daily_quality(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count the result feed's invalid statuses, non-numeric measures, low-quality results and late arrivals by day."""
    job = DailyQuality(spark, output)
    job.drain(stream_table(spark, tables, "result_feed"))
    return job.days.read()


def stream_anomaly_scores(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score the result feed for anomalies, first fitting a model on the archive if none is saved."""
    folder = output or new_temp_path(spark, "stream")
    model_path = f"{folder}/model"
    if model_table(spark, model_path).version() < 0:
        fit_measure_model(read_archive(spark, tables)).save(spark, model_path)
    job = AnomalyScoring(spark, model_path, folder)
    job.drain(stream_table(spark, tables, "result_feed"))
    return job.scores.read()
