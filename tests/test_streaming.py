"""Tests for streaming jobs on complete feeds and on out-of-order feeds that arrive incrementally between restarts."""

import os
import random
from collections import Counter
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from assaymill.plans.batch.summary import SUMMARY_KEY
from assaymill.plans.models.anomalies import fit_measure_model
from assaymill.session import session_settings
from assaymill.sources.tables import SCHEMAS, read_archive, read_table, stream_table
from assaymill.sources.versioned import VersionedTable
from assaymill.streaming import deliveries, histories, results, samples, sql
from assaymill.streaming.job import StreamJob
from assaymill.study import MEASURES
from tests import made_up
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    parametrize_queries,
    parametrize_tables,
    read_stored_rows,
    work_done,
)
from tests.slow_forest import to_feature_matrix, reference_scores
from tests.slow_uploads import number, read_uploads

STREAMING_SQL_QUERIES = {
    results.stream_result_intake: sql.ROUTED_REPORTS,
    results.stream_latest_results: sql.LATEST_RESULTS,
    results.stream_daily_quality: sql.DAILY_QUALITY,
    histories.stream_run_turnaround: sql.RUN_TURNAROUND,
    histories.stream_registration_conflicts: sql.REGISTRATION_CONFLICTS,
    samples.stream_sample_join: sql.MESSAGE_PAIRS,
    samples.stream_cohort_summary: sql.LIVE_COHORT_SUMMARY,
}


@pytest.fixture
def run_with_a_crash(spark, conflicting, tmp_path, monkeypatch):
    """Run a job over three micro-batches, failing the write to ``failing_table`` in the second and then restarting."""
    monkeypatch.setattr(StreamJob, "compact_every", 2)
    monkeypatch.setattr(histories.SampleHistoryJob, "most_remembered", 3)
    original_write = VersionedTable._write

    def stream_batches(feed, batch_ids):
        rows = read_stored_rows(conflicting, feed)
        random.Random(5).shuffle(rows)
        (tmp_path / f"{feed}.parquet").mkdir(exist_ok=True)
        for batch_id in batch_ids:
            made_up.write_rows(
                tmp_path / f"{feed}.parquet" / f"{batch_id}.parquet",
                feed,
                rows[batch_id::3],
            )
        return stream_table(spark, str(tmp_path), feed, files_per_batch=1)

    def run(make_job, feeds, failing_table):
        def failing_write(table, df, kind, version):
            if table.path.endswith(f"/{failing_table}") and version == 1:
                raise OSError("the disk is gone")
            return original_write(table, df, kind, version)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="the disk is gone"
        ):
            patch.setattr(VersionedTable, "_write", failing_write)
            make_job(str(tmp_path / "job")).drain(
                *(stream_batches(feed, [0, 1]) for feed in feeds)
            )
        resumed_job = make_job(str(tmp_path / "job"))
        resumed_job.drain(*(stream_batches(feed, [2]) for feed in feeds))
        return resumed_job

    return run


def compute_delivery_states(uploads):
    for delivery_id in {upload.delivery_id for upload in uploads}:
        files = [upload for upload in uploads if upload.delivery_id == delivery_id]
        by_kind = [
            [file for file in files if file.readable and file.kind == kind]
            for kind in ("subjects", "results")
        ]
        complete_at = (
            max(min(file.received_at for file in group) for group in by_kind)
            if all(by_kind)
            else None
        )
        record_counts = [sum(len(file.records) for file in group) for group in by_kind]
        yield delivery_id, len(files), sum(
            not file.readable for file in files
        ), *record_counts, complete_at


@parametrize_tables("lab", "empty")
@parametrize_queries(STREAMING_SQL_QUERIES)
def test_streaming_query_matches_sql_on_complete_feed(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables), statement, tables)


def test_resume_fails_when_tables_exist_without_checkpoint(spark, lab, tmp_path):
    job = results.DailyQuality(spark, str(tmp_path))
    job.days.upsert(job.days.read(), version=0)
    with pytest.raises(RuntimeError, match="no checkpoint"):
        job.drain(stream_table(spark, lab, "result_feed"))


def test_result_intake_resumes_after_crash(spark, conflicting, run_with_a_crash):
    job = run_with_a_crash(
        partial(results.ResultIntake, spark), ["result_feed"], "quarantine"
    )
    assert_matches_sql(job.reports(), sql.ROUTED_REPORTS, conflicting)
    assert_rows(
        job.quarantine.read().select("route").distinct(),
        [("no_sample_id",), ("broken_rule",)],
    )


def test_latest_results_resume_after_crash(spark, conflicting, run_with_a_crash):
    job = run_with_a_crash(
        partial(results.LatestResults, spark), ["result_feed"], "current_results"
    )
    assert_matches_sql(job.current.read(), sql.LATEST_RESULTS, conflicting)


def test_daily_quality_resumes_after_crash(spark, conflicting, run_with_a_crash):
    job = run_with_a_crash(
        partial(results.DailyQuality, spark), ["result_feed"], "daily_quality"
    )
    assert_matches_sql(job.days.read(), sql.DAILY_QUALITY, conflicting)


def test_run_turnaround_resumes_after_crash(spark, conflicting, run_with_a_crash):
    job = run_with_a_crash(
        partial(histories.RunTurnaround, spark), ["result_feed"], "current"
    )
    assert_matches_sql(job.current.read(), sql.RUN_TURNAROUND, conflicting)


def test_registration_conflicts_resume_after_crash(
    spark, conflicting, run_with_a_crash
):
    job = run_with_a_crash(
        partial(histories.RegistrationConflicts, spark),
        ["registration_feed"],
        "current",
    )
    assert_matches_sql(job.current.read(), sql.REGISTRATION_CONFLICTS, conflicting)


def test_micro_batch_reads_only_events_for_affected_samples(spark, tmp_path):
    reads = []

    class SpyJob(histories.SampleHistoryJob):
        event_schema = "sample_id bigint, message_id bigint"

        def counted(self, messages):
            return messages

        def update(self, events, version):
            reads.append((events.dropna().count(), events.inputFiles()))

    # Each batch has 50 new samples spread across the ID range, plus a second message for the previous batch's new ones.
    for batch_id in range(20):
        ids = [
            1000 * i + offset for i in range(50) for offset in (batch_id, batch_id + 1)
        ]
        pq.write_table(
            pa.table({"sample_id": ids, "message_id": [batch_id] * 100}),
            tmp_path / f"{batch_id}.parquet",
        )
        os.utime(tmp_path / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))
    stream_df = (
        spark.readStream.schema(SpyJob.event_schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path))
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        SpyJob(spark).drain(stream_df)
    assert reads == [(100, [])] + [(150, [])] * 19


def test_events_shuffle_once_before_json_encoding_even_if_partition_count_changes(
    spark, tmp_path, capsys
):
    (feed_dir := tmp_path / "result_feed.parquet").mkdir()
    for batch_id, (num_partitions, status) in enumerate(
        [(2, "Running"), (3, "Finished")]
    ):
        message = {
            "message_id": batch_id,
            "reported_at": made_up.START,
            "sample_status": status,
        }
        made_up.write_rows(
            feed_dir / f"{batch_id}.parquet",
            "result_feed",
            [message | {"sample_id": 7}, message] * 2,
        )
        job = histories.RunTurnaround(spark, str(tmp_path / "job"))
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            query = job.start(stream_table(spark, str(tmp_path), "result_feed"))
        query.awaitTermination()
        query.explain()
        after_shuffle, *before_shuffles = capsys.readouterr().out.split("Exchange")
        assert len(before_shuffles) == 1 and "ToJson" in after_shuffle
    assert_rows(job.current.read(), [(7, made_up.START, "Finished", 0)])


def test_sample_join_resumes_after_crash(spark, conflicting, run_with_a_crash):
    catalog_df = read_table(spark, conflicting, "project_cohorts")
    feeds = ["registration_feed", "result_feed"]
    job = run_with_a_crash(
        partial(samples.SampleJoin, spark, catalog_df), feeds, "pairs"
    )
    assert_matches_sql(job.pairs.read(), sql.MESSAGE_PAIRS, conflicting)


def test_live_summary_resumes_after_crash(spark, conflicting, run_with_a_crash):
    static_dfs = [
        read_table(spark, conflicting, name)
        for name in ("project_cohorts", "registration_feed")
    ]
    job = run_with_a_crash(
        partial(samples.LiveCohortSummary, spark, *static_dfs),
        ["result_feed"],
        "by_codes",
    )
    assert_matches_sql(job.summary.read(), sql.LIVE_COHORT_SUMMARY, conflicting)


def make_live_summary_job(spark, registrations):
    """Build a job with two synthetic cohorts. Each registration is (message_id, sample_id, subject_id, cohort code)."""
    catalog_df = spark.createDataFrame(
        [("Alpha", "One", "Cases", "P1", "S1", code) for code in "AB"],
        list(SUMMARY_KEY),
    )
    rows = [
        (message_id, None, None, *ids, "P1", "S1", code, None)
        for message_id, *ids, code in registrations
    ]
    return samples.LiveCohortSummary(
        spark, catalog_df, spark.createDataFrame(rows, SCHEMAS["registration_feed"])
    )


def make_finished_result_events(spark, num_samples):
    """Return one new "Finished" event for each of the first ``num_samples`` samples."""
    events = [
        (sample_id, None, sample_id, "Finished", "0.5", True)
        for sample_id in range(num_samples)
    ]
    return spark.createDataFrame(
        events, f"{samples.LiveCohortSummary.event_schema}, is_new boolean"
    )


def test_live_summary_shuffles_each_result_once(spark):
    num_samples = 1000
    job = make_live_summary_job(
        spark, [(sample_id, sample_id, 1, "A") for sample_id in range(num_samples)]
    )
    job.update(make_finished_result_events(spark, 0), 0)
    with work_done(spark) as metrics:
        job.update(make_finished_result_events(spark, num_samples), 1)
    # Three rows are shuffled per sample: its result, its lookup key and its cohort assignment.
    assert metrics["rows_shuffled"] // num_samples == 3
    assert_rows(
        job.summary.read().drop(*SUMMARY_KEY), [(num_samples, num_samples, 100.0, 0.5)]
    )


def test_live_summary_shuffles_each_registration_once(spark):
    num_samples = 1000
    job = make_live_summary_job(
        spark, [(i, num_samples - i, 1, "A") for i in range(num_samples)]
    )
    with work_done(spark) as metrics:
        job.update(make_finished_result_events(spark, 0), 0)
    assert metrics["rows_shuffled"] // num_samples == 1
    ids_per_file = [
        pq.read_table(path)["sample_id"].to_pylist()
        for path in job.placements.read().inputFiles()
    ]
    assert sum(map(len, ids_per_file)) == num_samples and all(
        ids == sorted(ids) for ids in ids_per_file
    )


def test_live_summary_applies_corrections_with_duplicates_and_nulls(spark, tmp_path):
    registrations = [
        (1, 1, 1, "A"),
        (1, 1, 1, "A"),
        (2, 2, 1, "A"),
        (3, 3, 1, "A"),
        (4, 3, 1, "B"),
    ]
    same_message_id = [(5, 4, 2, "A"), (5, 4, 1, "B")]
    job = make_live_summary_job(
        spark,
        [
            *registrations,
            *same_message_id,
            (6, 1, None, "B"),
            (7, 2, 1, None),
            (8, None, 1, "A"),
        ],
    )
    columns = (
        "message_id",
        "sample_id",
        "reported_at",
        "sample_status",
        "detection_value",
    )
    early = made_up.START
    late = made_up.START + timedelta(days=1)
    (feed_dir := tmp_path / "result_feed.parquet").mkdir()

    def ingest_and_summarize(name, *messages):
        made_up.write_rows(
            feed_dir / f"{name}.parquet",
            "result_feed",
            [dict(zip(columns, row)) for row in messages * 2],
        )
        job.drain(stream_table(spark, str(tmp_path), "result_feed"))
        return job.summary.read().drop(*SUMMARY_KEY[:-1])

    initial = [
        (1, 1, early, "Finished", "0.1"),
        (2, 2, late, "Finished", "0.4"),
        (3, 3, None, None, None),
    ]
    unmatched = [(4, None, late, "Finished", "0"), (5, 99, late, "Finished", "0")]
    summary_df = ingest_and_summarize(
        "first", *initial, *unmatched, (6, 4, late, "Running", "junk")
    )
    assert_rows(summary_df, [("A", 3, 2, 200 / 3, 0.1), ("B", 1, 0, 0.0, None)])
    correction = (7, 1, late, "Failed", "0.9")
    stale = (8, 2, early, "Failed", "0")
    summary_df = ingest_and_summarize(
        "second", correction, stale, initial[2], (6, 4, late, "Finished", "0.6")
    )
    assert_rows(summary_df, [("A", 3, 2, 200 / 3, 0.4), ("B", 1, 0, 0.0, None)])
    assert_rows(ingest_and_summarize("empty"), summary_df)


@parametrize_tables("lab", "empty")
def test_delivery_states(spark, tables):
    assert_rows(
        deliveries.stream_delivery_intake(spark, tables),
        compute_delivery_states(read_uploads(tables)),
    )


def test_each_uploaded_file_is_loaded_exactly_once(
    spark, conflicting, run_with_a_crash
):
    job = run_with_a_crash(
        partial(deliveries.DeliveryIntake, spark), ["delivery_files"], "results"
    )
    uploads = read_uploads(conflicting)
    assert_rows(job.deliveries(), compute_delivery_states(uploads))
    for layout, table in job.records.items():
        counts = Counter(
            upload.file_id
            for upload in uploads
            if upload.kind == layout.name
            for _ in upload.records
        )
        assert_rows(table.read().groupBy("file_id").count(), counts.items())
        files = [
            upload
            for upload in uploads
            if upload.kind == layout.name and upload.records
        ]
        stored = (
            table.read()
            .join(job.receipts.read(), "file_id")
            .orderBy("file_id", "record_no")
            .collect()
        )
        padded = [
            (row.header, row.cells + [None] * (len(row.header) - len(row.cells)))
            for row in stored
        ]
        assert padded == [
            (f.header, cells)
            for f in sorted(files, key=lambda f: f.file_id)
            for cells in f.records
        ]
    unreadable_df = job.set_aside.read().filter("NOT readable").select("file_id")
    assert_rows(
        unreadable_df, [(upload.file_id,) for upload in uploads if not upload.readable]
    )


def test_messages_are_scored_by_isolation_forest_trained_on_archive(
    spark, lab, tmp_path
):
    scored = sorted(results.stream_anomaly_scores(spark, lab, str(tmp_path)).collect())
    messages = sorted(
        read_stored_rows(lab, "result_feed"), key=lambda row: row["message_id"]
    )
    features = to_feature_matrix(
        [{name: number(row[name]) for name in MEASURES} for row in messages], MEASURES
    )
    assert [row[:2] for row in scored] == [
        (row["message_id"], row["sample_id"]) for row in messages
    ]
    assert np.array_equal([row[2:5] for row in scored], features)
    assert all(
        row.is_anomaly == (row.anomaly_score > scored[0].cutoff) for row in scored
    )
    expected = reference_scores(
        to_feature_matrix(read_stored_rows(lab, "sample_archive"), MEASURES), features
    )
    assert np.abs([row.anomaly_score for row in scored] - expected).mean() < 0.03
    assert (
        sorted(results.stream_anomaly_scores(spark, lab, str(tmp_path)).collect())
        == scored
    )


def test_anomaly_alerts_resume_after_crash(
    spark, conflicting, tmp_path, run_with_a_crash
):
    model_path = str(tmp_path / "model")
    fit_measure_model(read_archive(spark, conflicting)).save(spark, model_path)
    job = run_with_a_crash(
        partial(results.AnomalyScoring, spark, model_path), ["result_feed"], "alerts"
    )
    messages_df = read_table(spark, conflicting, "result_feed")
    assert_rows(
        job.scores.read().select("message_id"), messages_df.select("message_id")
    )
    assert not job.alerts.read().isEmpty()
    assert_rows(job.alerts.read(), job.scores.read().filter("is_anomaly"))
