"""Tests for table maintenance jobs: idempotency, failure recovery and preservation of unrelated data."""

import pytest

from assaymill.plans.archive import sql
from assaymill.plans.archive.catalog import (
    archive_name_restatement,
    cohort_catalog_merge,
    merge_amendments,
    replay_orphans,
)
from assaymill.plans.archive.export import ProjectExport
from assaymill.plans.archive.releases import summary_incremental_refresh, upsert_samples
from assaymill.plans.archive.store import merged_table, refresh_summary
from assaymill.plans.batch.audits import orphan_samples
from assaymill.plans.batch.outputs import ORPHANS, OutputFolder
from assaymill.plans.batch.summary import METRICS_SCHEMA, SUMMARY_SCHEMA, cohort_summary
from assaymill.plans.feeds.gates import contract_failure_cases
from assaymill.plans.feeds.merge import feed_quarantine_run, late_result_backfill
from assaymill.sources.datasets import read_csv
from assaymill.sources.tables import read_archive, read_table
from assaymill.sources.versioned import VersionedTable
from assaymill.study import RESULTS
from tests.comparing import assert_matches_sql, assert_rows

SAMPLES_SCHEMA = (
    "sample_id bigint, cohort string, sample_status string, detection_value double"
)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SAMPLES_SCHEMA).coalesce(
        1
    )


@pytest.fixture
def samples(spark, tmp_path, rows):
    table = VersionedTable(
        spark, str(tmp_path / "samples"), SAMPLES_SCHEMA, ["sample_id"]
    )
    initial_rows = [
        (1, "A", "Finished", 0.1),
        (2, "A", "Failed", 0.4),
        (3, "B", "Finished", 0.3),
        (4, "C", None, 0.2),
    ]
    table.replace(rows(*initial_rows))
    return table


def test_upsert_returns_inserted_and_updated_counts(samples, rows):
    batch_df = rows(
        (1, "A", None, None), (8, "A", "Failed", 0.5), (9, "A", "Failed", 0.5)
    )
    assert upsert_samples(samples, batch_df) == (2, 1)
    assert upsert_samples(samples, batch_df) == (0, 3)
    assert_rows(samples.read(), samples.read(1))


def test_summary_refresh_recomputes_minimum_and_drops_empty_groups(
    spark, tmp_path, samples, rows
):
    summary = VersionedTable(
        spark, str(tmp_path / "summary"), f"cohort string, {METRICS_SCHEMA}", ["cohort"]
    )
    refresh_summary(samples, summary)
    samples.upsert(rows((1, "A", "Running", 0.9), (3, "A", "Finished", 0.05)))
    samples.upsert(rows((3, "D", "Finished", 0.7), (4, "C", "Finished", None)))
    for _ in range(2):
        refresh_summary(samples, summary)
        assert_rows(
            summary.read(),
            [("A", 2, 0, 0.0, 0.4), ("C", 1, 1, 100.0, None), ("D", 1, 1, 100.0, 0.7)],
        )


def test_incremental_summary_refresh_is_idempotent(spark, awkward, tmp_path):
    summary_incremental_refresh(spark, awkward, str(tmp_path))
    assert_matches_sql(
        summary_incremental_refresh(spark, awkward, str(tmp_path)),
        sql.UPSERTED_SUMMARY,
        awkward,
    )


def test_merge_amendments_is_idempotent(spark, conflicting):
    merged_df = cohort_catalog_merge(spark, conflicting)
    assert_rows(
        merge_amendments(
            merged_df, read_table(spark, conflicting, "cohort_amendments")
        ),
        merged_df,
    )


def test_restatement_preserves_samples_and_is_idempotent(spark, awkward, tmp_path):
    restated_counts = [
        archive_name_restatement(spark, awkward, str(tmp_path)).count()
        for _ in range(2)
    ]
    assert restated_counts[0] > 0 and restated_counts[1] == 0
    columns = ["sample_id", "fail_reason", "project_code"]
    assert_rows(
        merged_table(spark, str(tmp_path)).read().select(columns),
        read_archive(spark, awkward).select(columns),
    )


def test_backfill_is_idempotent(spark, awkward, tmp_path):
    rows_per_run = [
        late_result_backfill(spark, awkward, str(tmp_path)).collect() for _ in range(2)
    ]
    assert rows_per_run[0]
    assert_rows(
        merged_table(spark, str(tmp_path), "completed_samples").read(), rows_per_run[0]
    )


def test_failed_validation_publishes_nothing(spark, awkward, tmp_path, caplog):
    contract_failure_cases(spark, awkward, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["anomaly"]
    assert "validation gate failed" in caplog.text


def test_interrupted_replay_does_not_lose_or_duplicate_orphans(
    spark, awkward, tmp_path
):
    orphans = (
        orphan_samples(spark, awkward, str(tmp_path)).select("sample_id").collect()
    )
    outputs = OutputFolder(spark, str(tmp_path))
    table = merged_table(spark, str(tmp_path))
    catalog_df = cohort_catalog_merge(spark, awkward)
    recovered_count = (
        replay_orphans(outputs, catalog_df, table)
        .filter("outcome = 'recovered'")
        .count()
    )
    # Simulate a crash while overwriting the quarantine, which leaves its directory empty.
    for part_file in (tmp_path / "anomaly" / f"{ORPHANS}.csv").iterdir():
        part_file.unlink()
    for _ in range(2):
        replay_orphans(outputs, catalog_df, table)
        assert 0 < table.read().count() == recovered_count < len(orphans)
        assert_rows(
            table.read()
            .select("sample_id")
            .union(outputs.read(ORPHANS).select("sample_id")),
            orphans,
        )


def test_republishing_project_overwrites_only_its_partitions(spark, awkward, tmp_path):
    archive_df = read_archive(spark, awkward)
    export = ProjectExport(spark, str(tmp_path))
    export.publish(archive_df)
    other_project_files = set(tmp_path.glob("*/project=P1/*/*"))
    filtered_df = archive_df.filter(
        "project_code != 'P1 ' OR date_of_run = '2022-07-15'"
    )
    export.publish_project(filtered_df, "P1 ")
    assert other_project_files and other_project_files == set(
        tmp_path.glob("*/project=P1/*/*")
    )
    assert_rows(export.read().drop("run_year"), filtered_df)
    assert_rows(
        export.read("P1 ").select("project_code", "run_year").distinct(),
        [("P1 ", 2022)],
    )


def test_cohort_summary_is_written_as_sorted_csv(spark, awkward, tmp_path):
    summary_rows = cohort_summary(spark, awkward, str(tmp_path)).collect()
    written_df = read_csv(spark, f"{tmp_path}/summary_statistics.csv", SUMMARY_SCHEMA)
    assert summary_rows and written_df.collect() == sorted(summary_rows)


def test_feed_quarantine_preserves_raw_values(spark, conflicting, tmp_path):
    feed_quarantine_run(spark, conflicting, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/feed_quarantine.parquet").filter(
        "outcome != 'no_result'"
    )
    feed_df = (
        read_table(spark, conflicting, "result_feed")
        .orderBy("reported_at", "message_id")
        .select(*RESULTS.columns)
    )
    latest_by_sample = {row.sample_id: row for row in feed_df.collect()}
    quarantined_rows = quarantine_df.select(*RESULTS.columns).collect()
    assert quarantined_rows and quarantined_rows == [
        latest_by_sample[row.sample_id] for row in quarantined_rows
    ]
