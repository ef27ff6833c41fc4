"""End-to-end tests for the CSV batch job, using a dataset small enough to verify by hand."""

import pytest

from assaymill.plans.archive.catalog import orphan_recovery
from assaymill.plans.batch.gates import (
    BatchRejectedError,
    validate_columns,
    validate_unique_keys,
)
from assaymill.plans.batch.job import InputPaths, read_inputs, run_batch
from assaymill.plans.batch.outputs import (
    FAILURES,
    INVALID_STATUS,
    MERGED_DATA,
    ORPHANS,
    REJECTED_INPUTS,
    SUMMARY,
    IncompleteOutputError,
    OutputFolder,
)
from assaymill.plans.batch.queue import BatchOutcome, run_queue
from assaymill.plans.batch.summary import SUMMARY_SCHEMA
from assaymill.session import BROADCAST_BYTES, empty_dataframe, session_settings
from assaymill.study import THRESHOLD
from tests.comparing import assert_rows, work_done

# All projects, people and results are synthetic.
COHORTS_CSV = """\
project_name,project_code,study_name,study_code,study_cohort_name,study_cohort_code,disease_name,project_manager_name
Alpha,P1,One,S1,Cases,B,Flu,
Alpha,P1,One,S1,Cases,A,Flu,"kim "
,P2,Two,S1,Controls,A,Healthy,lee
"""
REGISTRATIONS_CSV = """\
Project Code,Study Code,Study Cohort Code,Subject ID,Sample ID,"Type (tissue, fluid)"
P1,S1,A,10,1,blood
P1,S1,A,10.0,1.0,blood
P1,S1,A,10,2,blood
P1,S1,A,11,3,tissue
P1,S1,A,12,4,blood
P1,S1,B,13,5,blood
P2,S1,A,14,6,blood
P9,S1,A,0,7,
P1,S1,A,,8,blood
"""
RESULTS_CSV = """\
sample_id,Cancer Detected (Yes/No),detection_value,sample_quality,sample_quality_minimum_threshold,sample_status,\
fail_reason,date_of_run
1,Yes, 0.5 ,0.9,0.3,Finished,,2024-01-05
1,Yes, 0.5 ,0.9,0.3,Finished,NA,2024-01-05
2,Yes,0.2,0.1,0.3,Failed,quality,2024-01-06
3,Yes,1,0.3,0.3,finished,,2024-01-06
4,,,,0.3
5,No,error,0.8,0.3,Running,,2024-01-02
6,No, 0.1,0.8,0.3,Finished,,2024-01-03
7,no,7,0.8,0.3,Bogus,,2024-01-03
8,No,0.1,0.8,0.3,Finished,,2024-01-03
,No,0.1,0.8,0.3,Finished,,2024-01-03
"""
SUMMARY_CSV = """\
project_name,study_name,study_cohort_name,project_code,study_code,study_cohort_code,\
samples_detected,sample_with_status_finished,finished_pct,lowest_detection_value
Alpha,One,Cases,P1,S1,A,4,1,25.0,0.2
Alpha,One,Cases,P1,S1,B,1,0,0.0,
"""


def write_inputs(
    folder, cohorts=COHORTS_CSV, registrations=REGISTRATIONS_CSV, results=RESULTS_CSV
):
    files = {
        "cohorts.csv": cohorts,
        "registrations.csv": registrations,
        "results.csv": results,
    }
    for name, text in files.items():
        (folder / name).write_text(text)
    return InputPaths(*(str(folder / name) for name in files))


def read_summary_csv(folder):
    return "".join(
        part.read_text()
        for part in sorted(folder.glob("summary_statistics.csv/part-*"))
    )


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Return a directory containing the outputs of an accepted batch."""
    folder = tmp_path_factory.mktemp("published")
    run_batch(spark, write_inputs(tmp_path_factory.mktemp("inputs")), str(folder))
    return folder


def test_accepted_batch_writes_expected_outputs(spark, tmp_path):
    counts = run_batch(spark, write_inputs(tmp_path), str(tmp_path))
    assert counts == {
        "cohorts_read": 3,
        "subjects_read": 9,
        "results_read": 10,
        "cohorts_extracted": 3,
        "subjects_extracted": 7,
        "results_extracted": 8,
        "joined": 7,
        "orphans": 2,
        "cleaned": 5,
        "invalid_status": 2,
    }
    outputs = OutputFolder(spark, str(tmp_path))
    assert_rows(
        outputs.read(MERGED_DATA).select(
            "sample_id", "detection_value", "sample_status", "project_manager_name"
        ),
        [
            (1, 0.5, "Finished", "kim "),
            (2, 0.2, "Failed", "kim "),
            (3, 1.0, "Unknown", "kim "),
            (4, None, "Unknown", "kim "),
            (5, None, "Running", None),
        ],
    )
    orphans_df = outputs.read(ORPHANS).select(
        "sample_id", "detection_value", "study_name"
    )
    assert_rows(orphans_df, [(6, " 0.1", "Two"), (7, "7", None)])
    assert_rows(
        outputs.read(INVALID_STATUS).select("sample_id", "sample_status"),
        [(3, "finished"), (4, None)],
    )
    assert outputs.read(FAILURES).isEmpty()
    assert read_summary_csv(tmp_path) == SUMMARY_CSV


@pytest.mark.parametrize(
    "changes, failures",
    [
        (
            {
                "results": RESULTS_CSV + "99,No\n99,Yes\n",
                "cohorts": COHORTS_CSV + "Beta,P2,Two,S1,Controls,A,Healthy,lee\n",
            },
            [
                (99, "sample_id", "unique_in_results", "99"),
                (
                    None,
                    "project_code,study_code,study_cohort_code",
                    "unique_in_cohorts",
                    "P2,S1,A",
                ),
            ],
        ),
        (
            {"registrations": REGISTRATIONS_CSV + "P1,S1,A,1,9.5,blood\n"},
            [(None, "sample_id", "coerce", "9.5")],
        ),
        (
            {"results": RESULTS_CSV.replace("fail_reason", "Remarks")},
            [
                (None, "fail_reason", "missing", "results"),
                (None, "remarks", "extra", "results"),
            ],
        ),
        (
            {
                "results": RESULTS_CSV.replace(
                    "2,Yes,0.2,0.1,0.3", "2,yes,0.2,0.1,30%"
                ).replace("3,Yes,1,", "3,Yes,1.01,")
            },
            [
                (2, "cancer_detected", "isin", "yes"),
                (2, THRESHOLD, "not_null", None),
                (3, "detection_value", "in_range", "1.01"),
            ],
        ),
    ],
    ids=["repeated keys", "bad id", "wrong columns", "broken rules"],
)
def test_rejected_batch_reports_all_failures_and_preserves_main_outputs(
    spark, tmp_path, published, changes, failures
):
    merged_files = set(published.glob("merged_data.parquet/*"))
    with pytest.raises(BatchRejectedError) as exc_info:
        run_batch(spark, write_inputs(tmp_path, **changes), str(published))
    outputs = OutputFolder(spark, str(published))
    assert_rows(
        outputs.read(
            FAILURES if exc_info.value.verdict == "broken_rule" else REJECTED_INPUTS
        ),
        failures,
    )
    assert_rows(exc_info.value.failures, failures)
    assert outputs.is_published() and read_summary_csv(published) == SUMMARY_CSV
    assert set(published.glob("merged_data.parquet/*")) == merged_files


def test_duplicate_keys_are_reported_without_rereading_inputs(spark, tmp_path):
    duplicates = "P1,S1,B,10,2,blood\nP1,S1,A,20,50,blood\nP1,S1,A,21,50,blood\nP1,S1,B,,8,tissue\n"
    paths = write_inputs(
        tmp_path,
        registrations=REGISTRATIONS_CSV + duplicates,
        results=RESULTS_CSV + "2,No\n99,No\n99,Yes\n",
    )
    with pytest.raises(
        BatchRejectedError, match="keys repeat in subjects, results"
    ) as exc_info:
        validate_unique_keys(
            validate_columns(read_inputs(spark, paths)), str(tmp_path / "extracted")
        )
    keys = [(2, "subjects"), (50, "subjects"), (2, "results"), (99, "results")]
    assert_rows(
        exc_info.value.failures,
        [(key, "sample_id", f"unique_in_{name}", str(key)) for key, name in keys],
    )
    assert not [
        name for name in exc_info.value.failures.inputFiles() if name.endswith(".csv")
    ]


def test_samples_are_not_rescanned_for_each_output(spark, tmp_path):
    sample_ids = range(100, 2100)
    paths = write_inputs(
        tmp_path,
        registrations=REGISTRATIONS_CSV
        + "".join(f"P1,S1,B,1,{sample_id},blood\n" for sample_id in sample_ids),
        results=RESULTS_CSV
        + "".join(f"{sample_id},No,0.1,0.8,0.3,Finished\n" for sample_id in sample_ids),
    )
    with work_done(spark) as validation_metrics:
        validate_unique_keys(
            validate_columns(read_inputs(spark, paths)), str(tmp_path / "extracted")
        )
    with work_done(spark) as batch_metrics:
        run_batch(spark, paths, str(tmp_path / "out"))
    # Expect three scans: detect anomalies, write the merged table, and aggregate that table for the summary.
    assert (batch_metrics["rows_read"] - validation_metrics["rows_read"]) // len(
        sample_ids
    ) == 3


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, -1])
def test_sample_with_multiple_errors_appears_in_each_applicable_anomaly_table(
    spark, tmp_path, broadcast_bytes
):
    registrations = (
        REGISTRATIONS_CSV
        + "P1,S1,A,20,20,\n" * 2
        + "P1,S1,,21,21,blood\nP2,S1,A,22,22,\n,,,,,\n"
    )
    results = RESULTS_CSV + "20,No, 1.50,0.8,0.3\n" * 2 + "21,maybe\n22,maybe\n,,\n"
    with session_settings(
        spark, {BROADCAST_BYTES.name: broadcast_bytes}
    ), pytest.raises(BatchRejectedError):
        run_batch(
            spark,
            write_inputs(tmp_path, registrations=registrations, results=results),
            str(tmp_path),
        )
    outputs = OutputFolder(spark, str(tmp_path))
    assert_rows(outputs.read(ORPHANS).select("sample_id"), [(6,), (7,), (22,)])
    invalid_status_df = outputs.read(INVALID_STATUS).select(
        "sample_id", "detection_value"
    )
    assert_rows(invalid_status_df, [(3, "1"), (4, None), (20, " 1.50")])
    assert_rows(
        outputs.read(FAILURES),
        [(20, "detection_value", "in_range", " 1.50"), (20, "type", "not_null", None)],
    )


def test_batch_without_samples_publishes_empty_outputs(spark, tmp_path):
    run_batch(
        spark,
        write_inputs(tmp_path, results=RESULTS_CSV.splitlines()[0]),
        str(tmp_path),
    )
    outputs = OutputFolder(spark, str(tmp_path))
    assert all(
        outputs.read(name).isEmpty()
        for name in (MERGED_DATA, SUMMARY, ORPHANS, INVALID_STATUS, FAILURES)
    )


def test_output_path_is_not_treated_as_glob_pattern(spark, tmp_path):
    run_batch(spark, write_inputs(tmp_path), str(tmp_path / "out [1]"))
    assert read_summary_csv(tmp_path / "out [1]") == SUMMARY_CSV


def test_missing_input_fails_before_writing_outputs(spark, tmp_path):
    paths = write_inputs(tmp_path)._replace(results=str(tmp_path / "lost.csv"))
    with pytest.raises(FileNotFoundError, match="lost.csv"):
        run_batch(spark, paths, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_interrupted_run_is_detected_and_rerun_replaces_stale_outputs(spark, tmp_path):
    def interrupt(_written):
        raise InterruptedError

    run_batch(spark, write_inputs(tmp_path), str(tmp_path))
    single_result_paths = write_inputs(
        tmp_path, results="\n".join(RESULTS_CSV.splitlines()[:2])
    )
    with pytest.raises(InterruptedError):
        run_batch(spark, single_result_paths, str(tmp_path), on_written=interrupt)
    outputs = OutputFolder(spark, str(tmp_path))
    assert read_summary_csv(tmp_path) == SUMMARY_CSV
    for name in (MERGED_DATA, SUMMARY):
        with pytest.raises(IncompleteOutputError):
            outputs.read(name)
    run_batch(spark, single_result_paths, str(tmp_path))
    assert [
        outputs.read(name).count()
        for name in (MERGED_DATA, SUMMARY, ORPHANS, INVALID_STATUS)
    ] == [1, 1, 0, 0]


def test_queue_preserves_published_rows_and_orphans_on_rejection(
    spark, tmp_path_factory, empty, caplog
):
    overrides = {
        "unreadable": {
            "cohorts": "",
            "results": RESULTS_CSV.replace(",quality,", ',"cracked tube,'),
        },
        "good": {"registrations": REGISTRATIONS_CSV.replace("blood\n", "blood\r\n")},
        "repeated": {"results": RESULTS_CSV + "99,No\n99,Yes\n"},
    }
    batches = {
        name: write_inputs(tmp_path_factory.mktemp(name), **files)
        for name, files in overrides.items()
    }
    outputs = OutputFolder(spark)
    expected = [
        ("unreadable", 2, 1, 0, 0),
        ("accepted", 0, 0, 5, 2),
        ("repeated_key", 1, 1, 5, 2),
    ]
    assert_rows(
        run_queue(spark, batches, outputs.folder),
        [(name, *row) for name, row in zip(batches, expected)],
    )
    assert "results.csv is malformed: open_quote in record 3" in caplog.text
    assert {row.type for row in outputs.read(MERGED_DATA).collect()} == {
        "blood",
        "tissue",
    }
    assert [
        outputs.read(name).count() for name in (ORPHANS, INVALID_STATUS, FAILURES)
    ] == [2, 2, 0]
    replayed_df = orphan_recovery(spark, empty, outputs.folder).select(
        "sample_id", "outcome"
    )
    assert_rows(replayed_df, [(6, "still_orphan"), (7, "still_orphan")])


def test_queue_recounts_output_only_when_files_change(spark, tmp_path, monkeypatch):
    outputs = OutputFolder(spark, str(tmp_path))

    def fake_attempt_batch(_spark, sample_count, _output):
        """Stub the job to always report a rejection, so a publish can only be detected from the output files."""
        if sample_count:
            with outputs.publishing():
                outputs.write(
                    MERGED_DATA,
                    spark.createDataFrame(
                        list(zip(range(sample_count))), "sample_id bigint"
                    ),
                )
                outputs.write(SUMMARY, empty_dataframe(spark, SUMMARY_SCHEMA))
        return BatchOutcome("broken_rule", 1, 1)

    monkeypatch.setattr("assaymill.plans.batch.queue.attempt_batch", fake_attempt_batch)
    with work_done(spark) as metrics:
        report_df = run_queue(
            spark, dict(zip("abcde", [None, 1000, None, 300, None])), outputs.folder
        )
    assert [row.merged_rows for row in report_df.collect()] == [0, 1000, 1000, 300, 300]
    assert metrics["rows_read"] == 1300


def test_queue_tracks_existing_outputs_across_duplicates_null_keys_and_empty_batch(
    spark, tmp_path, tmp_path_factory
):
    run_batch(
        spark,
        write_inputs(tmp_path, results=RESULTS_CSV + ",No\n" * 2),
        str(tmp_path / "out"),
    )
    results = {
        "disputed": RESULTS_CSV + "99,Yes\n99,No\n,,\n",
        "empty": RESULTS_CSV.splitlines()[0],
    }
    batches = {
        name: write_inputs(tmp_path_factory.mktemp(name), results=text)
        for name, text in results.items()
    }
    expected = [
        ("disputed", "repeated_key", 1, 1, 5, 2),
        ("empty", "accepted", 0, 0, 0, 0),
    ]
    assert_rows(run_queue(spark, batches, str(tmp_path / "out")), expected)
