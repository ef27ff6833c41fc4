"""Test helpers for comparing results regardless of row order."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from assaymill.sources.tables import table_path


def parametrize_tables(*fixture_names):
    """Parametrize a test over the named dataset fixtures, passing each directory as ``tables``."""
    return pytest.mark.parametrize("tables", fixture_names, indirect=True)


def parametrize_queries(statements):
    """Parametrize a test over each ``query`` and its reference SQL ``statement``."""
    return pytest.mark.parametrize(
        "query, statement",
        statements.items(),
        ids=[query.__name__ for query in statements],
    )


def read_stored_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark):
    """Yield a counter of the rows read and shuffled by jobs started in the block. It is populated on exit."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    metrics = Counter()
    context.addJobTag(tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds()}:
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )


def assert_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, _rows(rows)), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(map(_same, row, expected_row)), (
            row,
            expected_row,
        )
    assert len(actual) == len(expected)


def assert_matches_sql(df, statement, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(statement)
        assert df.columns == expected.columns
        assert_rows(df, expected.fetchall())


def _rows(rows):
    return rows.collect() if hasattr(rows, "collect") else rows


def _same(value, expected):
    if isinstance(value, float) and isinstance(expected, float):
        return (
            math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(value)
            and math.isnan(expected)
        )
    return value == expected


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.8e}" for value in row if isinstance(value, float)
    ]
