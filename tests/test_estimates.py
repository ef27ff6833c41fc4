"""Tests that sketch estimates stay within their error bounds, compared with exact results."""

import bisect
import math
from collections import Counter, defaultdict

import pytest

from assaymill.functions.text import NULL_MARKERS
from assaymill.operators.sketches import (
    approximate_distinct,
    approximate_quantiles,
    frequent_values,
)
from assaymill.plans.analysis.profiles import (
    approx_cohort_quantiles,
    approx_frequent_values,
)
from assaymill.plans.reports.subjects import approx_distinct_subjects
from assaymill.study import COHORT_KEY, READINGS
from tests.comparing import parametrize_tables, read_stored_rows


@parametrize_tables("lab", "awkward", "empty")
def test_cohort_quantiles_are_observed_values_within_rank_error(spark, tables):
    groups = defaultdict(list)
    for row in read_stored_rows(tables, "sample_archive"):
        for name in READINGS:
            if row[name] is not None and math.isfinite(row[name]):
                bisect.insort(
                    groups[(*(row[key_column] for key_column in COHORT_KEY), name)],
                    row[name],
                )
    estimates = {
        row[:4]: row[4:] for row in approx_cohort_quantiles(spark, tables).collect()
    }
    assert estimates.keys() == groups.keys()
    for key, values in groups.items():
        count, *quantiles = estimates[key]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip([0.25, 0.5, 0.75, 0.95], quantiles):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


@parametrize_tables("lab", "awkward", "empty")
def test_distinct_subjects(spark, tables):
    current_rows = [
        row
        for row in read_stored_rows(tables, "subject_samples")
        if row["project_code"] not in NULL_MARKERS
    ]
    subjects = defaultdict(list, {("total", None): []})
    for row in read_stored_rows(tables, "sample_archive") + current_rows:
        if row["subject_id"] is not None and row["project_code"] is not None:
            subjects["total", None].append(row["subject_id"])
            subjects["project", row["project_code"]].append(row["subject_id"])
    expected = {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for key, ids in subjects.items()
    }
    assert {
        row[:2]: row[2:] for row in approx_distinct_subjects(spark, tables).collect()
    } == expected


@parametrize_tables("lab", "awkward", "empty")
def test_frequent_values(spark, tables):
    estimates = approx_frequent_values(spark, tables).collect()
    for name in ("subject_id", "fail_reason", "study_cohort_name"):
        counts = Counter(
            str(row[name])
            for row in read_stored_rows(tables, "sample_archive")
            if row[name] is not None
        )
        rows = [row for row in estimates if row.column_name == name]
        assert {
            value for value, count in counts.items() if count >= 0.01 * counts.total()
        } <= {row[1] for row in rows}
        for _, value, estimate, total in rows:
            assert total == counts.total() and counts[value] >= 0.005 * total >= abs(
                estimate - counts[value]
            )


def test_error_bounds_hold_when_sketches_exceed_capacity_and_merge(spark):
    row_count = 1_000_000
    df = spark.range(row_count, numPartitions=40).selectExpr(
        "id",
        "id % 2 AS half",
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 99 = 1 THEN -2 WHEN id % 201 = 2 THEN -3 ELSE id END AS item",
    )
    frequencies = {
        row.column_value: row.count_estimate
        for row in frequent_values(df, ["item"], 0.01).collect()
    }
    assert frequencies == pytest.approx(
        {"-1": row_count / 3, "-2": row_count / 99}, abs=0.0025 * row_count
    )
    distinct_counts = {
        row.half: row.estimate
        for row in approximate_distinct(df, "id", "half").collect()
    }
    assert distinct_counts == pytest.approx(
        {0: row_count / 2, 1: row_count / 2, None: row_count}, rel=0.05
    )
    quantiles = approximate_quantiles(
        df, ["id"], [], {"q1": 0.25, "p95": 0.95}, 0.005
    ).first()
    assert [quantiles.q1, quantiles.p95] == pytest.approx(
        [0.25 * row_count, 0.95 * row_count], abs=0.005 * row_count + 1
    )
