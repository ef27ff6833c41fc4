"""Tests for isolation forests and the quality monitor, using a recursive NumPy forest as the reference."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from assaymill.functions.text import NULL_MARKERS
from assaymill.operators.anomalies import AnomalyModel, IsolationForest
from assaymill.operators.profiling import quality_report
from assaymill.plans.analysis.profiles import MONITORED_TABLES, quality_monitor
from assaymill.plans.analysis.tools import monitor_dataset
from assaymill.plans.models.anomalies import (
    isolation_forest_scores,
    project_anomaly_scores,
)
from assaymill.study import IDS, MEASURES
from tests.comparing import assert_rows, parametrize_tables, read_stored_rows
from tests.slow_forest import to_feature_matrix, reference_scores

FOREST = IsolationForest(["x", "y"], identity=["id"])


def make_points_with_outliers(spark, num_rows):
    """Generate points with x and y - x in [0, 1), except for one outlier per thousand rows."""
    return spark.range(num_rows).selectExpr(
        "id",
        "if(id % 1000 = 0, 9, pmod(hash(id), 1000) / 1000) AS x",
        "pmod(hash(id, 1), 1000) / 1000 + x AS y",
    )


def assert_flags_match_scores(rows):
    scores = np.array([row.anomaly_score for row in rows])
    assert [row.is_anomaly for row in rows] == (
        scores > np.quantile(scores, 0.95)
    ).tolist()
    return scores


@parametrize_tables("lab", "awkward")
def test_scores_match_reference_forest(spark, tables):
    samples = sorted(
        read_stored_rows(tables, "sample_archive"), key=lambda row: row["sample_id"]
    )
    points = to_feature_matrix(samples, IDS + MEASURES)
    scored = sorted(isolation_forest_scores(spark, tables).collect())
    assert np.array_equal([row[:5] for row in scored], points)
    assert (
        np.abs(
            assert_flags_match_scores(scored) - reference_scores(points, points)
        ).mean()
        < 0.03
    )


@parametrize_tables("lab", "awkward", "empty")
def test_fits_separate_forest_per_project(spark, tables):
    scored = project_anomaly_scores(spark, tables).collect()
    assert_rows(
        [row[:1] for row in scored],
        [(row["sample_id"],) for row in read_stored_rows(tables, "sample_archive")],
    )
    for project in {row.project_code for row in scored}:
        rows = [row for row in scored if row.project_code == project]
        points = to_feature_matrix(rows, MEASURES)
        assert (
            np.abs(
                assert_flags_match_scores(rows) - reference_scores(points, points)
            ).mean()
            < 0.05
        )


def test_scores_are_independent_of_row_order_above_pool_size(spark):
    points_df = make_points_with_outliers(spark, 40_000)
    scored, scored_repartitioned = (
        sorted(FOREST.fit(df)[1].collect())
        for df in (points_df, points_df.repartition(7, "y"))
    )
    assert scored == scored_repartitioned
    assert sum(row.is_anomaly for row in scored) == 2000
    assert all(row.is_anomaly for row in scored if row.x == 9)


def test_group_scores_are_independent_of_sharding_and_other_groups(spark, request):
    points_df = make_points_with_outliers(spark, 120).withColumn(
        "team", F.expr("if(id = 5, 2, int(id % 4 = 0))")
    )
    single_group_rows = FOREST.flag_within(
        points_df.filter("team = 0"), ["team"]
    ).collect()
    request.getfixturevalue("large_table_strategies")
    all_groups_df = FOREST.flag_within(points_df, ["team"])
    assert sorted(all_groups_df.filter("team = 0").collect()) == sorted(
        single_group_rows
    )
    assert_rows(
        all_groups_df.filter("team = 2").select("anomaly_score", "is_anomaly"),
        [(0.5, False)],
    )


def test_weights_are_equivalent_to_repeated_rows(spark):
    weighted_df = make_points_with_outliers(spark, 2000).withColumn(
        "copies", F.expr("if(id = 1, 30000, 30)")
    )
    rows = (
        IsolationForest(["x", "y"], identity=["id"], weight="copies")
        .fit(weighted_df)[1]
        .collect()
    )
    points = to_feature_matrix(rows, ["x", "y"])
    expected = reference_scores(
        points.repeat([row.copies for row in rows], axis=0), points
    )
    assert np.abs([row.anomaly_score for row in rows] - expected).mean() < 0.03


@pytest.mark.parametrize("rows", [0, 1, 500])
def test_save_and_load_preserves_scores(spark, tmp_path, rows):
    model, scored_df = FOREST.fit(make_points_with_outliers(spark, rows))
    model.save(spark, str(tmp_path))
    loaded_model = AnomalyModel.load(spark, str(tmp_path))
    assert sorted(
        loaded_model.flag(make_points_with_outliers(spark, rows)).collect()
    ) == sorted(scored_df.collect())


@parametrize_tables("lab", "awkward", "empty")
def test_quality_monitor(spark, tables):
    report = quality_monitor(spark, tables).collect()
    expected = []
    max_ties_by_table = {}
    for name in MONITORED_TABLES:
        null_markers = () if name == "sample_archive" else NULL_MARKERS
        rows = [
            {
                column: None if value != value or value in null_markers else value
                for column, value in row.items()
            }
            for row in read_stored_rows(tables, name)
        ]
        null_counts = Counter(
            column for row in rows for column, value in row.items() if value is None
        )
        expected += [
            (name, "missing_values", column, count)
            for column, count in null_counts.items()
        ]
        expected.append(
            (
                name,
                "duplicate_rows",
                "*",
                len(rows) - len({tuple(row.values()) for row in rows}),
            )
        )
        if rows and name != "project_cohorts":
            expected.append((name, "anomalies", "*", len(rows)))
            points = to_feature_matrix(
                rows, [column for column in (*IDS, *MEASURES) if column in rows[0]]
            )
            max_ties_by_table[name] = np.unique(points, axis=0, return_counts=True)[
                1
            ].max()
    assert_rows([row[:4] for row in report], expected)
    for row in report:
        if row.finding == "anomalies":
            target_count = 0.05 * row.row_count
            assert (
                math.floor(target_count) - max_ties_by_table[row[0]]
                <= row.flagged_rows
                <= math.ceil(target_count)
            )
        else:
            assert row.flagged_rows is None


def test_monitor_handles_special_column_names(spark, tmp_path):
    (tmp_path / "odd.csv").write_text("count,a.b,`x` y,value\n1,,t,1\n1,,t,1\n1,,t,1\n")
    expected = [
        ("missing_values", "a.b", 3, None),
        ("duplicate_rows", "*", 2, None),
        ("anomalies", "*", 3, 0),
    ]
    assert_rows(monitor_dataset(spark, str(tmp_path / "odd.csv")), expected)


def test_quality_report_treats_nan_as_null(spark):
    rows = [(math.nan, {"k": [1]}), (None, {"k": [1]})]
    df = spark.createDataFrame(rows, "x double, tags map<string, array<int>>")
    expected = [
        ("missing_values", "x", 2, None),
        ("duplicate_rows", "*", 1, None),
        ("anomalies", "*", 2, 0),
    ]
    assert_rows(quality_report(df), expected)
