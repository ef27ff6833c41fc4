"""Tests for the quality classifier: components against closed-form results, and accuracy on held-out rows."""

import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from assaymill.llm.quality import (
    STATISTICS,
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
    with_labels,
)
from assaymill.llm.queries import quality_scores
from tests.comparing import read_stored_rows
from tests.llm.made_up import (
    assert_clashing_columns_intact,
    documents,
    make_text,
    with_clashing_columns,
)

EXAMPLES_SCHEMA = "statistics array<double>, quality int"


def test_recall_on_held_out_documents(spark, scales):
    tables = f"{scales}/sf0.1"
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(tables, "labels")
    }
    rows = quality_scores(spark, tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > min_recall


def test_statistics_cover_full_text(spark):
    texts = ["Ab 1, $\nAb 1, $", None, "", "a " * 300_000 + "B " * 100_000]
    rows = documents(spark, texts).select(document_statistics("text")).collect()
    short, null, empty, long = (
        dict(zip(STATISTICS, row[0], strict=True)) for row in rows
    )
    assert [
        short[f"{kind}_share"] for kind in ("capital", "digit", "punctuation", "symbol")
    ] == [2 / 15] * 4
    assert (
        short["distinct_word_share"]
        == short["repeated_line_share"]
        == 2 * short["repeated_trigram_share"]
        == 0.5
    )
    assert (
        set(null.values()) == set(empty.values()) == {0}
        and long["capital_share"] == 1 / 8
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.ones(3), 8192, 2.0, seed=0)(
        pa.array(points.tolist())
    )[:, 1:]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2.0**2))
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_fits_and_calibrates_circular_boundary_on_repartitioned_data(spark):
    rng = np.random.default_rng(0)
    points = np.pad(rng.normal(size=(6000, 2)), ((0, 0), (0, len(STATISTICS) - 2)))
    probabilities = np.where((points**2).sum(axis=1) < 1.4, 0.9, 0.2)
    labels = (rng.random(6000) < probabilities).astype(int)
    train_df = spark.createDataFrame(
        list(zip(points.tolist(), labels.tolist()))[:4000], EXAMPLES_SCHEMA
    )
    model = fit_quality_model(train_df.repartition(5), bandwidth=1.0, ridge=0.5)
    design = model.features(pa.array(points[:4000].tolist()))
    expected_weights = np.linalg.solve(
        design.T @ design + np.diag([1e-6] + [0.5] * 256), design.T @ labels[:4000]
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)
    test_df = spark.createDataFrame(
        [(point, 0) for point in points[4000:].tolist()], EXAMPLES_SCHEMA
    )
    scores = np.array(
        [row[0] for row in test_df.select(model.score(F.col("statistics"))).collect()]
    )
    assert np.abs(scores - probabilities[4000:]).mean() < 0.05


def test_ridge_inverse_does_not_hang_after_fork(pytestconfig):
    script = """
import subprocess
import numpy as np
from assaymill.llm.quality import ridge_inverse

subprocess.run(["true"], preexec_fn=lambda: None)
assert np.allclose(ridge_inverse(np.eye(257), 1.0), np.diag([1] + [0.5] * 256))
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=pytestconfig.rootpath,
        check=True,
        timeout=60,
    )


def test_isotonic_fit_pools_adjacent_violators():
    knots, values = fit_isotonic_curve(
        np.arange(4.0), np.array([1, 1, 3, 1]), np.array([0.0, 1.0, 1.0, 1.0])
    )
    assert np.interp([-1, 0, 1, 2, 3, 9], knots, values).tolist() == [
        0,
        0,
        0.5,
        0.5,
        1,
        1,
    ]


def test_handles_dirty_labels_and_degenerate_training_sets(spark):
    texts = [make_text(50, 1), make_text(50, 1), None, ""]
    docs_df = with_clashing_columns(
        documents(spark, texts, ids=[1, 1, 2, None]), "quality"
    )
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 0), (2, 1), (2, None), (2, 7), (None, 0)],
        "doc_id bigint, quality int",
    )
    examples_df = with_labels(docs_df, labels_df).withColumn(
        "statistics", document_statistics("text")
    )
    assert sorted((row.doc_id, row.quality) for row in examples_df.collect()) == [
        (1, 0.5),
        (1, 0.5),
        (2, 1.0),
    ]
    assert_clashing_columns_intact(examples_df.collect())
    for train_df, expected in (
        (examples_df.filter("quality = 1"), 1.0),
        (examples_df.limit(0), 0.5),
    ):
        scores_df = docs_df.select(
            fit_quality_model(train_df).score(document_statistics("text"))
        )
        assert [row[0] for row in scores_df.collect()] == [expected] * 4
