"""Tests for the detection flag and run failure classifiers."""

import numpy as np
import pytest

from assaymill.operators.classification import with_probability
from assaymill.plans.models import classifiers
from assaymill.sources.tables import read_archive
from assaymill.study import READINGS, THRESHOLD
from tests.comparing import assert_rows, parametrize_tables, read_stored_rows


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def area_under_curve(labels, scores):
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def fit_logistic_regression(features, labels):
    design = np.column_stack([np.ones(len(labels)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        fitted = 1 / (1 + np.exp(-design @ weights))
        weights += np.linalg.solve(
            design.T * (fitted * (1 - fitted)) @ design, design.T @ (labels - fitted)
        )
    return fitted


def get_ids_with_finite_values(tables, columns):
    rows = read_stored_rows(tables, "sample_archive")
    return sorted(
        row["sample_id"]
        for row in rows
        if np.isfinite(np.array([row[name] for name in columns], float)).all()
    )


@parametrize_tables("lab", "awkward")
def test_detection_flag_model_matches_optimal_logistic_regression_log_loss(
    spark, tables
):
    scored_pdf = classifiers.detection_flag_model(spark, tables).toPandas()
    assert sorted(scored_pdf.sample_id) == get_ids_with_finite_values(tables, READINGS)
    assert (
        (scored_pdf.yes_probability >= 0.5) == (scored_pdf.suggested_flag == "Yes")
    ).all()
    labelled_pdf = scored_pdf[scored_pdf.cancer_detected.isin(["Yes", "No"])]
    labels = (labelled_pdf.cancer_detected == "Yes").to_numpy()
    optimal_loss = log_loss(
        labels, fit_logistic_regression(labelled_pdf[list(READINGS)].to_numpy(), labels)
    )
    assert log_loss(labels, labelled_pdf.yes_probability) == pytest.approx(
        optimal_loss, abs=0.001
    )


@parametrize_tables("lab", "awkward")
def test_failure_model_is_calibrated_and_meets_quality_baseline(spark, tables):
    scored_pdf = classifiers.run_failure_model(spark, tables).toPandas()
    assert sorted(scored_pdf.sample_id) == get_ids_with_finite_values(
        tables, ["sample_quality", THRESHOLD]
    )
    assert scored_pdf.failure_probability.between(0, 1).all()
    labelled_pdf = scored_pdf[scored_pdf.sample_status.isin(["Failed", "Finished"])]
    labels = (labelled_pdf.sample_status == "Failed").to_numpy()
    scores = labelled_pdf.failure_probability.to_numpy()
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.002)
    assert (
        area_under_curve(labels, scores)
        >= area_under_curve(labels, -labelled_pdf.sample_quality.to_numpy()) - 0.02
    )


def test_both_models_generalize_to_holdout_subjects(spark, scales):
    report_df = classifiers.model_holdout_report(spark, f"{scales}/sf0.01")
    metrics_by_model = {row.model: row for row in report_df.collect()}
    assert (
        metrics_by_model["detection_flag"].auc > 0.9
        and metrics_by_model["run_failure"].auc > 0.65
    )
    for row in metrics_by_model.values():
        base_rate = row.observed_share
        assert row.predicted_share == pytest.approx(base_rate, abs=0.02)
        assert row.log_loss < -(
            base_rate * np.log(base_rate) + (1 - base_rate) * np.log(1 - base_rate)
        )


@pytest.mark.parametrize(
    "label, yes, failure", [("NULL", 0.5, 0.0), ("true", 1.0, 1.0), ("false", 0.0, 0.0)]
)
def test_probability_is_constant_with_fewer_than_two_classes(
    spark, awkward, label, yes, failure
):
    archive_df = read_archive(spark, awkward)
    label = f"boolean({label})"
    scored_df = classifiers.with_failure_probability(
        classifiers.with_yes_probability(archive_df, label), label
    )
    assert_rows(
        scored_df.select("yes_probability", "failure_probability").distinct(),
        [(yes, failure)],
    )


def test_with_probability_handles_separable_labels_and_unseen_categories(spark):
    rows = [
        (0.1, "a", False),
        (0.2, "b", False),
        (0.8, "a", True),
        (0.9, "b", True),
        (0.95, "new", None),
    ]
    df = spark.createDataFrame(rows, "x double, kind string, label boolean")
    scored_rows = (
        with_probability(df, "p", "label", ["x"], "kind").orderBy("x").collect()
    )
    assert [row.p for row in scored_rows] == pytest.approx([0, 0, 1, 1, 1], abs=0.01)


def test_high_cardinality_feature_has_per_category_effects_and_none_for_unseen(spark):
    seen_df = spark.range(12_000).selectExpr(
        "0D AS x", "string(id % 1200) AS kind", "id % 2 = 0 AS label"
    )
    unseen_df = spark.range(300).selectExpr("0D", "concat('new', id)", "boolean(NULL)")
    scored_df = (
        with_probability(seen_df.union(unseen_df), "p", "label", ["x"], "kind")
        .select("label", "p")
        .distinct()
    )
    by_label = dict(scored_df.collect())
    assert (
        scored_df.count() == 3
        and by_label[False] < by_label[None] == pytest.approx(0.5)
        and by_label[True] > 0.7
    )


@pytest.mark.parametrize(
    "quality", ["100 * u", "exp(40 * u)", "if(u < 0.9, u * 1e-6, 1e6 * u)"]
)
def test_failure_model_meets_quality_baseline_at_any_feature_scale(spark, quality):
    uniform_df = spark.range(3000).selectExpr(
        "(id + 0.5D) / 3000 AS u", "pmod(hash(id), 1000) / 1000 AS luck", "id"
    )
    samples_df = uniform_df.selectExpr(
        f"{quality} AS sample_quality",
        f"0.3D AS {THRESHOLD}",
        "string(id % 7) AS type",
        "if(luck > u, 'Failed', 'Finished') AS sample_status",
    )
    scored_pdf = classifiers.with_failure_probability(samples_df).toPandas()
    labels = (scored_pdf.sample_status == "Failed").to_numpy()
    scores = scored_pdf.failure_probability.to_numpy()
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.002)
    assert (
        area_under_curve(labels, scores)
        >= area_under_curve(labels, -scored_pdf.sample_quality.to_numpy()) - 0.02
    )
