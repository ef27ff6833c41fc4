"""Classifiers for the lab's detection call and for run failure, with holdout evaluation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assaymill.functions.columns import named
from assaymill.functions.numbers import is_finite
from assaymill.operators.classification import with_probability
from assaymill.operators.cleaning import with_expressions
from assaymill.operators.distributions import area_under_roc
from assaymill.operators.joins import union_all
from assaymill.session import run_concurrently
from assaymill.sources.tables import read_archive
from assaymill.sources.workspace import checkpoint
from assaymill.study import HAS_CALL, IS_POSITIVE, READINGS, THRESHOLD

# Regularization keeps the weights finite even if the classes are perfectly separable.
_REG_PARAM = 1e-4
# Fall back to a quality-only model if the failure model's AUC trails the quality baseline by more than this.
_AREA_MARGIN = 0.01
# Clip probabilities this far from 0 and 1 when computing log loss.
_MIN_PROBABILITY = 1e-15

_CALL_LABEL = f"CASE WHEN {HAS_CALL} THEN {IS_POSITIVE} END"
_FAILURE_LABEL = (
    "CASE sample_status WHEN 'Failed' THEN true WHEN 'Finished' THEN false END"
)

# Failure risk jumps when quality falls below the threshold. In either column, values above 1 are percentages.
_IS_BELOW_THRESHOLD = " < ".join(
    f"if({name} > 1, {name} / 100, {name})" for name in ("sample_quality", THRESHOLD)
)


def with_yes_probability(samples: DataFrame, label: str = _CALL_LABEL) -> DataFrame:
    """Keep samples where both readings are finite and add ``yes_probability``, fitted on rows with a ``label``."""
    valid_samples = samples.filter(" AND ".join(map(is_finite, READINGS)))
    return with_probability(valid_samples, "yes_probability", label, READINGS).fillna(
        {"yes_probability": 0.5}
    )


def with_failure_probability(
    samples: DataFrame, label: str = _FAILURE_LABEL
) -> DataFrame:
    """Keep samples with a finite quality and threshold and add ``failure_probability``, fitted on labelled rows.

    If the training AUC is worse than ranking by low quality alone, fall back to a model that decreases with quality.
    """
    valid_samples = samples.filter(
        f"{is_finite('sample_quality')} AND {is_finite(THRESHOLD)}"
    )
    p05, median, p95 = valid_samples.approxQuantile(
        "sample_quality", [0.05, 0.5, 0.95], 0.001
    ) or (0.0, 0.0, 0.0)
    # Robust scaling followed by asinh handles any quality scale, dampens outliers and preserves order.
    scaled_quality = f"asinh((sample_quality - {median!r}D) / {p95 - p05 or 1.0!r}D)"
    features = {
        "_quality": scaled_quality,
        "_quality_squared": f"pow({scaled_quality}, 2)",
        "_is_too_low": f"double({_IS_BELOW_THRESHOLD})",
    }
    fit_predict = partial(
        with_probability,
        with_expressions(valid_samples, features),
        "failure_probability",
        label,
        penalty=_REG_PARAM,
    )
    scored = fit_predict(list(features), "type")
    unpivot_expr = "stack(2, true, failure_probability, false, -sample_quality) AS (is_model, score)"
    train_scores = scored.filter(f"({label}) IS NOT NULL").selectExpr(
        f"{label} AS failed", unpivot_expr
    )
    auc_gain = (
        area_under_roc(train_scores, "score", "failed", ["is_model"])
        .selectExpr("sum(if(is_model, auc, -auc))")
        .first()[0]
    )
    if (auc_gain or 0) < -_AREA_MARGIN:
        scored = fit_predict(["_quality"], greatest_weight=-0.001)
    return scored.fillna({"failure_probability": 0.0}).drop(*features)


def detection_flag_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the lab's Yes/No call from the readings to suggest missing calls and identify questionable ones."""
    scored = with_yes_probability(
        read_archive(spark, tables).select("sample_id", *READINGS, "cancer_detected")
    )
    return scored.selectExpr(
        "*", "if(yes_probability >= 0.5, 'Yes', 'No') AS suggested_flag"
    )


def run_failure_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each run's failure probability from quality, threshold and type, including runs with no outcome."""
    scored = with_failure_probability(read_archive(spark, tables))
    return scored.select(
        "sample_id", "sample_status", "sample_quality", "failure_probability"
    )


def model_holdout_report(
    spark: SparkSession, tables: str, holdout_fraction: float = 0.2
) -> DataFrame:
    """Train both models and evaluate them on samples from held-out subjects.

    The split is by subject because a subject's samples are correlated, and leakage would inflate the metrics.
    """
    archive = read_archive(spark, tables)
    is_held_out = f"(shiftrightunsigned(xxhash64(subject_id), 11) / pow(2, 53) < {holdout_fraction})"
    models = {
        "detection_flag": (with_yes_probability, _CALL_LABEL, "yes_probability"),
        "run_failure": (
            with_failure_probability,
            _FAILURE_LABEL,
            "failure_probability",
        ),
    }

    def predict_holdout(name: str) -> DataFrame:
        fit_predict, label, probability_col = models[name]
        scored = fit_predict(
            archive, f"CASE WHEN NOT {is_held_out} THEN {label} END"
        ).filter(is_held_out)
        return scored.selectExpr(
            f"'{name}' AS model",
            f"{label} AS label",
            f"{probability_col} AS probability",
        ).dropna()

    predictions = checkpoint(
        union_all(
            run_concurrently(
                spark, *(partial(predict_holdout, name) for name in models)
            )
        )
    )
    metrics = named(
        held_out_samples="count(*)",
        observed_share="avg(int(label))",
        predicted_share="avg(probability)",
        log_loss=f"avg(-ln(greatest(if(label, probability, 1 - probability), {_MIN_PROBABILITY})))",
    )
    auc_by_model = area_under_roc(predictions, "probability", "label", by=["model"])
    return predictions.groupBy("model").agg(*metrics).join(auc_by_model, "model")
