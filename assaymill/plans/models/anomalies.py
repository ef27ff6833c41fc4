"""Anomaly scores for archived samples. Missing and infinite features are set to 0 in both scoring and output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaymill.operators.anomalies import AnomalyModel, IsolationForest
from assaymill.operators.cleaning import zero_fill
from assaymill.sources.tables import read_archive
from assaymill.study import IDS, MEASURES

_MEASURES_FOREST = IsolationForest(MEASURES, identity=["sample_id"])


def isolation_forest_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each sample on all numeric columns, including IDs, and flag the most anomalous 5%."""
    feature_cols = [*IDS, *MEASURES]
    features_df = zero_fill(
        read_archive(spark, tables).select(feature_cols), feature_cols
    )
    _, flagged = IsolationForest(feature_cols, identity=["sample_id"]).fit(features_df)
    return flagged


def project_anomaly_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each sample's measures with a per-project isolation forest and flag the top 5% in each project."""
    samples = zero_fill(
        read_archive(spark, tables).select("sample_id", "project_code", *MEASURES),
        MEASURES,
    )
    return _MEASURES_FOREST.flag_within(samples, by=["project_code"])


def fit_measure_model(samples: DataFrame) -> AnomalyModel:
    """Fit an anomaly model on the measures in ``samples`` for scoring future results."""
    model, _ = _MEASURES_FOREST.fit(samples.select("sample_id", *MEASURES))
    return model
