"""Assay performance reports: detection value drift and ROC analysis against the lab's calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaymill.operators.distributions import compare_distributions, roc_curve
from assaymill.plans.batch.gates import merged_samples
from assaymill.sources.tables import read_archive
from assaymill.sources.workspace import scratch_folder
from assaymill.study import HAS_CALL, IS_POSITIVE


def detection_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure per-project drift in the detection value distribution between the archive and the current batch."""
    with scratch_folder(spark, "batch") as scratch_dir:
        archive = read_archive(spark, tables)
        current = merged_samples(spark, tables, scratch_dir)
        # The comparison checkpoints its counts, so the staged batch can be deleted afterwards.
        drift = compare_distributions(
            archive, current, "detection_value", by=["project_code"]
        )
    return drift.toDF(
        "project_code",
        "archive_count",
        "current_count",
        "archive_mean",
        "current_mean",
        "max_gap",
    )


def detection_cutoff_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the ROC curve over all detection value cutoffs, using the lab's Yes/No call as the label."""
    return roc_curve(
        read_archive(spark, tables).filter(HAS_CALL), "detection_value", IS_POSITIVE
    )
