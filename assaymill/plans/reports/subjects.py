"""Subject reports across samples and projects. A single control donor can heavily skew the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaymill.operators.graphs import (
    connected_components,
    set_overlaps,
    build_shared_key_edges,
)
from assaymill.operators.joins import Lookup, union_all
from assaymill.operators.keys import latest_per_key
from assaymill.operators.ordered import with_previous
from assaymill.operators.sketches import approximate_distinct
from assaymill.sources.tables import read_archive, read_table
from assaymill.study import HAS_CALL, IDS, IS_POSITIVE, RUN_DATE, has_status


def subject_latest_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Return each subject's sample counts and latest result, breaking ties by the lowest sample ID."""
    samples = read_archive(spark, tables).selectExpr(
        *IDS,
        "sample_status",
        "cancer_detected",
        f"{RUN_DATE} AS run_date",
        "~sample_id AS descending_id",
    )
    count_exprs = {
        "samples": "count(*)",
        "positive_samples": f"count_if({IS_POSITIVE})",
    }
    return latest_per_key(
        samples, ["subject_id"], ["run_date", "descending_id"], **count_exprs
    ).selectExpr(
        "subject_id",
        "samples",
        "positive_samples",
        "sample_id AS latest_sample_id",
        "run_date AS latest_run_date",
        "sample_status AS latest_status",
        "cancer_detected AS latest_cancer_detected",
    )


def subject_detection_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return finished, dated samples whose Yes/No call differs from that of the subject's previous sample."""
    calls = (
        read_archive(spark, tables)
        .filter(f"{has_status('Finished')} AND {HAS_CALL}")
        .selectExpr(*IDS, f"{RUN_DATE} AS run_date", "cancer_detected")
    )
    order_cols = ["run_date", "sample_id"]
    lagged = with_previous(
        calls, ["subject_id"], order_cols, [*order_cols, "cancer_detected"]
    )
    # Null dates sort first, so only the previous date needs a null check. Filtering earlier would parse dates twice.
    return lagged.filter(
        "previous.run_date IS NOT NULL AND cancer_detected != previous.cancer_detected"
    ).selectExpr(
        *calls.columns,
        "previous.sample_id AS previous_sample_id",
        "datediff(run_date, previous.run_date) AS days_between",
    )


def _read_enrolments(spark: SparkSession, tables: str) -> DataFrame:
    """Read the project and subject of every archived and current sample, dropping rows where either is null."""
    sources = (
        read_table(spark, tables, name)
        for name in ("sample_archive", "subject_samples")
    )
    return union_all(df.select("project_code", "subject_id") for df in sources).dropna()


def project_subject_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of projects that share subjects and whose results are therefore not independent."""
    overlaps = set_overlaps(
        _read_enrolments(spark, tables).filter("subject_id > 0"),
        "project_code",
        "subject_id",
    )
    return overlaps.toDF(
        "project_a", "project_b", "shared_subjects", "subjects_a", "subjects_b"
    )


def approx_distinct_subjects(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct subject count per project and overall, across archived and current samples."""
    return approximate_distinct(
        _read_enrolments(spark, tables), "subject_id", by="project_code"
    ).selectExpr(
        "if(is_total, 'total', 'project') AS summary_level",
        "project_code",
        "row_count",
        "estimate AS subjects_estimate",
    )


def sample_mixup_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected components of subjects, where two subjects are linked if a sample is registered to both."""
    sources = (
        read_table(spark, tables, name)
        for name in ("subject_samples", "registration_feed")
    )
    registrations = union_all(df.select(*IDS) for df in sources).filter(
        "sample_id > 0 AND subject_id > 0"
    )
    edges = build_shared_key_edges(registrations, key="sample_id", node="subject_id")
    components = connected_components(edges).toDF("subject_id", "group_id")
    group_sizes = Lookup(
        components.groupBy("group_id").agg(F.count("*").alias("group_size")),
        ["group_id"],
    )
    return group_sizes.join(components).select("subject_id", "group_id", "group_size")
