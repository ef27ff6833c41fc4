"""Search queries on the sample archive."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaymill.functions.columns import quoted
from assaymill.functions.text import contains_keyword
from assaymill.operators.cleaning import nullify_nans
from assaymill.operators.joins import union_all
from assaymill.operators.ranking import top_rows
from assaymill.plans.analysis.tools import (
    query_dataset,
    search_dataset,
    with_detected_flag,
)
from assaymill.session import run_concurrently, ensure_parallelism
from assaymill.sources.datasets import load_dataset, write_csv, write_parquet
from assaymill.sources.tables import read_archive, table_path
from assaymill.sources.workspace import new_temp_path
from assaymill.study import (
    COHORT_KEY,
    IDS,
    IS_LOW_QUALITY,
    IS_POSITIVE,
    RUN_DATE,
    THRESHOLD,
)

log = logging.getLogger(__name__)

# These cover every outcome: two match, one is out of range, and one references a nonexistent column.
EXAMPLE_SEARCHES = {
    "strong_positive": "detection_value > 0.5 AND cancer_detected_bool",
    "doubtful_negative": "NOT cancer_detected_bool AND (sample_status = 'Failed' OR sample_quality < 0.2)",
    "above_scale": "detection_value > 1",
    "misspelt": "detection_valeu > 0.5",
}

DETECTION_RATES_QUESTION = """
    SELECT *,
           positive_samples / samples * 100 AS positive_pct,
           sum(positive_samples) OVER disease / sum(samples) OVER disease * 100 AS disease_positive_pct
    FROM (
        SELECT disease_name, type,
               count(*) AS samples,
               count(DISTINCT subject_id) AS subjects,
               count_if(cancer_detected = 'Yes') AS positive_samples
        FROM dataset
        WHERE sample_status = 'Finished' AND cancer_detected IN ('Yes', 'No')
        GROUP BY disease_name, type
    )
    WINDOW disease AS (PARTITION BY disease_name)
"""


def dataset_search(spark: SparkSession, tables: str) -> DataFrame:
    """Run the example searches over the whole archive, and report those that are empty or invalid."""
    results_df = search_dataset(
        spark, table_path(tables, "sample_archive"), EXAMPLE_SEARCHES
    )
    return results_df.select(
        "search_name", "outcome", "sample_id", "detection_value", "cancer_detected_bool"
    )


def adhoc_sql_detection_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute cancer detection rates by disease and sample type with an ad hoc SQL query."""
    return query_dataset(
        spark, table_path(tables, "sample_archive"), DETECTION_RATES_QUESTION
    )


def positive_range_search(
    spark: SparkSession, tables: str, low: float = 0.2, high: float = 1.0
) -> DataFrame:
    """Return samples with cancer detected and a detection value strictly between ``low`` and ``high``.

    Logs the match count and up to three example rows.
    """
    value = F.col("detection_value")
    in_range_df = (
        read_archive(spark, tables)
        .filter(IS_POSITIVE)
        .filter((value > low) & (value < high))
    )
    matches_df = with_detected_flag(nullify_nans(in_range_df))
    match_count, examples = run_concurrently(
        spark, matches_df.count, partial(matches_df.take, 3)
    )
    log.info(
        "%d samples match, among them: %s",
        match_count,
        [row.asDict() for row in examples],
    )
    return matches_df


def keyword_search(
    spark: SparkSession,
    tables: str,
    column: str = "fail_reason",
    keyword: str = "contamination",
) -> DataFrame:
    """Return samples where ``column`` contains ``keyword`` as a substring, ignoring ASCII case."""
    output_columns = dict.fromkeys(
        ["sample_id", "project_code", "sample_status", column]
    )
    return (
        read_archive(spark, tables)
        .filter(contains_keyword(quoted(column), keyword))
        .select(*output_columns)
    )


def low_quality_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Return samples whose quality is strictly below their own minimum threshold."""
    low_quality_df = read_archive(spark, tables).filter(IS_LOW_QUALITY)
    return low_quality_df.select(
        *IDS, *COHORT_KEY, "type", "sample_status", "sample_quality", THRESHOLD
    )


def latest_samples(spark: SparkSession, tables: str, count: int = 5) -> DataFrame:
    """Return the latest samples by run date. Null dates sort last, and ties are broken by ascending sample ID."""
    samples_df = read_archive(spark, tables).selectExpr(
        "sample_id",
        f"{RUN_DATE} AS run_date",
        "date_of_run",
        "subject_id",
        "project_code",
        "sample_status",
    )
    return top_rows(
        samples_df, [F.desc_nulls_last("run_date"), "sample_id"], count
    ).select("position", *samples_df.columns)


def dataset_preview(spark: SparkSession, tables: str, count: int = 10) -> DataFrame:
    """Return the first rows of the archive, sorted by sample ID because distributed tables have no inherent order."""
    return nullify_nans(read_archive(spark, tables)).orderBy("sample_id").limit(count)


def load_by_extension(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the archive as CSV and Parquet, then read each export back, inferring its format from the extension."""
    output_dir = output or new_temp_path(spark, "release")
    archive_df = read_archive(spark, tables)
    selected_df = archive_df.select(
        "sample_id",
        "detection_value",
        "fail_reason",
        "project_name",
        "project_manager_name",
    )
    writers = {
        "release.v2.CSV": partial(write_csv, ensure_parallelism(archive_df)),
        "release.parquet": partial(write_parquet, archive_df),
    }

    def export_and_reload(file_name: str) -> DataFrame:
        writers[file_name](f"{output_dir}/{file_name}")
        cast_exprs = [
            f"CAST({name} AS {data_type})" for name, data_type in selected_df.dtypes
        ]
        return load_dataset(spark, f"{output_dir}/{file_name}").selectExpr(
            f"'{file_name}' AS file_name", *cast_exprs
        )

    return union_all(
        run_concurrently(
            spark, *(partial(export_and_reload, file_name) for file_name in writers)
        )
    )
