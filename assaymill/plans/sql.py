"""DuckDB SQL fragments for the lab's tables and validation rules, shared by the per-job queries."""

from __future__ import annotations

from assaymill.functions.sql import parse_date, number, missing_to_null, nan_to_null
from assaymill.study import (
    COHORT_KEY,
    COHORT_NAMES,
    IDS,
    MEASURES,
    MERGED_CONTRACT,
    THRESHOLD,
    Layout,
)

COHORT_KEY_COLUMNS = ", ".join(COHORT_KEY)
COHORT_NAME_COLUMNS = ", ".join(COHORT_NAMES)
MERGED_COLUMNS = ", ".join(MERGED_CONTRACT.columns)
SUMMARY_GROUP = f"project_name, study_name, study_cohort_name, {COHORT_KEY_COLUMNS}"

RUN_DATE = parse_date("date_of_run")
VALID_STATUS = "coalesce(sample_status IN ('Finished', 'Running', 'Failed'), false)"
REPAIRED_STATUS = f"CASE WHEN {VALID_STATUS} THEN sample_status ELSE 'Unknown' END"
REPAIR_EXPRS = ", ".join(
    [
        *(f"{number(name)} AS {name}" for name in MEASURES),
        f"{REPAIRED_STATUS} AS sample_status",
    ]
)

IS_INVALID_RESULT = f"""coalesce(
    sample_id < 1 OR cancer_detected NOT IN ('Yes', 'No') OR {number(THRESHOLD)} IS NULL
    OR {number("detection_value")} NOT BETWEEN 0 AND 1 OR {number("sample_quality")} NOT BETWEEN 0 AND 1, false)"""
IS_INVALID_ROW = f"""({IS_INVALID_RESULT} OR subject_id < 1
    OR type IS NULL OR study_name IS NULL OR study_cohort_name IS NULL OR disease_name IS NULL)"""

SUMMARY_METRICS = """
    count(*) AS samples_detected,
    count(*) FILTER (sample_status = 'Finished') AS sample_with_status_finished,
    count(*) FILTER (sample_status = 'Finished') / count(*) * 100 AS finished_pct,
    min(detection_value) AS lowest_detection_value"""

ARCHIVE = "(SELECT * REPLACE ({}) FROM sample_archive)".format(
    ", ".join(f"{nan_to_null(name)} AS {name}" for name in MEASURES)
)


def cells(table: str, layout: Layout) -> str:
    """Build a subquery over ``table`` that replaces missing-value markers in the layout's columns with null."""
    replacements = ", ".join(
        f"{missing_to_null(name)} AS {name}"
        for name in layout.columns
        if name not in IDS
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def non_null_keys_sql(table: str, layout: Layout) -> str:
    """Build a subquery over ``cells`` that drops rows with a null ID or code."""
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in layout.identifiers)
    return f"(SELECT * FROM {cells(table, layout)} WHERE {keys_not_null})"


def extracted(table: str, layout: Layout) -> str:
    return f"(SELECT DISTINCT {', '.join(layout.columns)} FROM {non_null_keys_sql(table, layout)})"


def latest_messages_sql(feed: str, layout: Layout) -> str:
    """Build a subquery that selects each sample's latest message with no missing ID or code."""
    return f"""(SELECT * FROM {non_null_keys_sql(feed, layout)}
        QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY reported_at DESC NULLS LAST, message_id DESC) = 1)"""


def repaired_rows_sql(table: str) -> str:
    return f"(SELECT * REPLACE ({REPAIR_EXPRS}) FROM {table})"
