"""DuckDB SQL equivalents of the search and profiling jobs."""

from string import ascii_lowercase, ascii_uppercase

from assaymill.functions.sql import number, missing_to_null
from assaymill.plans.batch.inputs import INPUT_LAYOUTS, INPUT_TABLES
from assaymill.plans.sql import ARCHIVE, COHORT_KEY_COLUMNS, RUN_DATE, cells
from assaymill.study import (
    COHORT_KEY,
    COHORT_NAMES,
    IDS,
    MEASURES,
    MERGED_CONTRACT,
    READINGS,
    THRESHOLD,
)

_NUMERIC_VALUES = " UNION ALL ".join(
    f"SELECT sample_id, project_name, '{name}' AS column_name, {name}::DOUBLE AS value FROM {ARCHIVE}"
    for name in IDS + MEASURES
)
_FINITE_VALUES = f"(SELECT * FROM ({_NUMERIC_VALUES}) WHERE isfinite(value))"
_OUTLIER_SIDE = """CASE WHEN value < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
                WHEN value > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END"""
_VALUES_WITH_OUTLIER_SIDE = f"""(
    SELECT *, {_OUTLIER_SIDE} AS side
    FROM {_FINITE_VALUES} JOIN (
        SELECT project_name, column_name,
               quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
        FROM {_FINITE_VALUES} GROUP BY ALL
    ) USING (project_name, column_name))"""

EXAMPLE_SEARCH_RESULTS = f"""
WITH samples AS (SELECT *, coalesce(cancer_detected = 'Yes', false) AS cancer_detected_bool FROM {ARCHIVE}),
matches AS (
    SELECT 'strong_positive' AS search_name, * FROM samples WHERE detection_value > 0.5 AND cancer_detected_bool
    UNION ALL SELECT 'doubtful_negative', * FROM samples
              WHERE NOT cancer_detected_bool AND (sample_status = 'Failed' OR sample_quality < 0.2)
    UNION ALL SELECT 'above_scale', * FROM samples WHERE detection_value > 1
)
SELECT search_name, if(sample_id IS NULL, 'no_match', 'match') AS outcome,
       sample_id, detection_value, cancer_detected_bool
FROM (VALUES ('strong_positive'), ('doubtful_negative'), ('above_scale')) AS searches(search_name)
LEFT JOIN matches USING (search_name)
UNION ALL SELECT 'misspelt', 'error', NULL, NULL, NULL
"""

DETECTION_RATES = """
WITH called AS (
    SELECT *, (cancer_detected = 'Yes')::INTEGER AS positive
    FROM sample_archive WHERE sample_status = 'Finished' AND cancer_detected IN ('Yes', 'No')
)
SELECT * FROM (
    SELECT disease_name, type, count(*) AS samples, count(DISTINCT subject_id) AS subjects,
           sum(positive)::BIGINT AS positive_samples, sum(positive) / count(*) * 100 AS positive_pct
    FROM called GROUP BY ALL
) JOIN (
    SELECT disease_name, sum(positive) / count(*) * 100 AS disease_positive_pct FROM called GROUP BY ALL
) USING (disease_name)
"""

POSITIVE_SAMPLES_IN_RANGE = f"""
SELECT *, true AS cancer_detected_bool FROM {ARCHIVE}
WHERE detection_value > 0.2 AND detection_value < 1 AND cancer_detected = 'Yes'
"""

CONTAMINATED_SAMPLES = f"""
SELECT sample_id, project_code, sample_status, fail_reason FROM sample_archive
WHERE contains(translate(fail_reason, '{ascii_uppercase}', '{ascii_lowercase}'), 'contamination')
"""

LOW_QUALITY_SAMPLES = f"""
SELECT sample_id, subject_id, {COHORT_KEY_COLUMNS}, type, sample_status, sample_quality, {THRESHOLD}
FROM {ARCHIVE} WHERE sample_quality < {THRESHOLD}
"""

LATEST_SAMPLES = f"""
SELECT row_number() OVER (ORDER BY run_date DESC NULLS LAST, sample_id)::INTEGER AS position, *
FROM (
    SELECT sample_id, {RUN_DATE} AS run_date, date_of_run, subject_id, project_code, sample_status FROM sample_archive
)
ORDER BY position LIMIT 5
"""

FIRST_SAMPLES = f"SELECT * FROM {ARCHIVE} ORDER BY sample_id LIMIT 10"

RELOADED_RELEASES = f"""
SELECT 'release.parquet' AS file_name, sample_id, detection_value, fail_reason, project_name, project_manager_name
FROM {ARCHIVE}
UNION ALL
SELECT 'release.v2.CSV', sample_id, detection_value,
       {missing_to_null("fail_reason")}, {missing_to_null("project_name")}, {missing_to_null("project_manager_name")}
FROM {ARCHIVE}
"""

_INPUTS = dict(zip(INPUT_TABLES, INPUT_LAYOUTS))

INPUT_MISSING_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS dataset, '{name}' AS column_name, count(*) - count({name}) AS missing_count,
               (count(*) - count({name})) / count(*) * 100 AS missing_pct
        FROM {cells(table, layout)} HAVING missing_count > 0"""
    for table, layout in _INPUTS.items()
    for name in layout.columns
)

INPUT_DUPLICATES = " UNION ALL ".join(f"""SELECT '{table}' AS dataset,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {cells(table, layout)})) AS duplicate_rows
        FROM {table}""" for table, layout in _INPUTS.items())

_FAILING_ROWS = [
    *(
        (name, "not_null", f"{name} IS NULL")
        for name in (*IDS, *COHORT_KEY, "type", *COHORT_NAMES[:-1])
    ),
    *((name, "greater_than", f"{name} < 1") for name in IDS),
    *((name, "in_range", f"{number(name)} NOT BETWEEN 0 AND 1") for name in READINGS),
    (THRESHOLD, "not_null", f"{number(THRESHOLD)} IS NULL"),
    ("cancer_detected", "isin", "cancer_detected NOT IN ('Yes', 'No')"),
    (
        "sample_status",
        "isin",
        "sample_status NOT IN ('Finished', 'Running', 'Failed', 'Unknown')",
    ),
]
INPUT_CHECK_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS dataset, '{name}' AS column_name, '{check}' AS check_name,
               count(*) AS checked_rows, count(*) FILTER ({failure_condition}) AS failed_rows
        FROM {cells(table, layout)}"""
    for table, layout in _INPUTS.items()
    for name, check, failure_condition in _FAILING_ROWS
    if name in layout.columns
)

MISSING_VALUES_BY_PROJECT = " UNION ALL ".join(
    f"""SELECT project_code, '{name}' AS column_name, count(*) - count({name}) AS missing_count,
               (count(*) - count({name})) / count(*) * 100 AS missing_pct
        FROM {ARCHIVE} GROUP BY project_code HAVING missing_count > 0"""
    for name in MERGED_CONTRACT.columns
)


def _histogram_sql(source_sql: str) -> str:
    return f"""
WITH extents AS (
    SELECT column_name,
           min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM {source_sql} GROUP BY ALL
),
bins AS (
    SELECT column_name, bin::INTEGER AS bin, low + bin * ((high - low) / 10) AS bin_start,
           if(bin = 9, high, low + (bin + 1) * ((high - low) / 10)) AS bin_end
    FROM (SELECT *, unnest(range(10)) AS bin FROM extents)
)
SELECT bins.*, count(*) FILTER (value >= bin_start AND (value < bin_end OR bin = 9)) AS row_count
FROM bins JOIN {source_sql} USING (column_name) GROUP BY ALL
"""


HISTOGRAMS = _histogram_sql(_FINITE_VALUES)

VALUE_COUNTS = f"""
SELECT column_name, column_value, count(*) AS row_count
FROM sample_archive UNPIVOT (
    column_value FOR column_name IN ({", ".join(name for name in MERGED_CONTRACT.columns if name not in IDS + MEASURES)})
)
GROUP BY ALL
"""

NUMERIC_COLUMN_STATS = f"""
SELECT column_name, count(value) AS value_count, count(sample_id) - count(value) AS skipped_count,
       avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM (SELECT unnest({list(IDS + MEASURES)}) AS column_name)
LEFT JOIN (SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM ({_NUMERIC_VALUES})) USING (column_name)
GROUP BY ALL
"""

BOXPLOTS = f"""
SELECT project_name, count(*) AS value_count, q1, median, q3,
       min(value) FILTER (side IS NULL) AS whisker_low, max(value) FILTER (side IS NULL) AS whisker_high,
       count(side) AS outlier_count
FROM {_VALUES_WITH_OUTLIER_SIDE} WHERE column_name = 'detection_value' GROUP BY ALL
"""

EXTREME_VALUES = f"""
SELECT sample_id, column_name, project_name, value AS measured_value, side
FROM {_VALUES_WITH_OUTLIER_SIDE} WHERE column_name IN ('detection_value', 'sample_quality') AND side IS NOT NULL
"""

_FEED_NUMERIC_VALUES = """(
    FROM (
        SELECT message_id::DOUBLE AS message_id, sample_id::DOUBLE AS sample_id, subject_id::DOUBLE AS subject_id,
               epoch_us(reported_at) / 1e6 AS reported_at, epoch_us(received_at) / 1e6 AS received_at
        FROM registration_feed
    ) UNPIVOT (value FOR column_name IN (message_id, sample_id, subject_id, reported_at, received_at)))"""
_FEED_TEXT_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {missing_to_null(name)} AS column_value FROM registration_feed"
    for name in (*COHORT_KEY, "type")
)

ALL_COLUMN_HISTOGRAMS = f"""
SELECT dataset, column_name, bin, column_value, bin_start, bin_end, row_count FROM (
    SELECT 'sample_archive' AS dataset, * FROM ({HISTOGRAMS})
    UNION ALL BY NAME SELECT 'sample_archive' AS dataset, * FROM ({VALUE_COUNTS})
    UNION ALL BY NAME SELECT 'registration_feed' AS dataset, * FROM ({_histogram_sql(_FEED_NUMERIC_VALUES)})
    UNION ALL BY NAME SELECT 'registration_feed' AS dataset, *, count(*) AS row_count FROM ({_FEED_TEXT_VALUES})
        WHERE column_value IS NOT NULL GROUP BY ALL
)
"""
