"""DuckDB SQL equivalents of the recurring reports."""

from assaymill.functions.sql import lower_case, strip_whitespace
from assaymill.plans.analysis.sql import EXTREME_VALUES
from assaymill.plans.batch.sql import BATCH_CTES, JOIN_CTES
from assaymill.plans.sql import (
    ARCHIVE,
    COHORT_KEY_COLUMNS,
    RUN_DATE,
    SUMMARY_METRICS,
    cells,
)
from assaymill.study import REGISTRATIONS, THRESHOLD

_DATED_ARCHIVE = f"(SELECT *, {RUN_DATE} AS run_date FROM {ARCHIVE})"

SUMMARY_ROLLUP = f"""
SELECT 'cohort' AS summary_level, {COHORT_KEY_COLUMNS}, {SUMMARY_METRICS} FROM {ARCHIVE} GROUP BY ALL
UNION ALL SELECT 'study', project_code, study_code, NULL, {SUMMARY_METRICS} FROM {ARCHIVE} GROUP BY ALL
UNION ALL SELECT 'project', project_code, NULL, NULL, {SUMMARY_METRICS} FROM {ARCHIVE} GROUP BY ALL
UNION ALL SELECT 'total', NULL, NULL, NULL, {SUMMARY_METRICS} FROM {ARCHIVE} HAVING count(*) > 0
"""

COHORT_COMPLETION = f"""
WITH {JOIN_CTES}
SELECT {COHORT_KEY_COLUMNS}, count(DISTINCT subject_id) AS subjects, count(DISTINCT subjects.sample_id) AS registered_samples,
       count(DISTINCT results.sample_id) AS samples_with_result,
       count(DISTINCT results.sample_id) FILTER (sample_status = 'Finished') AS finished_samples
FROM cohorts LEFT JOIN subjects USING ({COHORT_KEY_COLUMNS}) LEFT JOIN results USING (sample_id)
GROUP BY {COHORT_KEY_COLUMNS}
"""

COHORT_QUALITY = f"""
SELECT {COHORT_KEY_COLUMNS}, count(*) AS samples, count(*) FILTER (is_failed) AS failed, count(*) FILTER (is_low) AS low_quality,
       count(*) FILTER (is_blank) AS finished_without_value, count(*) FILTER (is_extreme) AS extreme,
       count(*) FILTER (is_failed OR is_low OR is_blank OR is_extreme) AS needs_review
FROM (
    SELECT {COHORT_KEY_COLUMNS}, sample_status = 'Failed' AS is_failed, sample_quality < {THRESHOLD} AS is_low,
           sample_status = 'Finished' AND detection_value IS NULL AS is_blank,
           sample_id IN (SELECT sample_id FROM ({EXTREME_VALUES})) AS is_extreme
    FROM {ARCHIVE}
)
GROUP BY ALL
"""

TOP_FAIL_REASONS = f"""
WITH reasons AS (
    SELECT project_code, {lower_case(strip_whitespace("fail_reason"))} AS reason, count(*) AS failed_samples
    FROM sample_archive WHERE sample_status = 'Failed' GROUP BY ALL
),
shares AS (
    SELECT *, failed_samples / sum(failed_samples) OVER (PARTITION BY project_code) * 100 AS failed_pct FROM reasons
)
SELECT project_code,
       row_number() OVER (PARTITION BY project_code ORDER BY failed_samples DESC, reason)::INTEGER AS position,
       reason, failed_samples, failed_pct
FROM shares WHERE reason != '' QUALIFY position <= 3
"""

MONTHLY_RUNS = f"""
SELECT *, sum(samples) OVER (PARTITION BY project_code ORDER BY run_month)::BIGINT AS samples_to_date
FROM (
    SELECT project_code, date_trunc('month', run_date)::DATE AS run_month, count(*) AS samples,
           count(*) FILTER (sample_status = 'Finished') / count(*) * 100 AS finished_pct,
           avg(sample_quality) FILTER (isfinite(sample_quality)) AS mean_quality
    FROM {_DATED_ARCHIVE} WHERE run_date IS NOT NULL GROUP BY ALL
)
"""

LATEST_SAMPLE_PER_SUBJECT = f"""
SELECT subject_id, count(*) OVER subject AS samples,
       count(*) FILTER (cancer_detected = 'Yes') OVER subject AS positive_samples,
       sample_id AS latest_sample_id, run_date AS latest_run_date,
       sample_status AS latest_status, cancer_detected AS latest_cancer_detected
FROM {_DATED_ARCHIVE}
WINDOW subject AS (PARTITION BY subject_id)
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY run_date DESC NULLS LAST, sample_id) = 1
"""

DETECTION_CHANGES = f"""
SELECT sample_id, subject_id, run_date, cancer_detected, lag(sample_id) OVER history AS previous_sample_id,
       (run_date - lag(run_date) OVER history)::INTEGER AS days_between
FROM {_DATED_ARCHIVE}
WHERE sample_status = 'Finished' AND cancer_detected IN ('Yes', 'No') AND run_date IS NOT NULL
WINDOW history AS (PARTITION BY subject_id ORDER BY run_date, sample_id)
QUALIFY cancer_detected != lag(cancer_detected) OVER history
"""

PROJECT_OVERLAPS = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY project_code) AS subjects
    FROM (
        SELECT project_code, subject_id FROM sample_archive
        UNION SELECT project_code, subject_id FROM {cells("subject_samples", REGISTRATIONS)}
    )
    WHERE subject_id >= 1 AND project_code IS NOT NULL
)
SELECT a.project_code AS project_a, b.project_code AS project_b, count(*) AS shared_subjects,
       a.subjects AS subjects_a, b.subjects AS subjects_b
FROM members AS a JOIN members AS b ON a.subject_id = b.subject_id AND a.project_code < b.project_code
GROUP BY ALL
"""

DETECTION_DRIFT = f"""
WITH {BATCH_CTES},
pooled AS (
    SELECT project_code, detection_value, 1 AS is_archived, 0 AS is_current FROM {ARCHIVE}
    UNION ALL SELECT project_code, detection_value, 0, 1 FROM published
),
gaps AS (
    SELECT *, abs(sum(is_archived) OVER up_to / sum(is_archived) OVER project
                  - sum(is_current) OVER up_to / sum(is_current) OVER project) AS gap
    FROM pooled WHERE isfinite(detection_value)
    WINDOW project AS (PARTITION BY project_code), up_to AS (PARTITION BY project_code ORDER BY detection_value)
)
SELECT project_code, sum(is_archived)::BIGINT AS archive_count, sum(is_current)::BIGINT AS current_count,
       avg(detection_value) FILTER (is_archived = 1) AS archive_mean,
       avg(detection_value) FILTER (is_current = 1) AS current_mean, max(gap) AS max_gap
FROM gaps GROUP BY project_code HAVING archive_count > 0 AND current_count > 0
"""

CUTOFF_CURVE = f"""
WITH counted AS (
    SELECT DISTINCT detection_value AS cutoff,
           count(*) FILTER (cancer_detected = 'Yes') OVER from_top AS true_positives,
           count(*) FILTER (cancer_detected = 'No') OVER from_top AS false_positives,
           count(*) FILTER (cancer_detected = 'Yes') OVER () AS positives,
           count(*) FILTER (cancer_detected = 'No') OVER () AS negatives
    FROM {ARCHIVE} WHERE isfinite(detection_value) AND cancer_detected IN ('Yes', 'No')
    WINDOW from_top AS (ORDER BY detection_value DESC)
)
SELECT cutoff, true_positives, false_positives, true_positives / nullif(positives, 0) AS sensitivity,
       (negatives - false_positives) / nullif(negatives, 0) AS specificity
FROM counted
"""
