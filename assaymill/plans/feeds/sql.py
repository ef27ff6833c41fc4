"""DuckDB SQL equivalents of the batch jobs that read the feeds."""

from assaymill.functions.sql import number
from assaymill.plans.batch.sql import JOIN_CTES
from assaymill.plans.sql import (
    IS_INVALID_ROW,
    COHORT_KEY_COLUMNS,
    MERGED_COLUMNS,
    REPAIRED_STATUS,
    extracted,
    non_null_keys_sql,
    latest_messages_sql,
    repaired_rows_sql,
)
from assaymill.study import COHORTS, REGISTRATIONS, RESULTS, THRESHOLD

_COUNTED_CATALOG = f"""(
    SELECT *, count(*) OVER (PARTITION BY {COHORT_KEY_COLUMNS}) AS cohort_rows FROM {extracted("project_cohorts", COHORTS)})"""

JOIN_KEY_VIOLATIONS = f"""
SELECT 'cohorts' AS input_name, NULL::BIGINT AS sample_id, {COHORT_KEY_COLUMNS}, count(*) AS versions
FROM ({extracted("project_cohorts", COHORTS)} UNION {extracted("cohort_amendments", COHORTS)})
GROUP BY {COHORT_KEY_COLUMNS} HAVING count(*) > 1
UNION ALL
SELECT 'subjects', sample_id, NULL, NULL, NULL, count(*)
FROM ({extracted("subject_samples", REGISTRATIONS)} UNION {extracted("registration_feed", REGISTRATIONS)})
GROUP BY sample_id HAVING count(*) > 1
UNION ALL
SELECT 'results', sample_id, NULL, NULL, NULL, count(*)
FROM ({extracted("sample_run_results", RESULTS)} UNION {extracted("result_feed", RESULTS)})
GROUP BY sample_id HAVING count(*) > 1
"""

CONTRACT_FAILURE_CASES = f"""
WITH pairings AS (
    SELECT *
    FROM {non_null_keys_sql("result_feed", RESULTS)}
    JOIN {extracted("registration_feed", REGISTRATIONS)} USING (sample_id)
    JOIN {extracted("project_cohorts", COHORTS)} USING ({COHORT_KEY_COLUMNS})
    WHERE project_name IS NOT NULL
)
SELECT sample_id, 'sample_id' AS column_name, 'greater_than' AS check_name, sample_id::VARCHAR AS failure_case
FROM pairings WHERE sample_id < 1
UNION SELECT sample_id, 'subject_id', 'greater_than', subject_id::VARCHAR FROM pairings WHERE subject_id < 1
UNION SELECT sample_id, 'cancer_detected', 'isin', cancer_detected
      FROM pairings WHERE cancer_detected NOT IN ('Yes', 'No')
UNION SELECT sample_id, 'detection_value', 'in_range', detection_value
      FROM pairings WHERE {number("detection_value")} NOT BETWEEN 0 AND 1
UNION SELECT sample_id, 'sample_quality', 'in_range', sample_quality
      FROM pairings WHERE {number("sample_quality")} NOT BETWEEN 0 AND 1
UNION SELECT sample_id, '{THRESHOLD}', 'not_null', NULL FROM pairings WHERE {number(THRESHOLD)} IS NULL
UNION SELECT sample_id, 'type', 'not_null', NULL FROM pairings WHERE type IS NULL
UNION SELECT sample_id, 'study_name', 'not_null', NULL FROM pairings WHERE study_name IS NULL
UNION SELECT sample_id, 'study_cohort_name', 'not_null', NULL FROM pairings WHERE study_cohort_name IS NULL
UNION SELECT sample_id, 'disease_name', 'not_null', NULL FROM pairings WHERE disease_name IS NULL
"""

FEED_SAMPLE_OUTCOMES = f"""
WITH triaged AS (
    SELECT DISTINCT sample_id, sample_status, detection_value,
           CASE WHEN registration.message_id IS NULL THEN 'no_registration'
                WHEN result.message_id IS NULL THEN 'no_result'
                WHEN cohort_rows > 1 THEN 'ambiguous_cohort'
                WHEN project_name IS NULL THEN 'orphan'
                WHEN {IS_INVALID_ROW} THEN 'broken_rule'
                ELSE 'published' END AS outcome
    FROM {latest_messages_sql("result_feed", RESULTS)} AS result
    FULL JOIN {latest_messages_sql("registration_feed", REGISTRATIONS)} AS registration USING (sample_id)
    LEFT JOIN {_COUNTED_CATALOG} USING ({COHORT_KEY_COLUMNS})
)
SELECT sample_id, outcome,
       CASE WHEN outcome = 'published' THEN {REPAIRED_STATUS} END AS sample_status,
       CASE WHEN outcome = 'published' THEN {number("detection_value")} END AS detection_value
FROM triaged
"""

LATE_SAMPLES = f"""
WITH {JOIN_CTES},
completed AS (
    SELECT {MERGED_COLUMNS}
    FROM (SELECT * FROM subjects QUALIFY count(*) OVER (PARTITION BY sample_id) = 1)
    JOIN {latest_messages_sql("result_feed", RESULTS)} USING (sample_id)
    JOIN {_COUNTED_CATALOG} USING ({COHORT_KEY_COLUMNS})
    WHERE sample_id NOT IN (SELECT sample_id FROM results)
      AND cohort_rows = 1 AND project_name IS NOT NULL AND NOT {IS_INVALID_ROW}
)
SELECT * FROM {repaired_rows_sql("completed")}
"""
