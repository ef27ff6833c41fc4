"""DuckDB reference queries for the expected output of the streaming jobs once all messages have arrived."""

from assaymill.functions.sql import number
from assaymill.plans.sql import (
    IS_INVALID_RESULT,
    COHORT_KEY_COLUMNS,
    REPAIRED_STATUS,
    SUMMARY_METRICS,
    SUMMARY_GROUP,
    VALID_STATUS,
    cells,
    non_null_keys_sql,
    latest_messages_sql,
    repaired_rows_sql,
)
from assaymill.study import COHORTS, MEASURES, REGISTRATIONS, RESULTS, THRESHOLD

_RESULT_COLUMNS = ", ".join(RESULTS.columns)
_CATALOG = non_null_keys_sql("project_cohorts", COHORTS)

ROUTED_REPORTS = f"""
WITH routed AS (
    SELECT DISTINCT reported_at, {_RESULT_COLUMNS},
           CASE WHEN sample_id IS NULL THEN 'no_sample_id'
                WHEN {IS_INVALID_RESULT} THEN 'broken_rule'
                WHEN NOT {VALID_STATUS} THEN 'status_repaired'
                ELSE 'clean' END AS route
    FROM {cells("result_feed", RESULTS)}
)
SELECT sample_id, reported_at, route, sample_status, detection_value, sample_quality FROM {repaired_rows_sql("routed")}
"""

LATEST_RESULTS = f"SELECT {_RESULT_COLUMNS}, message_id FROM {repaired_rows_sql(latest_messages_sql('result_feed', RESULTS))}"

_HAS_JUNK = " OR ".join(
    f"{name} IS NOT NULL AND {number(name)} IS NULL" for name in MEASURES
)
DAILY_QUALITY = f"""
SELECT coalesce(reported_at, received_at)::DATE AS report_day, count(*) AS messages,
       count(*) FILTER (NOT {VALID_STATUS}) AS invalid_status,
       count(*) FILTER ({_HAS_JUNK}) AS junk_measures,
       count(*) FILTER ({number("sample_quality")} < {number(THRESHOLD)}) AS low_quality,
       count(*) FILTER (received_at > reported_at + INTERVAL 24 HOURS) AS late_messages
FROM {cells("result_feed", RESULTS)} GROUP BY ALL
"""

RUN_TURNAROUND = """
WITH starts AS (
    SELECT sample_id, min(reported_at) AS started_at FROM result_feed
    WHERE sample_id IS NOT NULL AND reported_at IS NOT NULL AND sample_status = 'Running' GROUP BY ALL
),
endings AS (SELECT * FROM result_feed WHERE sample_status IN ('Finished', 'Failed'))
SELECT starts.sample_id, started_at, coalesce(sample_status, 'Running') AS outcome,
       (epoch_us(reported_at) - epoch_us(started_at)) // 1000000 AS turnaround_seconds
FROM starts LEFT JOIN endings ON endings.sample_id = starts.sample_id AND reported_at >= started_at
QUALIFY row_number() OVER (PARTITION BY starts.sample_id ORDER BY reported_at, message_id) = 1
"""

REGISTRATION_CONFLICTS = f"""
SELECT sample_id, count(*) AS versions, count(DISTINCT subject_id) AS subjects,
       list_sort(list(first_arrival))[2] AS conflict_at
FROM (
    SELECT {", ".join(REGISTRATIONS.columns)}, min(received_at) AS first_arrival
    FROM {non_null_keys_sql("registration_feed", REGISTRATIONS)} GROUP BY ALL
)
GROUP BY sample_id HAVING count(*) > 1
"""

MESSAGE_PAIRS = f"""
SELECT result.message_id AS result_message_id, registration.message_id AS registration_message_id,
       sample_id, subject_id, {COHORT_KEY_COLUMNS}, {REPAIRED_STATUS} AS sample_status, project_name
FROM {non_null_keys_sql("result_feed", RESULTS)} AS result
JOIN {non_null_keys_sql("registration_feed", REGISTRATIONS)} AS registration USING (sample_id)
LEFT JOIN (SELECT {COHORT_KEY_COLUMNS}, min(project_name) AS project_name FROM {_CATALOG} GROUP BY ALL) USING ({COHORT_KEY_COLUMNS})
WHERE abs(epoch_us(result.received_at) - epoch_us(registration.received_at)) <= 168 * 3600 * 1000000::BIGINT
"""

LIVE_COHORT_SUMMARY = f"""
SELECT {SUMMARY_GROUP}, {SUMMARY_METRICS}
FROM {repaired_rows_sql(latest_messages_sql("result_feed", RESULTS))}
JOIN {latest_messages_sql("registration_feed", REGISTRATIONS)} USING (sample_id)
JOIN (SELECT DISTINCT {SUMMARY_GROUP} FROM {_CATALOG}) USING ({COHORT_KEY_COLUMNS})
WHERE project_name IS NOT NULL AND study_name IS NOT NULL AND study_cohort_name IS NOT NULL
GROUP BY {SUMMARY_GROUP}
"""
