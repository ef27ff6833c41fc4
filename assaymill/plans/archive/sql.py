"""DuckDB SQL equivalents of the maintenance jobs for the published table."""

from assaymill.functions.sql import number
from assaymill.plans.batch.sql import BATCH_CTES, JOIN_CTES
from assaymill.plans.sql import (
    ARCHIVE,
    IS_INVALID_ROW,
    COHORT_KEY_COLUMNS,
    COHORT_NAME_COLUMNS,
    REPAIRED_STATUS,
    RUN_DATE,
    SUMMARY_METRICS,
    SUMMARY_GROUP,
    extracted,
    non_null_keys_sql,
)
from assaymill.study import COHORTS, COHORT_NAMES, MERGED_CONTRACT

UPSERTED_ARCHIVE = f"""
WITH {BATCH_CTES}
SELECT * FROM published UNION ALL SELECT * FROM {ARCHIVE} ANTI JOIN published USING (sample_id)
"""

UPSERTED_SUMMARY = f"SELECT {SUMMARY_GROUP}, {SUMMARY_METRICS} FROM ({UPSERTED_ARCHIVE}) GROUP BY {SUMMARY_GROUP}"

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN published.{name} IS DISTINCT FROM earlier.{name} THEN '{name}' END"
    for name in sorted(MERGED_CONTRACT.columns)
)
RELEASE_CHANGES = f"""
WITH {BATCH_CTES},
compared AS (
    SELECT sample_id, earlier.sample_id IS NULL AS is_new, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS differing
    FROM published LEFT JOIN {ARCHIVE} AS earlier USING (sample_id)
)
SELECT sample_id,
       CASE WHEN is_new THEN 'new' WHEN differing = '' THEN 'unchanged' ELSE 'changed' END AS change_kind,
       CASE WHEN change_kind = 'changed' THEN differing END AS changed_columns
FROM compared
"""

AMENDED_CATALOG = f"""
WITH newest AS (
    SELECT {", ".join(COHORTS.columns)}, amendment_id FROM {non_null_keys_sql("cohort_amendments", COHORTS)}
    QUALIFY row_number() OVER (PARTITION BY {COHORT_KEY_COLUMNS} ORDER BY amended_at DESC NULLS LAST, amendment_id DESC) = 1
)
SELECT * FROM newest
UNION ALL SELECT *, NULL FROM {extracted("project_cohorts", COHORTS)} ANTI JOIN newest USING ({COHORT_KEY_COLUMNS})
"""

RESTATED_SAMPLES = f"""
WITH entries AS (SELECT * FROM ({AMENDED_CATALOG}) QUALIFY count(*) OVER (PARTITION BY {COHORT_KEY_COLUMNS}) = 1)
SELECT sample_id, {COHORT_KEY_COLUMNS}, {", ".join(f"entries.{name}" for name in COHORT_NAMES)}
FROM sample_archive AS samples JOIN entries USING ({COHORT_KEY_COLUMNS})
WHERE {" AND ".join(f"entries.{name} IS NOT NULL" for name in COHORT_NAMES if name != "project_manager_name")}
  AND ({" OR ".join(f"entries.{name} IS DISTINCT FROM samples.{name}" for name in COHORT_NAMES)})
"""

REPLAYED_ORPHANS = f"""
WITH {JOIN_CTES},
replayed AS (
    SELECT *,
           CASE WHEN count(*) OVER (PARTITION BY sample_id) > 1 THEN 'repeated_key'
                WHEN project_name IS NULL THEN 'still_orphan'
                WHEN {IS_INVALID_ROW} THEN 'broken_rule'
                ELSE 'recovered' END AS outcome
    FROM (SELECT * EXCLUDE ({COHORT_NAME_COLUMNS}) FROM orphans) LEFT JOIN ({AMENDED_CATALOG}) USING ({COHORT_KEY_COLUMNS})
)
SELECT sample_id, outcome, project_name, study_cohort_name,
       {REPAIRED_STATUS} AS sample_status, {number("detection_value")} AS detection_value
FROM replayed WHERE outcome = 'recovered'
UNION SELECT sample_id, outcome, NULL, NULL, NULL, NULL FROM replayed WHERE outcome != 'recovered'
"""

EXPORTED_FOLDERS = f"""
SELECT project_code, coalesce(year({RUN_DATE}), 0)::INTEGER AS run_year,
       count(*) AS samples, count(DISTINCT subject_id) AS subjects,
       min(sample_id) AS first_sample_id, max(sample_id) AS last_sample_id
FROM sample_archive GROUP BY ALL
"""
