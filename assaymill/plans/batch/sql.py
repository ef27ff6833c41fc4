"""DuckDB SQL equivalents of the batch job and its audit queries."""

from assaymill.functions.sql import number
from assaymill.plans.batch.inputs import INPUT_LAYOUTS, INPUT_TABLES
from assaymill.plans.sql import (
    IS_INVALID_ROW,
    COHORT_KEY_COLUMNS,
    MERGED_COLUMNS,
    SUMMARY_METRICS,
    SUMMARY_GROUP,
    VALID_STATUS,
    cells,
    extracted,
    repaired_rows_sql,
)
from assaymill.study import COHORTS, MEASURES, REGISTRATIONS, RESULTS, Layout

JOIN_CTES = f"""
cohorts AS {extracted("project_cohorts", COHORTS)},
subjects AS {extracted("subject_samples", REGISTRATIONS)},
results AS {extracted("sample_run_results", RESULTS)},
joined AS (SELECT {MERGED_COLUMNS} FROM results JOIN subjects USING (sample_id) LEFT JOIN cohorts USING ({COHORT_KEY_COLUMNS})),
orphans AS (SELECT * FROM joined WHERE project_name IS NULL),
cleaned AS (SELECT * FROM joined WHERE project_name IS NOT NULL)"""

BATCH_CTES = f"""{JOIN_CTES},
gate AS (
    SELECT NOT EXISTS (SELECT 1 FROM cohorts GROUP BY {COHORT_KEY_COLUMNS} HAVING count(*) > 1)
       AND NOT EXISTS (SELECT 1 FROM subjects GROUP BY sample_id HAVING count(*) > 1)
       AND NOT EXISTS (SELECT 1 FROM results GROUP BY sample_id HAVING count(*) > 1)
       AND NOT EXISTS (SELECT 1 FROM cleaned WHERE {IS_INVALID_ROW}) AS accepted
),
published AS (SELECT * FROM {repaired_rows_sql("cleaned")} WHERE (SELECT accepted FROM gate))"""

PUBLISHED_SAMPLES = f"WITH {BATCH_CTES} SELECT * FROM published"

EXTRACTED_REGISTRATIONS = f"WITH {JOIN_CTES} SELECT * FROM subjects"

TYPED_RESULTS = f"""
WITH {JOIN_CTES} SELECT * REPLACE ({", ".join(f"{number(name)} AS {name}" for name in MEASURES)}) FROM results
"""

PAIRED_SAMPLES = (
    f"WITH {JOIN_CTES} SELECT * FROM results JOIN subjects USING (sample_id)"
)

JOINED_SAMPLES = f"WITH {JOIN_CTES} SELECT * FROM joined"

CLEANED_SAMPLES = f"""
WITH {JOIN_CTES}, judged AS (SELECT *, {IS_INVALID_ROW} AS breaks_rule FROM cleaned) SELECT * FROM {repaired_rows_sql("judged")}
"""

COHORT_SUMMARY = f"""
WITH {JOIN_CTES}
SELECT {SUMMARY_GROUP}, {SUMMARY_METRICS}
FROM {repaired_rows_sql("cleaned")}
WHERE study_name IS NOT NULL AND study_cohort_name IS NOT NULL
GROUP BY {SUMMARY_GROUP}
"""

ORPHAN_SAMPLES = f"WITH {JOIN_CTES} SELECT * FROM orphans"

INVALID_STATUS_SAMPLES = (
    f"WITH {JOIN_CTES} SELECT * FROM cleaned WHERE NOT {VALID_STATUS}"
)

STAGE_ROW_COUNTS = f"""
WITH {JOIN_CTES}
SELECT 'cohorts_read' AS stage, count(*) AS row_count FROM project_cohorts
UNION ALL SELECT 'subjects_read', count(*) FROM subject_samples
UNION ALL SELECT 'results_read', count(*) FROM sample_run_results
UNION ALL SELECT 'cohorts_extracted', count(*) FROM cohorts
UNION ALL SELECT 'subjects_extracted', count(*) FROM subjects
UNION ALL SELECT 'results_extracted', count(*) FROM results
UNION ALL SELECT 'joined', count(*) FROM joined
UNION ALL SELECT 'orphans', count(*) FROM orphans
UNION ALL SELECT 'cleaned', count(*) FROM cleaned
UNION ALL SELECT 'invalid_status', count(*) FROM cleaned WHERE NOT {VALID_STATUS}
"""

UNMATCHED_SAMPLES = f"""
WITH {JOIN_CTES}
SELECT DISTINCT sample_id, 'no_result' AS reason FROM subjects ANTI JOIN results USING (sample_id)
UNION
SELECT sample_id,
       CASE WHEN sample_id IN (SELECT sample_id FROM subject_samples) THEN 'incomplete_registration'
            ELSE 'no_registration' END
FROM results ANTI JOIN subjects USING (sample_id)
"""

LOST_MEASURE_VALUES = f"""
SELECT column_name, raw_value, count(*) AS row_count, count(DISTINCT sample_id) AS sample_count
FROM {cells("sample_run_results", RESULTS)} UNPIVOT (raw_value FOR column_name IN ({", ".join(MEASURES)}))
WHERE {number("raw_value")} IS NULL
GROUP BY ALL
"""

STATUS_REPAIRS = f"""
WITH {JOIN_CTES}, spelt AS (SELECT sample_status AS raw_status, * FROM results)
SELECT raw_status, sample_status, count(*) AS row_count FROM {repaired_rows_sql("spelt")} GROUP BY ALL
"""


def _missing_key_rows_sql(table: str, layout: Layout) -> str:
    missing_col_exprs = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in sorted(layout.identifiers)
    )
    return f"""SELECT '{layout.name}' AS input_name, concat_ws(',', {missing_col_exprs}) AS missing_columns, count(*) AS row_count
               FROM {cells(table, layout)} WHERE missing_columns != '' GROUP BY ALL"""


MISSING_KEY_ROWS = " UNION ALL ".join(
    map(_missing_key_rows_sql, INPUT_TABLES, INPUT_LAYOUTS)
)

DUPLICATE_RESULT_ROWS = f"""
SELECT *, count(*) - 1 AS surplus_copies FROM {cells("sample_run_results", RESULTS)} GROUP BY ALL HAVING count(*) > 1
"""
