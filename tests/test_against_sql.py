"""Compare every batch query that can be expressed in SQL with its reference SQL run in DuckDB."""

from assaymill.plans.analysis import profiles, searches
from assaymill.plans.analysis import sql as analysis_sql
from assaymill.plans.archive import catalog, export, releases
from assaymill.plans.archive import sql as archive_sql
from assaymill.plans.batch import audits, job, steps, summary
from assaymill.plans.batch import gates as batch_gates
from assaymill.plans.batch import sql as batch_sql
from assaymill.plans.feeds import merge
from assaymill.plans.feeds import gates as feed_gates
from assaymill.plans.feeds import sql as feed_sql
from assaymill.plans.reports import assay, cohorts, subjects
from assaymill.plans.reports import sql as report_sql
from tests.comparing import assert_matches_sql, parametrize_queries, parametrize_tables

INPUT_SQL_QUERIES = {
    job.study_batch_run: batch_sql.PUBLISHED_SAMPLES,
    batch_gates.merged_samples: batch_sql.PUBLISHED_SAMPLES,
    steps.extracted_registrations: batch_sql.EXTRACTED_REGISTRATIONS,
    steps.typed_results: batch_sql.TYPED_RESULTS,
    steps.paired_samples: batch_sql.PAIRED_SAMPLES,
    steps.joined_samples: batch_sql.JOINED_SAMPLES,
    steps.cleaned_samples: batch_sql.CLEANED_SAMPLES,
    summary.cohort_summary: batch_sql.COHORT_SUMMARY,
    audits.orphan_samples: batch_sql.ORPHAN_SAMPLES,
    audits.invalid_status_samples: batch_sql.INVALID_STATUS_SAMPLES,
    audits.stage_row_counts: batch_sql.STAGE_ROW_COUNTS,
    audits.unmatched_samples: batch_sql.UNMATCHED_SAMPLES,
    audits.numeric_coercion_audit: batch_sql.LOST_MEASURE_VALUES,
    audits.duplicate_result_rows: batch_sql.DUPLICATE_RESULT_ROWS,
    audits.status_repair_audit: batch_sql.STATUS_REPAIRS,
    audits.unidentified_row_audit: batch_sql.MISSING_KEY_ROWS,
    profiles.input_null_profile: analysis_sql.INPUT_MISSING_VALUES,
    profiles.input_duplicate_counts: analysis_sql.INPUT_DUPLICATES,
    profiles.input_check_counts: analysis_sql.INPUT_CHECK_COUNTS,
    feed_gates.join_key_violations: feed_sql.JOIN_KEY_VIOLATIONS,
    feed_gates.contract_failure_cases: feed_sql.CONTRACT_FAILURE_CASES,
    merge.feed_quarantine_run: feed_sql.FEED_SAMPLE_OUTCOMES,
    merge.late_result_backfill: feed_sql.LATE_SAMPLES,
    releases.release_changes: archive_sql.RELEASE_CHANGES,
    releases.archive_upsert: archive_sql.UPSERTED_ARCHIVE,
    releases.summary_incremental_refresh: archive_sql.UPSERTED_SUMMARY,
    catalog.cohort_catalog_merge: archive_sql.AMENDED_CATALOG,
    catalog.archive_name_restatement: archive_sql.RESTATED_SAMPLES,
    catalog.orphan_recovery: archive_sql.REPLAYED_ORPHANS,
    cohorts.cohort_completion: report_sql.COHORT_COMPLETION,
    subjects.project_subject_overlap: report_sql.PROJECT_OVERLAPS,
    assay.detection_drift: report_sql.DETECTION_DRIFT,
}

ARCHIVE_SQL_QUERIES = {
    searches.load_by_extension: analysis_sql.RELOADED_RELEASES,
    searches.dataset_search: analysis_sql.EXAMPLE_SEARCH_RESULTS,
    searches.adhoc_sql_detection_rates: analysis_sql.DETECTION_RATES,
    searches.positive_range_search: analysis_sql.POSITIVE_SAMPLES_IN_RANGE,
    searches.keyword_search: analysis_sql.CONTAMINATED_SAMPLES,
    searches.low_quality_samples: analysis_sql.LOW_QUALITY_SAMPLES,
    searches.latest_samples: analysis_sql.LATEST_SAMPLES,
    searches.dataset_preview: analysis_sql.FIRST_SAMPLES,
    profiles.project_null_profile: analysis_sql.MISSING_VALUES_BY_PROJECT,
    profiles.column_histograms: analysis_sql.HISTOGRAMS,
    profiles.histogram_any_column: analysis_sql.ALL_COLUMN_HISTOGRAMS,
    profiles.value_counts: analysis_sql.VALUE_COUNTS,
    profiles.numeric_column_stats: analysis_sql.NUMERIC_COLUMN_STATS,
    profiles.boxplot_stats: analysis_sql.BOXPLOTS,
    profiles.extreme_values: analysis_sql.EXTREME_VALUES,
    cohorts.summary_rollup: report_sql.SUMMARY_ROLLUP,
    cohorts.cohort_quality_report: report_sql.COHORT_QUALITY,
    cohorts.top_fail_reasons: report_sql.TOP_FAIL_REASONS,
    cohorts.monthly_run_trend: report_sql.MONTHLY_RUNS,
    subjects.subject_latest_sample: report_sql.LATEST_SAMPLE_PER_SUBJECT,
    subjects.subject_detection_changes: report_sql.DETECTION_CHANGES,
    assay.detection_cutoff_curve: report_sql.CUTOFF_CURVE,
    export.archive_project_export: archive_sql.EXPORTED_FOLDERS,
}


@parametrize_tables("lab", "awkward", "conflicting", "empty")
@parametrize_queries(INPUT_SQL_QUERIES)
def test_input_query_matches_sql(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables), statement, tables)


@parametrize_queries(
    {
        query: INPUT_SQL_QUERIES[query]
        for query in (steps.joined_samples, audits.orphan_samples)
    }
)
def test_salted_join_returns_all_pairs_for_duplicate_keys(
    spark, conflicting, large_table_strategies, query, statement
):
    assert_matches_sql(query(spark, conflicting), statement, conflicting)


@parametrize_tables("lab", "awkward", "empty")
@parametrize_queries(ARCHIVE_SQL_QUERIES)
def test_archive_query_matches_sql(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables), statement, tables)
