"""Tests for the jobs that process uploaded files, checked against a character-by-character reference parser."""

from collections import Counter

from pyspark.sql import functions as F

from assaymill.plans.deliveries import files
from assaymill.plans.deliveries.job import (
    accepted_table,
    delivery_batch_run,
    rejected_table,
    run_deliveries,
)
from assaymill.sources.uploads import parse_files
from assaymill.study import COHORTS, IDS, MEASURES, RESULTS
from tests.comparing import (
    assert_rows,
    parametrize_tables,
    get_executed_plan,
    read_stored_rows,
)
from tests.slow_uploads import validate_delivery, number, read_uploads, whole_id


@parametrize_tables("lab", "awkward")
def test_result_files_are_read_by_header_name(spark, tables, tmp_path):
    uploads = [upload for upload in read_uploads(tables) if upload.kind == "results"]
    parsers = {"sample_id": whole_id} | dict.fromkeys(MEASURES, number)
    expected = [
        (
            upload.file_id,
            record_no,
            *(
                parsers.get(name, lambda value: value)(row.get(name))
                for name in RESULTS.columns
            ),
        )
        for upload in uploads
        for record_no, row in enumerate(map(upload.by_name, upload.records), 1)
    ]
    assert_rows(files.csv_results_scan(spark, tables, str(tmp_path)), expected)
    quarantined_df = spark.read.parquet(
        str(tmp_path / "unreadable_files.parquet")
    ).select("file_id")
    assert_rows(
        quarantined_df, [(upload.file_id,) for upload in uploads if not upload.readable]
    )


@parametrize_tables("lab", "awkward")
def test_extract_counts(spark, tables):
    expected = [
        (
            (
                upload.file_id,
                True,
                len(upload.records),
                len(upload.distinct_records()),
                len(upload.kept_records()),
            )
            if upload.readable
            else (upload.file_id, False, None, None, None)
        )
        for upload in read_uploads(tables)
    ]
    assert_rows(files.csv_extract_counts(spark, tables), expected)


@parametrize_tables("lab", "awkward")
def test_type_inference(spark, tables):
    expected = [
        (
            upload.file_id,
            index + 1,
            field,
            upload.inferred_type(index),
            upload.column(index).count(None),
        )
        for upload in read_uploads(tables)
        for index, field in enumerate(upload.header)
    ]
    assert_rows(files.csv_type_inference(spark, tables), expected)


@parametrize_tables("lab", "awkward")
def test_header_normalization(spark, tables):
    header_counts = Counter(
        pair
        for upload in read_uploads(tables)
        for pair in set(zip(upload.header, upload.names))
    )
    assert_rows(
        files.header_normalization(spark, tables),
        [(*pair, count) for pair, count in header_counts.items()],
    )


@parametrize_tables("lab", "awkward")
def test_header_contract_check(spark, tables):
    expected = [
        (upload.file_id, *problem)
        for upload in read_uploads(tables)
        for problem in upload.header_problems()
    ]
    assert_rows(files.header_contract_check(spark, tables), expected)


@parametrize_tables("lab", "awkward")
def test_id_coercion_failures(spark, tables):
    expected = [
        (upload.file_id, record_no, name, row[name])
        for upload in read_uploads(tables)
        for record_no, row in enumerate(map(upload.by_name, upload.records), 1)
        for name in IDS
        if row.get(name) is not None and whole_id(row[name]) is None
    ]
    assert_rows(files.id_coercion_failures(spark, tables), expected)


@parametrize_tables("lab", "awkward", "conflicting", "empty")
def test_each_delivery_is_published_or_quarantined(spark, tables, tmp_path):
    uploads = read_uploads(tables)
    catalog = read_stored_rows(tables, "project_cohorts")
    store_path = str(tmp_path)
    expected = [
        (
            delivery_id,
            *validate_delivery(
                [upload for upload in uploads if upload.delivery_id == delivery_id],
                catalog,
            ),
        )
        for delivery_id in {upload.delivery_id for upload in uploads}
    ]
    assert_rows(delivery_batch_run(spark, tables, store_path), expected)
    published_counts_df = (
        accepted_table(spark, store_path).read().groupBy("delivery_id").count()
    )
    assert_rows(
        published_counts_df,
        [
            (delivery_id, row_count)
            for delivery_id, _, row_count in expected
            if row_count
        ],
    )
    assert_rows(
        rejected_table(spark, store_path).read(),
        [row[:2] for row in expected if row[1] != "accepted"],
    )


def test_rerun_overwrites_only_reprocessed_deliveries(spark, tmp_path):
    store_path = str(tmp_path)
    catalog_df = spark.createDataFrame(
        [("Alpha", "P", "One", "S", "Cases", "A", "Flu", None)], COHORTS.schema
    )

    def ingest_deliveries(*deliveries):
        uploads = []
        for delivery_id, sample_id, value in deliveries:
            subjects = f"sample_id,subject_id,project_code,study_code,study_cohort_code,type\n{sample_id},1,P,S,A,blood"
            results = (
                f"{','.join(RESULTS.columns)}\n{sample_id},No,{value},0.9,0.3,done"
            )
            uploads += [
                (delivery_id, "subjects", subjects),
                (delivery_id, "results", results),
            ]
        uploads_df = spark.createDataFrame(
            uploads, "delivery_id bigint, file_kind string, content string"
        )
        run_deliveries(uploads_df, catalog_df, store_path)

    ingest_deliveries((1, 10, 0.1), (2, 10, 0.2), (3, 30, 3.0), (4, 40, 0.4))
    ingest_deliveries((1, 11, 0.5), (2, 10, 2.0), (3, 30, 0.3))
    accepted_df = (
        accepted_table(spark, store_path)
        .read()
        .select("delivery_id", "sample_id", "detection_value", "sample_status")
    )
    assert_rows(
        accepted_df,
        [(1, 11, 0.5, "Unknown"), (3, 30, 0.3, "Unknown"), (4, 40, 0.4, "Unknown")],
    )
    assert_rows(rejected_table(spark, store_path).read(), [(2, "broken_rule")])


def test_large_files_and_fields_are_parsed_without_truncation(spark):
    many_records = "a,b\n" + "".join(f'{i % 30_000},"x,y"\r\n' for i in range(60_000))
    long_field = 'a\n"' + 'say ""hi""\n' * 100_000 + '"'
    parsed_df = files.extract_files(
        parse_files(
            spark.createDataFrame([(many_records,), (long_field,)], "content string")
        )
    )
    sizes_df = parsed_df.select(
        F.size("records"), F.size("distinct_records"), F.length(F.col("records")[0][0])
    )
    assert_rows(sizes_df, [(60_000, 30_000, 1), (1, 1, 900_000)])


def test_files_are_parsed_once_and_in_the_jvm(spark, lab):
    plan = get_executed_plan(
        files.csv_extract_counts(spark, lab).filter("kept_records > 0 AND readable")
    )
    assert plan.count("regexp_extract_all(content") == 1
    assert "Python" not in plan and "hashpartitioning" not in plan
