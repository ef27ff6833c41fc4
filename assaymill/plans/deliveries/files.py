"""Read and audit uploaded files individually. An unreadable file never blocks the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaymill.functions.columns import sql_literals
from assaymill.functions.numbers import to_whole_id
from assaymill.functions.text import header_name
from assaymill.session import ensure_parallelism
from assaymill.sources import uploads
from assaymill.sources.datasets import write_parquet
from assaymill.sources.tables import read_table
from assaymill.sources.workspace import new_temp_path
from assaymill.study import COHORT_KEY, IDS, MERGED_CONTRACT, REGISTRATIONS, RESULTS

# file_kind holds the name of the file's expected layout.
FILE_LAYOUTS = (REGISTRATIONS, RESULTS)
IS_KNOWN_KIND = (
    f"file_kind IN ({sql_literals(*(layout.name for layout in FILE_LAYOUTS))})"
)
COLUMN_PROBLEMS = "CASE file_kind {} END".format(
    " ".join(
        f"WHEN '{layout.name}' THEN {uploads.header_problems(layout.columns)}"
        for layout in FILE_LAYOUTS
    )
)


def extract_files(parsed_files: DataFrame) -> DataFrame:
    """Add ``distinct_records`` and ``kept_records``, the distinct records with no missing id or code."""
    deduplicated = uploads.with_distinct_records(parsed_files)
    return uploads.with_complete_records(
        deduplicated, "distinct_records", IDS + COHORT_KEY, "kept_records"
    )


def _read_parsed_files(
    spark: SparkSession, tables: str, condition: str = "true"
) -> DataFrame:
    return uploads.parse_files(
        ensure_parallelism(
            read_table(spark, tables, "delivery_files").filter(condition)
        )
    )


def csv_results_scan(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the records of all result files as typed rows. Unreadable files are quarantined in ``output``."""
    parsed_files = _read_parsed_files(spark, tables, f"file_kind = '{RESULTS.name}'")
    unreadable_files = parsed_files.filter("NOT readable").select(
        "file_id", "delivery_id", "file_name", "content"
    )
    write_parquet(
        unreadable_files,
        f"{output or new_temp_path(spark, 'scan')}/unreadable_files.parquet",
    )
    return MERGED_CONTRACT.coerce(
        uploads.explode_records(parsed_files, ["file_id"], RESULTS.columns)
    )


def csv_extract_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count each file's records as read, after deduplication, and after dropping rows with missing keys."""
    count_exprs = [
        f"bigint(array_size({step})) AS {step}"
        for step in ("records", "distinct_records", "kept_records")
    ]
    return extract_files(_read_parsed_files(spark, tables)).selectExpr(
        "file_id", "readable", *count_exprs
    )


def csv_type_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the schema of each readable file from all of its values."""
    return uploads.infer_column_types(_read_parsed_files(spark, tables), ["file_id"])


def header_normalization(spark: SparkSession, tables: str) -> DataFrame:
    """Return each distinct raw header with its normalized column name and the number of files that use it."""
    raw_headers = _read_parsed_files(spark, tables).selectExpr(
        "explode(array_distinct(header)) AS raw_header"
    )
    header_counts = raw_headers.groupBy("raw_header").count()
    return header_counts.selectExpr(
        "raw_header",
        f"{header_name('raw_header')} AS column_name",
        "count AS file_count",
    )


def header_contract_check(spark: SparkSession, tables: str) -> DataFrame:
    """Return the missing, extra and duplicate columns of each readable file."""
    return _read_parsed_files(spark, tables, IS_KNOWN_KIND).selectExpr(
        "file_id", f"inline({COLUMN_PROBLEMS})"
    )


def id_coercion_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Return the non-null id values that cannot be parsed as 64-bit integers."""
    records = uploads.explode_records(
        _read_parsed_files(spark, tables), ["file_id"], IDS
    )
    id_values = records.unpivot(
        ["file_id", "record_no"], list(IDS), "column_name", "failure_case"
    )
    return id_values.filter(
        f"failure_case IS NOT NULL AND {to_whole_id('failure_case')} IS NULL"
    )
