"""Schemas and readers for the lab's tables, each stored as a ``<name>.parquet`` file or folder under one base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaymill.operators.cleaning import nullify_markers
from assaymill.sources.filesystem import escape_glob
from assaymill.study import COHORTS, MERGED_CONTRACT, REGISTRATIONS, RESULTS

_ENVELOPE_SCHEMA = (
    "message_id bigint, reported_at timestamp_ntz, received_at timestamp_ntz"
)

# Tables of manually entered data, which use null markers for missing values.
_MANUAL_ENTRY_SCHEMAS = {
    "project_cohorts": COHORTS.schema,
    "subject_samples": REGISTRATIONS.schema,
    "sample_run_results": RESULTS.schema,
    "cohort_amendments": f"amendment_id bigint, amended_at timestamp_ntz, {COHORTS.schema}",
    "registration_feed": f"{_ENVELOPE_SCHEMA}, {REGISTRATIONS.schema}",
    "result_feed": f"{_ENVELOPE_SCHEMA}, {RESULTS.schema}",
}
SCHEMAS = _MANUAL_ENTRY_SCHEMAS | {
    "sample_archive": MERGED_CONTRACT.schema,
    "delivery_files": (
        "file_id bigint, delivery_id bigint, file_kind string, file_name string, "
        "received_at timestamp_ntz, content string"
    ),
}

# Maximum input size per micro-batch when processing a backlog.
_BYTES_PER_BATCH = 64 * 1024**3


def table_path(base_path: str, name: str) -> str:
    return f"{base_path.rstrip('/')}/{name}.parquet"


def has_null_markers(name: str) -> bool:
    return name in _MANUAL_ENTRY_SCHEMAS


def read_raw_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read a table as stored, without cleaning."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_path, name))


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read a table, converting null markers to null if the table uses them."""
    raw_df = read_raw_table(spark, base_path, name)
    return nullify_markers(raw_df) if has_null_markers(name) else raw_df


def read_archive(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the published samples. NaN is preserved so filters on measures are pushed down to the Parquet scan."""
    return read_table(spark, base_path, "sample_archive")


def stream_table(
    spark: SparkSession, base_path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like ``read_table``, but return a stream that picks up new part files."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
    )
    # Spark's file stream source requires a literal path to be a folder; a glob also matches a single file.
    pattern = f"{escape_glob(base_path.rstrip('/'))}/{{{name}.parquet}}"
    stream = (
        spark.readStream.schema(read_raw_table(spark, base_path, name).schema)
        .options(**rate_limit_options)
        .parquet(pattern)
    )
    return nullify_markers(stream) if has_null_markers(name) else stream
