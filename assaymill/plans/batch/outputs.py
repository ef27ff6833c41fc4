"""Read and write the batch job's output directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from assaymill.plans.batch.gates import FAILURES_SCHEMA
from assaymill.plans.batch.summary import SUMMARY_SCHEMA
from assaymill.sources.datasets import read_csv, write_csv, write_parquet
from assaymill.sources.filesystem import (
    escape_glob,
    is_complete,
    read_head,
    write_text_file,
)
from assaymill.sources.workspace import new_temp_path
from assaymill.study import JOINED, MERGED_CONTRACT

MERGED_DATA = "merged_data"
SUMMARY = "summary_statistics"
ORPHANS = "samples_with_empty_project"
INVALID_STATUS = "samples_with_invalid_status"
FAILURES = "schema_anomalies"
REJECTED_INPUTS = "refused_inputs"

_OUTPUT_PATHS_AND_SCHEMAS = {
    MERGED_DATA: (f"{MERGED_DATA}.parquet", MERGED_CONTRACT.schema),
    SUMMARY: (f"{SUMMARY}.csv", SUMMARY_SCHEMA),
    ORPHANS: (f"anomaly/{ORPHANS}.csv", JOINED.schema),
    INVALID_STATUS: (f"anomaly/{INVALID_STATUS}.csv", JOINED.schema),
    FAILURES: (f"anomaly/{FAILURES}.csv", FAILURES_SCHEMA),
    REJECTED_INPUTS: (f"{REJECTED_INPUTS}.csv", FAILURES_SCHEMA),
}
_STATE_FILE = "_STATE"
_PUBLISHING = "publishing\n"
_PUBLISHED = "published\n"


class IncompleteOutputError(Exception):
    """Raised when an output is missing, partially written or left by an interrupted run."""


class OutputFolder:
    """Holds the main outputs of the last accepted batch and the anomaly tables of the last batch to reach the join.

    Two markers guard against reading incomplete output. Each output has Spark's success marker, and the
    ``_STATE`` file contains "published" only while the merged table and its summary come from the same run.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (folder or new_temp_path(spark, "outputs")).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{_OUTPUT_PATHS_AND_SCHEMAS[name][0]}"

    def write(self, name: str, df: DataFrame) -> int:
        """Overwrite an output, even if ``df`` is empty, and return its row count."""
        return (write_parquet if name == MERGED_DATA else write_csv)(
            df, self.path(name)
        )

    @contextmanager
    def publishing(self) -> Iterator[None]:
        """Mark the main outputs as incomplete until the block exits successfully."""
        write_text_file(self.spark, f"{self.folder}/{_STATE_FILE}", _PUBLISHING)
        yield
        write_text_file(self.spark, f"{self.folder}/{_STATE_FILE}", _PUBLISHED)

    def is_published(self) -> bool:
        return (
            read_head(self.spark, f"{self.folder}/{_STATE_FILE}").decode() == _PUBLISHED
        )

    def read(self, name: str) -> DataFrame:
        """Read an output, raising ``IncompleteOutputError`` unless it is marked complete."""
        path = self.path(name)
        if not is_complete(self.spark, path) or (
            name in (MERGED_DATA, SUMMARY) and not self.is_published()
        ):
            raise IncompleteOutputError(f"{path} is not the output of a finished run.")
        return self.written(name)

    def written(self, name: str) -> DataFrame:
        """Read an output without completeness checks. Only for the run that just wrote it; other callers use ``read``."""
        # Spark treats paths as glob patterns on read, but not on write.
        path = escape_glob(self.path(name))
        schema = _OUTPUT_PATHS_AND_SCHEMAS[name][1]
        if name == MERGED_DATA:
            return self.spark.read.schema(schema).parquet(path)
        return read_csv(self.spark, path, schema)
