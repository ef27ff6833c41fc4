"""Streaming ingestion of uploaded CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assaymill.functions.columns import named
from assaymill.operators.cleaning import with_expressions
from assaymill.plans.deliveries.files import FILE_LAYOUTS, IS_KNOWN_KIND
from assaymill.session import run_concurrently, ensure_parallelism
from assaymill.sources.tables import SCHEMAS, stream_table
from assaymill.sources.uploads import explode_records, parse_files
from assaymill.sources.workspace import checkpoint
from assaymill.streaming.job import StreamJob
from assaymill.study import Layout

_RECEIPT_SCHEMA = (
    "file_id bigint, delivery_id bigint, file_kind string, received_at timestamp_ntz, "
    "readable boolean, header array<string>, record_count int"
)


def _record_schema(layout: Layout) -> str:
    """Build the record schema for ``layout``, with its columns as strings, including ids.

    ``cells`` holds all raw values, even from unexpected columns. The header is stored in the file's receipt.
    """
    layout_fields = (f"{name} string" for name in layout.columns)
    return ", ".join(
        ["file_id bigint", "record_no int", *layout_fields, "cells array<string>"]
    )


class DeliveryIntake(StreamJob):
    """Ingests each file exactly once, appending its records to the table for its kind or quarantining the file."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.records = {
            layout: self.table(layout.name, _record_schema(layout))
            for layout in FILE_LAYOUTS
        }
        self.set_aside = self.table(
            "set_aside", f"{SCHEMAS['delivery_files']}, readable boolean"
        )
        self.receipts = self.table("receipts", _RECEIPT_SCHEMA)

    def transform(self, files: DataFrame) -> DataFrame:
        return files

    def store(self, batch_df: DataFrame, version: int) -> None:
        is_loadable = f"(readable AND {IS_KNOWN_KIND})"
        exprs = {
            "content": f"CASE WHEN NOT {is_loadable} THEN content END",
            "record_count": "array_size(records)",
        }
        parsed = checkpoint(
            with_expressions(parse_files(ensure_parallelism(batch_df)), exprs)
        )
        rows_by_table = {
            self.receipts: parsed,
            self.set_aside: parsed.filter(f"NOT {is_loadable}"),
        }
        for layout, table in self.records.items():
            layout_files = parsed.filter(f"file_kind = '{layout.name}'")
            rows_by_table[table] = explode_records(
                layout_files, ["file_id"], layout.columns, with_cells=True
            )
        run_concurrently(
            self.spark,
            *(
                partial(table.append, df, version)
                for table, df in rows_by_table.items()
            ),
        )

    def deliveries(self) -> DataFrame:
        """Return each delivery's file and record counts, and when it first had a readable file of each kind."""
        subjects, results = (
            f"FILTER (WHERE readable AND file_kind = '{layout.name}')"
            for layout in FILE_LAYOUTS
        )
        completion_time = (
            f"greatest(min(received_at) {subjects}, min(received_at) {results})"
        )
        metrics = named(
            files="count(*)",
            unreadable_files="count_if(NOT readable)",
            subject_records=f"coalesce(sum(record_count) {subjects}, 0)",
            result_records=f"coalesce(sum(record_count) {results}, 0)",
            complete_at=f"CASE WHEN count(*) {subjects} > 0 AND count(*) {results} > 0 THEN {completion_time} END",
        )
        return self.receipts.read().groupBy("delivery_id").agg(*metrics)


def stream_delivery_intake(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest the uploaded files and return the completion status of each delivery."""
    job = DeliveryIntake(spark, output)
    job.drain(stream_table(spark, tables, "delivery_files"))
    return job.deliveries()
