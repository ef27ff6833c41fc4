"""Run the all-or-nothing batch job on every delivery at once.

The delivery id is part of every key, so a single Spark plan validates any number of deliveries
independently.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assaymill.functions.columns import named
from assaymill.operators.cleaning import with_expressions
from assaymill.operators.joins import Lookup, union_all
from assaymill.operators.keys import align_by_key
from assaymill.plans.deliveries.files import (
    COLUMN_PROBLEMS,
    FILE_LAYOUTS,
    IS_KNOWN_KIND,
    extract_files,
)
from assaymill.session import run_concurrently, ensure_parallelism
from assaymill.sources.tables import read_table
from assaymill.sources.uploads import explode_records, parse_files
from assaymill.sources.versioned import VersionedTable
from assaymill.sources.workspace import new_temp_path, scratch_folder, stage
from assaymill.study import (
    COHORTS,
    INTAKE_CONTRACT,
    IS_ORPHAN,
    MERGED_CONTRACT,
    INTEGER_ID_CONTRACT,
    Layout,
    to_merged_schema,
)

_IS_ACCEPTED = "(verdict = 'accepted')"


def accepted_table(spark: SparkSession, store_dir: str) -> VersionedTable:
    return VersionedTable(
        spark,
        f"{store_dir}/delivered_samples",
        f"{MERGED_CONTRACT.schema}, delivery_id bigint",
        ["delivery_id"],
    )


def rejected_table(spark: SparkSession, store_dir: str) -> VersionedTable:
    return VersionedTable(
        spark,
        f"{store_dir}/refused_deliveries",
        "delivery_id bigint, verdict string",
        ["delivery_id"],
    )


def run_deliveries(files: DataFrame, cohorts: DataFrame, store_dir: str) -> DataFrame:
    """Publish the accepted deliveries, quarantine the others, and return each one's verdict and merged_rows.

    Rows stored for these deliveries by previous runs are replaced, even if the verdict has changed.
    """
    spark = files.sparkSession
    by_cohort = align_by_key(
        {COHORTS.name: cohorts.filter(COHORTS.is_identified)}, COHORTS.key
    )
    with scratch_folder(spark, "deliveries") as scratch:
        extracted, cohort_lookup = run_concurrently(
            spark,
            partial(stage, _extract(files), f"{scratch}/files"),
            partial(
                Lookup, by_cohort, COHORTS.key, disputed="count_if(cohorts_disputed)"
            ),
        )
        samples = stage(_join_samples(extracted, cohort_lookup), f"{scratch}/samples")
        verdicts = Lookup(
            _compute_verdicts(
                extracted, samples, cohort_lookup.metrics["disputed"] > 0
            ),
            ["delivery_id"],
        )
        accepted_samples = to_merged_schema(
            verdicts.join(samples.filter("is_final")).filter(_IS_ACCEPTED),
            "delivery_id",
        )
        rejected_deliveries = verdicts.table.filter(f"NOT {_IS_ACCEPTED}")
        run_concurrently(
            spark,
            partial(
                accepted_table(spark, store_dir).upsert,
                accepted_samples,
                drop=verdicts.table,
            ),
            partial(
                rejected_table(spark, store_dir).upsert,
                rejected_deliveries,
                drop=verdicts.table,
            ),
        )
    return verdicts.table


def _extract(files: DataFrame) -> DataFrame:
    """Return each file's extracted records and error flags. Unknown file kinds are kept only so their delivery is reported."""
    parsed_files = parse_files(
        with_expressions(
            files, {"content": f"CASE WHEN {IS_KNOWN_KIND} THEN content END"}
        )
    )
    return extract_files(parsed_files).selectExpr(
        "delivery_id",
        "file_kind",
        "names",
        "kept_records",
        f"{IS_KNOWN_KIND} AND NOT readable AS unreadable",
        f"array_size({COLUMN_PROBLEMS}) > 0 AS bad_columns",
    )


def _get_valid_rows(extracted: DataFrame, layout: Layout) -> DataFrame:
    files = extracted.filter(f"file_kind = '{layout.name}' AND NOT bad_columns")
    records = explode_records(
        files, ["delivery_id"], layout.columns, "kept_records"
    ).drop("record_no")
    return INTEGER_ID_CONTRACT.coerce(
        records.selectExpr("*", f"{INTEGER_ID_CONTRACT.is_broken(records)} AS bad_id")
    )


def _join_samples(extracted: DataFrame, cohort_lookup: Lookup) -> DataFrame:
    """Return one raw joined row per delivery and sample, with validation flags."""
    records_by_kind = {
        layout.name: _get_valid_rows(extracted, layout) for layout in FILE_LAYOUTS
    }
    samples = align_by_key(
        records_by_kind, ["delivery_id", "sample_id"], ["bad_id"]
    ).select("*", "subjects.*", "results.*")
    joined = cohort_lookup.join(samples, "left").select("*", "cohorts.*")
    return joined.selectExpr(
        "delivery_id",
        *MERGED_CONTRACT.columns,
        "bad_id",
        "subjects_rows > 1 OR results_rows > 1 AS repeated_key",
        f"subjects_rows > 0 AND results_rows > 0 AND NOT {IS_ORPHAN} AS is_final",
        f"is_final AND {INTAKE_CONTRACT.is_broken(joined)} AS broken_rule",
    )


def _compute_verdicts(
    extracted: DataFrame, samples: DataFrame, has_cohort_conflicts: bool
) -> DataFrame:
    verdict_expr = f"""CASE
        WHEN count_if(file_kind = 'subjects') != 1 OR count_if(file_kind = 'results') != 1 THEN 'wrong_files'
        WHEN bool_or(unreadable) THEN 'unreadable'
        WHEN bool_or(bad_columns) THEN 'bad_columns'
        WHEN bool_or(bad_id) THEN 'bad_id'
        WHEN bool_or(repeated_key) OR {has_cohort_conflicts} THEN 'repeated_key'
        WHEN bool_or(broken_rule) THEN 'broken_rule'
        ELSE 'accepted' END"""
    by_delivery = union_all([extracted, samples]).groupBy("delivery_id")
    verdicts = by_delivery.agg(
        *named(verdict=verdict_expr, final_rows="count_if(is_final)")
    )
    return verdicts.selectExpr(
        "delivery_id", "verdict", f"if({_IS_ACCEPTED}, final_rows, 0) AS merged_rows"
    )


def delivery_batch_run(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the batch job on every site upload, publishing accepted ones and reporting why the others were rejected."""
    files, cohorts = (
        read_table(spark, tables, name)
        for name in ("delivery_files", "project_cohorts")
    )
    return run_deliveries(
        ensure_parallelism(files), cohorts, output or new_temp_path(spark, "deliveries")
    )
