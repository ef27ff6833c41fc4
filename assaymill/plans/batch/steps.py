"""Intermediate results of each batch job step, without enforcing validation, for debugging a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaymill.plans.batch.inputs import StudyInputs
from assaymill.study import (
    INTAKE_CONTRACT,
    IS_ORPHAN,
    MERGED_CONTRACT,
    to_merged_schema,
)


def extracted_registrations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the deduplicated registrations, excluding rows missing an id or a code."""
    return StudyInputs.from_tables(spark, tables).extracted().registrations


def typed_results(spark: SparkSession, tables: str) -> DataFrame:
    """Return the extracted results with measures cast to numbers, including results for unregistered samples."""
    return MERGED_CONTRACT.coerce(
        StudyInputs.from_tables(spark, tables).extracted().results
    )


def paired_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Return each extracted result joined to its sample's registration."""
    return StudyInputs.from_tables(spark, tables).paired()


def joined_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Return the paired samples with their cohort names, which are null where no cohort matches."""
    return StudyInputs.from_tables(spark, tables).joined()


def cleaned_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the joined samples that have a project. ``breaks_rule`` flags rows that would cause a rejection."""
    joined = joined_samples(spark, tables).filter(f"NOT {IS_ORPHAN}")
    return to_merged_schema(
        joined.selectExpr("*", f"{INTAKE_CONTRACT.is_broken(joined)} AS breaks_rule"),
        "breaks_rule",
    )
