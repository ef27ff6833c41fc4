"""The three batch inputs and the joins between them."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from assaymill.operators.joins import Lookup, hot_key_salts, salted_join
from assaymill.operators.keys import deduplicate_by_key
from assaymill.session import run_concurrently
from assaymill.sources.tables import read_table
from assaymill.study import (
    COHORTS,
    COHORT_KEY,
    IS_ORPHAN,
    MERGED_CONTRACT,
    REGISTRATIONS,
    RESULTS,
)

INPUT_LAYOUTS = (COHORTS, REGISTRATIONS, RESULTS)
INPUT_TABLES = ("project_cohorts", "subject_samples", "sample_run_results")
INPUT_STAGES = tuple(
    f"{layout.name}_{step}"
    for step in ("read", "extracted")
    for layout in INPUT_LAYOUTS
)


class StudyInputs(NamedTuple):
    """The raw inputs, with missing-value markers converted to null."""

    cohorts: DataFrame
    registrations: DataFrame
    results: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: str) -> StudyInputs:
        return cls(*(read_table(spark, tables, name) for name in INPUT_TABLES))

    def extracted(self) -> StudyInputs:
        """Drop duplicate rows and rows missing an id or a code from each input."""
        return StudyInputs(
            *(layout.extract(df) for layout, df in zip(INPUT_LAYOUTS, self))
        )

    def paired(self) -> DataFrame:
        """Inner join the extracted results and registrations on sample id."""
        return self._with_results(REGISTRATIONS.extract(self.registrations))

    def joined(self) -> DataFrame:
        """Left join ``paired`` to the cohorts. Cohort names are null for unmatched rows."""
        build_lookup = partial(Lookup, COHORTS.extract(self.cohorts), COHORT_KEY)
        paired, cohort_lookup = run_concurrently(
            self.cohorts.sparkSession, self.paired, build_lookup
        )
        return cohort_lookup.join(paired, "left").select(*MERGED_CONTRACT.columns)

    def orphans(self) -> DataFrame:
        """Return the ``joined`` rows with no project. Other registrations are filtered out before the shuffle."""
        with_cohorts = join_cohorts(
            self.registrations.filter(REGISTRATIONS.is_identified),
            COHORTS.extract(self.cohorts),
        )
        return self._with_results(with_cohorts.filter(IS_ORPHAN).distinct()).select(
            *MERGED_CONTRACT.columns
        )

    def _with_results(self, registrations: DataFrame) -> DataFrame:
        salts = hot_key_salts(self.results, self.registrations, RESULTS.key)
        return salted_join(
            RESULTS.extract(self.results), registrations, RESULTS.key, salts
        )


def join_cohorts(df: DataFrame, cohorts: DataFrame, how: str = "left") -> DataFrame:
    """Join ``cohorts`` on the three cohort key columns. ``df`` may be heavily skewed toward one cohort."""
    return Lookup(cohorts, COHORT_KEY).join(df, how)


def join_single_cohort(df: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Join like ``join_cohorts``, but without fan-out. ``cohort_rows`` holds the number of matching cohort rows."""
    return join_cohorts(
        df, deduplicate_by_key(cohorts, COHORT_KEY, "cohort_rows")
    ).fillna({"cohort_rows": 0})
