"""The lab's data model.

Projects contain studies, studies contain cohorts, and subjects provide samples that the lab runs. There are
three inputs: the cohort catalog, the registrations and the results. They are joined and cleaned to produce the
merged table, which has one row per sample.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from assaymill.functions.columns import sql_literals
from assaymill.functions.dates import to_day
from assaymill.operators.cleaning import with_expressions
from assaymill.operators.validation import (
    Field,
    TableContract,
    greater_than,
    in_range,
    one_of,
)

IDS = ("sample_id", "subject_id")
COHORT_KEY = ("project_code", "study_code", "study_cohort_code")
COHORT_NAMES = (
    "project_name",
    "study_name",
    "study_cohort_name",
    "disease_name",
    "project_manager_name",
)
THRESHOLD = "sample_quality_minimum_threshold"
READINGS = ("detection_value", "sample_quality")
MEASURES = (*READINGS, THRESHOLD)
# Sort order used to select the latest message for a sample.
MESSAGE_ORDER = ("reported_at", "message_id")

# Valid run statuses, the fallback for invalid ones, and valid detection calls.
RUN_STATUSES = ("Finished", "Running", "Failed")
UNKNOWN_STATUS = "Unknown"
DETECTION_CALLS = ("Yes", "No")

# Schema of the merged table and the validation rules that published rows must satisfy.
MERGED_CONTRACT = TableContract(
    Field("sample_id", "bigint", required=True, checks=[greater_than(0)]),
    Field("cancer_detected", checks=[one_of(*DETECTION_CALLS)]),
    Field("detection_value", "double", lenient=True, checks=[in_range(0, 1)]),
    Field("sample_quality", "double", lenient=True, checks=[in_range(0, 1)]),
    Field(THRESHOLD, "double", lenient=True, required=True),
    Field("sample_status", checks=[one_of(*RUN_STATUSES, UNKNOWN_STATUS)]),
    Field("fail_reason"),
    Field("date_of_run"),
    Field("project_code", required=True),
    Field("study_code", required=True),
    Field("study_cohort_code", required=True),
    Field("subject_id", "bigint", required=True, checks=[greater_than(0)]),
    Field("type", required=True),
    Field("project_name", required=True),
    Field("study_name", required=True),
    Field("study_cohort_name", required=True),
    Field("disease_name", required=True),
    Field("project_manager_name"),
)
# Validation rules for raw rows. Status is excluded because invalid values are repaired rather than rejected.
INTAKE_CONTRACT = MERGED_CONTRACT.only(
    name for name in MERGED_CONTRACT.columns if name != "sample_status"
)
# Ids in CSV files must be integers. This is the only rule that also applies to rows with no join match.
INTEGER_ID_CONTRACT = TableContract(*(Field(name, "bigint") for name in IDS))


@dataclass(frozen=True)
class Layout:
    """The columns of an input table and its expected unique key."""

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The DDL schema, with ids as bigint and all other columns as raw strings."""
        return ", ".join(
            f"{name} {'bigint' if name in IDS else 'string'}" for name in self.columns
        )

    @property
    def identifiers(self) -> list[str]:
        """The id and cohort key columns. A row with a null in any of them cannot be joined."""
        return [name for name in self.columns if name in IDS + COHORT_KEY]

    @property
    def is_identified(self) -> str:
        return "({})".format(
            " AND ".join(f"{name} IS NOT NULL" for name in self.identifiers)
        )

    def extract(self, df: DataFrame) -> DataFrame:
        """Select the layout's columns, drop rows with null identifiers, and deduplicate."""
        return df.select(*self.columns).filter(self.is_identified).distinct()


COHORTS = Layout(
    "cohorts",
    (
        "project_name",
        "project_code",
        "study_name",
        "study_code",
        "study_cohort_name",
        "study_cohort_code",
        "disease_name",
        "project_manager_name",
    ),
    COHORT_KEY,
)
REGISTRATIONS = Layout("subjects", (*IDS, *COHORT_KEY, "type"), ("sample_id",))
RESULTS = Layout(
    "results",
    (
        "sample_id",
        "cancer_detected",
        *MEASURES,
        "sample_status",
        "fail_reason",
        "date_of_run",
    ),
    ("sample_id",),
)
JOINED = Layout("joined", MERGED_CONTRACT.columns, ("sample_id",))


def has_status(*statuses: str) -> str:
    """Build a SQL predicate for an exact match on any of ``statuses``. It is never null, so it is safe to negate."""
    return (
        f"(sample_status IS NOT NULL AND sample_status IN ({sql_literals(*statuses)}))"
    )


# Business definitions, as Spark SQL expressions over a sample row.
HAS_INVALID_STATUS = f"(NOT {has_status(*RUN_STATUSES)})"
REPAIRED_STATUS = f"if({HAS_INVALID_STATUS}, '{UNKNOWN_STATUS}', sample_status)"
HAS_CALL = f"(cancer_detected IN ({sql_literals(*DETECTION_CALLS)}))"
IS_POSITIVE = "(cancer_detected <=> 'Yes')"
IS_LOW_QUALITY = f"(sample_quality < {THRESHOLD} AND NOT isnan({THRESHOLD}))"
# Covers both rows with no matching cohort and rows whose cohort has a null project name.
IS_ORPHAN = "(project_name IS NULL)"
RUN_DATE = to_day("date_of_run")


def repair_results(df: DataFrame) -> DataFrame:
    """Normalize results for publishing: cast measures to numbers or null, and set invalid statuses to Unknown."""
    return with_expressions(
        MERGED_CONTRACT.coerce(df), {"sample_status": REPAIRED_STATUS}
    )


def to_merged_schema(joined: DataFrame, *extra_columns: str) -> DataFrame:
    """Conform joined rows to the merged table's schema, followed by ``extra_columns``."""
    return repair_results(joined).select(*MERGED_CONTRACT.columns, *extra_columns)
