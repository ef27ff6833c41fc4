"""Table contracts: declared columns, types and value checks, all evaluated in one pass without a shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from assaymill.functions.columns import sql_literals, quoted
from assaymill.functions.numbers import to_number, to_whole_id, nan_to_null
from assaymill.operators.cleaning import with_expressions

FAILURE_FIELDS = "column_name string, check_name string, failure_case string"


@dataclass(frozen=True)
class Check:
    """A named check on a column's typed values. ``holds`` maps a SQL expression to a SQL predicate. Nulls pass."""

    name: str
    holds: Callable[[str], str]


def greater_than(bound: float) -> Check:
    return Check("greater_than", lambda value: f"{value} > {bound}")


def in_range(low: float, high: float) -> Check:
    """Check that values are between ``low`` and ``high``, inclusive."""
    return Check("in_range", lambda value: f"{value} BETWEEN {low} AND {high}")


def one_of(*allowed: str) -> Check:
    return Check("isin", lambda value: f"{value} IN ({sql_literals(*allowed)})")


class Violation(NamedTuple):
    """The SQL condition under which a row fails a check."""

    column_name: str
    check_name: str
    condition: str


@dataclass(frozen=True)
class Field:
    """A column definition in a table contract.

    A value that cannot be cast to ``data_type`` fails the ``coerce`` check, unless the field is ``lenient``, in which
    case it is treated as null. Nulls fail the ``not_null`` check if the field is ``required``.
    """

    name: str
    data_type: str = "string"
    required: bool = False
    lenient: bool = False
    checks: Sequence[Check] = ()

    def typed(self, source_type: str) -> str:
        """Return SQL that casts the column to the declared type, or to null if the cast is invalid or lossy."""
        column = quoted(self.name)
        is_string = source_type == "string"
        if self.data_type == "double":
            return to_number(column) if is_string else nan_to_null(f"double({column})")
        if self.data_type == source_type:
            return column
        if self.data_type == "bigint":
            return (
                to_whole_id(column)
                if is_string
                else f"CASE WHEN {column} % 1 = 0 THEN try_cast({column} AS BIGINT) END"
            )
        return f"try_cast({column} AS {self.data_type})"

    def violations(self, source_type: str) -> list[Violation]:
        raw_value = quoted(self.name)
        typed_value = self.typed(source_type)
        conditions = {
            check.name: f"NOT ({check.holds(typed_value)})" for check in self.checks
        }
        if self.required:
            conditions["not_null"] = (
                f"{typed_value if self.lenient else raw_value} IS NULL"
            )
        if not self.lenient and source_type != self.data_type:
            conditions["coerce"] = (
                f"({raw_value} IS NOT NULL AND {typed_value} IS NULL)"
            )
        return [
            Violation(self.name, check_name, condition)
            for check_name, condition in conditions.items()
        ]


class TableContract:
    """A table's required columns and row-level validation rules.

    The row-level methods expect raw values and apply only to the contract columns present in the
    DataFrame, so each side of a join can be validated separately.
    """

    def __init__(self, *fields: Field) -> None:
        self.fields = fields
        self.columns = tuple(field.name for field in fields)
        self.schema = ", ".join(f"{field.name} {field.data_type}" for field in fields)

    def only(self, names: Iterable[str]) -> TableContract:
        """Return a contract restricted to the columns in ``names``, in that order."""
        return TableContract(*(self.fields[self.columns.index(name)] for name in names))

    def column_problems(self, names: Iterable[str]) -> dict[str, str]:
        """Return the columns that are ``missing``, ``extra`` or ``repeated`` in a header, ignoring order."""
        counts = Counter(names)
        problems = {
            name: "repeated" if counts[name] else "missing"
            for name in self.columns
            if counts[name] != 1
        }
        return problems | {name: "extra" for name in counts if name not in self.columns}

    def coerce(self, df: DataFrame) -> DataFrame:
        """Cast the contract's columns in ``df`` to their declared types."""
        return with_expressions(
            df, {field.name: field.typed(dtype) for field, dtype in self._present(df)}
        )

    def is_broken(self, df: DataFrame) -> str:
        """Return a SQL predicate that is true if a row of ``df`` fails any check. It never evaluates to null."""
        conditions = [violation.condition for violation in self._violations(df)]
        return f"coalesce({' OR '.join(conditions) or 'false'}, false)"

    def failure_cases(self, df: DataFrame, *id_columns: str) -> DataFrame:
        """Return one row per failure: ``id_columns``, column_name, check_name and the raw value as failure_case."""
        case_exprs = ", ".join(
            f"CASE WHEN {condition} THEN struct({sql_literals(name, check)}, "
            f"string({'NULL' if check == 'not_null' else quoted(name)})) END"
            for name, check, condition in self._violations(df)
        )
        failures = f"array_compact(CAST(array({case_exprs}) AS ARRAY<STRUCT<{FAILURE_FIELDS}>>))"
        return df.filter(self.is_broken(df)).selectExpr(
            *id_columns, f"inline({failures})"
        )

    def check_counts(self, df: DataFrame) -> DataFrame:
        """Return one row per check, passed or failed: column_name, check_name, checked_rows and failed_rows."""
        count_exprs = ", ".join(
            f"struct({sql_literals(name, check)}, count(*), count_if({condition}))"
            for name, check, condition in self._violations(df)
        )
        counts_df = df.selectExpr(f"array({count_exprs}) AS checks")
        return counts_df.selectExpr(
            "inline(checks) AS (column_name, check_name, checked_rows, failed_rows)"
        )

    def _present(self, df: DataFrame) -> list[tuple[Field, str]]:
        source_types = dict(df.dtypes)
        return [
            (field, source_types[field.name])
            for field in self.fields
            if field.name in source_types
        ]

    def _violations(self, df: DataFrame) -> list[Violation]:
        return [
            violation
            for field, dtype in self._present(df)
            for violation in field.violations(dtype)
        ]
