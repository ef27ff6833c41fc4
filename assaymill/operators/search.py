"""Predicate searches and ad hoc queries, given as Spark SQL strings."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.errors import (
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    SparkRuntimeException,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaymill.functions.columns import floating_columns, quoted
from assaymill.operators.cleaning import nullify_nans, with_expressions
from assaymill.operators.joins import union_all
from assaymill.session import run_concurrently

log = logging.getLogger(__name__)

# Exceptions raised by an invalid predicate. Cluster failures are excluded, so they still fail the job.
_PREDICATE_ERRORS = (
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    SparkRuntimeException,
)


def search(df: DataFrame, predicates: Mapping[str, str]) -> DataFrame:
    """Return the rows matching each named predicate, prefixed with ``search_name``, ``outcome`` and ``error_message``.

    Matching rows have the outcome 'match'. A search without matches returns one 'no_match' row, and an
    invalid search returns one 'error' row without stopping the others. NaN is treated as null.
    """
    searches = [
        partial(_run_search, df, name, predicate)
        for name, predicate in predicates.items()
    ]
    return union_all(
        [
            _with_search_labels(df.limit(0), "", "match"),
            *run_concurrently(df.sparkSession, *searches),
        ]
    )


def _run_search(df: DataFrame, name: str, predicate: str) -> DataFrame:
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select()
    try:
        matches_df = _filter_matches(df, predicate)
        # Counting reads only the predicate's columns and surfaces data-dependent errors.
        match_count = matches_df.count()
    except _PREDICATE_ERRORS as error:
        message = str(error).strip().partition("\n")[0]
        log.warning("Search %s is invalid: %s", name, message)
        return _with_search_labels(placeholder_df, name, "error", message)
    log.info("Search %s matches %d rows", name, match_count)
    return (
        _with_search_labels(matches_df, name, "match")
        if match_count
        else _with_search_labels(placeholder_df, name, "no_match")
    )


def _filter_matches(df: DataFrame, predicate: str) -> DataFrame:
    """Apply ``nullify_nans(df).where(predicate)`` in a form that allows predicate pushdown.

    Rows without NaN in the predicate's columns are filtered as stored. In the other rows, the NaN column is
    replaced with a null literal, which usually lets the optimizer prune that branch.
    """
    dtypes, branches = dict(df.dtypes), []
    for name in floating_columns(df):
        if _may_reference(predicate, name):
            nullified_df = with_expressions(
                df.filter(f"isnan({quoted(name)})"),
                {name: f"CAST(NULL AS {dtypes[name]})"},
            )
            branches.append(nullify_nans(nullified_df).filter(predicate))
            df = df.filter(f"NOT isnan({quoted(name)})")
    return union_all([nullify_nans(df.filter(predicate)), *branches])


def _may_reference(predicate: str, name: str) -> bool:
    """Return whether the predicate may reference a column by name, wildcard or dynamic identifier."""
    return any(
        token in predicate.lower()
        for token in (name.lower().replace("`", "``"), "*", "identifier", "${")
    )


def _with_search_labels(
    df: DataFrame, name: str, outcome: str, message: str | None = None
) -> DataFrame:
    labels = {"search_name": name, "outcome": outcome, "error_message": message}
    return df.select(
        *(F.lit(value).cast("string").alias(label) for label, value in labels.items()),
        "*",
    )


def run_sql(df: DataFrame, query: str) -> DataFrame:
    """Run a SQL query with ``df`` exposed as the table ``dataset``.

    The query is wrapped in a subquery, so statements with side effects fail to parse, and no temporary view is
    left in the session.
    """
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return df.sparkSession.sql(
        f"WITH dataset AS (SELECT * FROM {{rows}}) SELECT * FROM (\n{escaped_query}\n)",
        rows=df,
    )
