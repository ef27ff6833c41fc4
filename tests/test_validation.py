"""Tests for table contract validation."""

import math

import pytest

from assaymill.operators.validation import (
    Field,
    TableContract,
    greater_than,
    in_range,
    one_of,
)
from tests.comparing import assert_rows

CONTRACT = TableContract(
    Field("id", "bigint", required=True, checks=[greater_than(0)]),
    Field("flag", checks=[one_of("Yes", "Don't know")]),
    Field("share", "double", lenient=True, checks=[in_range(0, 1)]),
    Field("limit", "double", lenient=True, required=True),
)


@pytest.fixture
def delivered(spark):
    rows = [
        (1, "12.0", "Don't know", "0", "35"),
        (2, " 1 ", None, "junk", "1"),
        (3, "0", "yes", " 1.01", "junk"),
        (4, "abc", "Yes", "inf", None),
        (5, None, "Yes", "1", "0.3"),
    ]
    return spark.createDataFrame(
        rows, "line int, id string, flag string, share string, limit string"
    )


def test_every_failed_check_is_reported_with_raw_value(delivered):
    expected = [
        (3, "id", "greater_than", "0"),
        (3, "flag", "isin", "yes"),
        (3, "share", "in_range", " 1.01"),
        (3, "limit", "not_null", None),
        (4, "id", "coerce", "abc"),
        (4, "share", "in_range", "inf"),
        (4, "limit", "not_null", None),
        (5, "id", "not_null", None),
    ]
    assert_rows(CONTRACT.failure_cases(delivered, "line"), expected)
    assert_rows(
        delivered.filter(f"NOT {CONTRACT.is_broken(delivered)}").select("line"),
        [(1,), (2,)],
    )


def test_check_counts_include_passing_and_failing_checks(delivered):
    counts_df = CONTRACT.only(["id", "flag"]).check_counts(
        delivered.filter("line != 3")
    )
    expected = [
        ("id", "greater_than", 4, 0),
        ("id", "not_null", 4, 1),
        ("id", "coerce", 4, 1),
        ("flag", "isin", 4, 0),
    ]
    assert_rows(counts_df, expected)


def test_coerce_casts_strings_and_preserves_other_columns(delivered):
    coerced_df = CONTRACT.coerce(delivered.filter("line < 3"))
    assert_rows(coerced_df, [(1, 12, "Don't know", 0.0, 35.0), (2, 1, None, None, 1.0)])


def test_coerce_never_truncates_numeric_values(spark):
    numeric_df = spark.createDataFrame(
        [(12.0, math.nan), (12.5, 0.5), (1e30, 0.5)], "id double, share double"
    )
    assert_rows(CONTRACT.coerce(numeric_df), [(12, None), (None, 0.5), (None, 0.5)])
    assert_rows(
        CONTRACT.failure_cases(numeric_df),
        [("id", "coerce", "12.5"), ("id", "coerce", "1.0E30")],
    )


def test_ignores_column_order_but_reports_duplicate_missing_and_extra_columns():
    assert CONTRACT.column_problems(["limit", "share", "flag", "id"]) == {}
    assert CONTRACT.column_problems(["id", "id", "flag", "share", "x", "x"]) == {
        "id": "repeated",
        "limit": "missing",
        "x": "extra",
    }
