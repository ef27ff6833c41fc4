"""Table-driven tests for value parsing, normalization and column helpers."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from assaymill.functions.columns import sql_literals, numeric_columns, quoted
from assaymill.functions.dates import to_day
from assaymill.functions.numbers import canonical_number, to_number, to_whole_id
from assaymill.functions.text import (
    NULL_MARKERS,
    contains_keyword,
    header_name,
    normalized_name,
    strip,
    unless_missing,
)

HEADERS = {
    "Cancer Detected (Yes/No)": "cancer_detected",
    "a (x) b (y)": "a_b",
    "a(x)b": "ab",
    "a (x (y) z)": "a_z",
    "a (x\ny)": "a_x_y",
    "__Date--of Run ": "date_of_run",
    "Größe² n°": "größe²_n",
    "(notes)": "",
}


@pytest.fixture
def check(spark):
    def check_cases(build_expr, cases):
        df = spark.createDataFrame([(text,) for text in cases], "text string")
        assert dict(df.selectExpr("text", build_expr("text")).collect()) == cases

    return check_cases


def test_null_markers_require_exact_match(check):
    check(
        unless_missing,
        dict.fromkeys([*NULL_MARKERS, None])
        | {text: text for text in (" NA", "NAN", "none", " ")},
    )


def test_parses_numbers(check):
    numbers = {
        "1e-3": 0.001,
        ".5": 0.5,
        "5.": 5.0,
        "2E+1": 20.0,
        " -1\t": -1.0,
        "+INF": math.inf,
        "1e999": math.inf,
    }
    invalid_values = [
        "1,5",
        "5%",
        "1d",
        "1f",
        "0x1p3",
        "NAN",
        ".",
        "1e",
        "1 2",
        "İnf",
        "٣",
        None,
    ]
    check(to_number, numbers | dict.fromkeys(invalid_values))


def test_parses_integer_ids(check):
    ids = {
        "12": 12,
        " +12.00 ": 12,
        "-3": -3,
        "0" * 30 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
        f"{-2**63}.0": -(2**63),
    }
    check(
        to_whole_id, ids | dict.fromkeys(["12.5", "1e2", "abc", ".0", str(2**63), None])
    )


def test_canonical_number_groups_by_numeric_equality(spark):
    expected_groups = [["0.50", "5e-1"], ["100.0", "1e2"], ["-0e0", "0"]]
    expected_groups += [[str(10**16), "1e16"], [str(10**16 + 1)], [str(2**63 - 1)]]
    df = spark.createDataFrame(
        [(text,) for group in expected_groups for text in group], "text string"
    )
    grouped_df = df.groupBy(F.expr(canonical_number("text"))).agg(
        F.sort_array(F.collect_list("text"))
    )
    assert sorted(group for _, group in grouped_df.collect()) == sorted(expected_groups)


def test_parses_dates(check):
    dates = dict.fromkeys(
        ["2024-02-03", "3/2/2024", "03/02/2024"], date(2024, 2, 3)
    ) | {"29/2/2024": date(2024, 2, 29)}
    check(
        to_day,
        dates
        | dict.fromkeys(
            [
                "29/2/2023",
                "2024-2-3",
                "2024-02-03\n",
                "3/2/24",
                "2024",
                "1/1/0000",
                None,
            ]
        ),
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    inner_spaces = "a" + " " * 200_000 + "b"
    check(
        strip, {" \ta b\x85\n": "a b", "​a": "​a", "  ": "", inner_spaces: inner_spaces}
    )


def test_keyword_match_is_literal_and_ignores_only_ascii_case(check):
    cases = {
        "x\nÉa.B (5%) y": True,
        "Éa.b (5%)": True,
        "éa.b (5%)": False,
        "Éaxb (5%)": False,
        None: None,
    }
    check(lambda column: contains_keyword(column, "ÉA.b (5%)"), cases)


def test_header_normalization_matches_in_sql_and_python(check):
    cases = HEADERS | {name: name for name in HEADERS.values()}
    check(header_name, cases)
    assert {field: normalized_name(field) for field in cases} == cases


def test_sql_identifiers_and_literals_are_escaped(spark):
    texts = ["it's", "back\\slash\\", "`tick`.dot", "two\nlines", "${env:HOME}", "--"]
    row = (
        spark.range(1)
        .selectExpr(*(f"{sql_literals(text)} AS {quoted(text)}" for text in texts))
        .first()
    )
    assert row.asDict() == {text: text for text in texts}


def test_numeric_columns_includes_ids_and_excludes_booleans(spark):
    df = spark.createDataFrame(
        [], "id bigint, flag boolean, price decimal(5, 2), name string, value float"
    )
    assert numeric_columns(df) == ["id", "price", "value"]
