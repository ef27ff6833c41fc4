"""Tests for removing boilerplate lines that repeat across sites."""

import re

from assaymill.llm.boilerplate import find_boilerplate_lines, remove_boilerplate
from assaymill.llm.queries import cross_site_lines
from assaymill.llm.sql import TEXTS_WITHOUT_CROSS_SITE_LINES
from tests.comparing import assert_matches_sql, get_executed_plan
from tests.llm.made_up import (
    assert_clashing_columns_intact,
    documents,
    with_clashing_columns,
)


def test_stored_documents_match_sql_without_python_udfs(spark, lab):
    result = cross_site_lines(spark, lab)
    assert_matches_sql(result, TEXTS_WITHOUT_CROSS_SITE_LINES, lab)
    assert result.where("n_lines_removed > 0").count() and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(result)
    )


def test_threshold_counts_distinct_sites_not_occurrences(spark, large_table_strategies):
    cases = [
        ("a", "menu\nown\n\nrare\nmenu", "own\n\nrare"),
        ("b", " menu\t\r\nrare\n \n", "rare\n \n"),
        ("c", "menu", ""),
        ("c", "menu", ""),
        (None, "rare\nmenu\nMenu", "rare\nMenu"),
        ("a", "own\n" * 50, "own\n" * 50),
        ("d", "menu\nlong\n" * 100_000, "long\n" * 100_000),
        ("e", None, None),
        ("f", "", ""),
    ]
    sources, texts, expected = zip(*cases)
    ids = [0, 1, 2, 2, 4, 5, 6, 7, None]
    df = with_clashing_columns(
        documents(spark, texts, sources, ids), "n_lines", "doomed"
    )
    rows = sorted(
        remove_boilerplate(df, 3).collect(),
        key=lambda row: (row.doc_id is None, row.doc_id),
    )
    assert tuple(row.text for row in rows) == expected
    assert [row.n_lines_removed for row in rows] == [2, 1, 1, 1, 1, 0, 100_000, 0, 0]
    assert [row.n_lines for row in rows] == [5, 4, 1, 1, 3, 51, 200_001, 0, 1]
    assert_clashing_columns_intact(rows)
    assert remove_boilerplate(df.limit(0)).count() == 0


def test_removes_only_boilerplate_from_syndicated_articles(spark):
    texts = ["title\nstory\nmenu"] * 40 + [
        "one\nmenu",
        "two\nmenu",
        "title\nstory retold",
    ]
    cleaned_df = remove_boilerplate(
        documents(spark, texts, [f"site{n}" for n in range(20)]), 3
    ).orderBy("doc_id")
    assert [row.text for row in cleaned_df.collect()] == ["title\nstory"] * 40 + [
        "one",
        "two",
        "title\nstory retold",
    ]


def test_site_counts_are_exact_near_threshold(spark):
    site_counts = [5, *range(990, 1010), 5000]
    df = spark.createDataFrame([(n,) for n in site_counts], "line bigint")
    df = df.selectExpr("line", "explode(sequence(1, line)) AS n").selectExpr(
        "line", "xxhash64(line, n) AS site"
    )
    boilerplate = {row.line: row for row in find_boilerplate_lines(df, 1000).collect()}
    assert (
        sorted(boilerplate) == [*range(1000, 1010), 5000]
        and not boilerplate.pop(5000).is_exact
    )
    assert all(row.is_exact and row.sites == line for line, row in boilerplate.items())
