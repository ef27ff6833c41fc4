"""Tests for the analysis tools and the CLI."""

import logging
from collections import Counter

import pytest
from pyspark.errors import ParseException

from assaymill.cli import EXIT_BAD_INPUT, EXIT_REJECTED, main
from assaymill.operators.search import run_sql, search
from assaymill.plans.analysis.searches import (
    dataset_search,
    latest_samples,
    positive_range_search,
)
from assaymill.sources.datasets import load_dataset
from tests.comparing import assert_rows, get_executed_plan


@pytest.fixture
def dataset(tmp_path):
    (tmp_path / "runs.csv").write_text(
        "id,Site Name,value\n1,north,1\n2,north,3\n3,,5\n"
    )
    return str(tmp_path / "runs.csv")


def test_invalid_predicate_is_reported_without_failing_other_searches(spark, dataset):
    predicates = {
        "found": "value > 2",
        "nothing": "value > 9",
        "unknown column": "valeu > 2",
        "bad syntax": "value >",
        "not a condition": "value",
        "fails on a row": "1 / (value - 3) > 0",
        "bad cast": "`Site Name` > 1",
    }
    result_df = search(load_dataset(spark, dataset), predicates)
    expected = [
        ("found", "match", 2, False),
        ("found", "match", 3, False),
        ("nothing", "no_match", None, False),
    ]
    expected += [(name, "error", None, True) for name in list(predicates)[2:]]
    assert_rows(
        result_df.selectExpr(
            "search_name", "outcome", "id", "error_message IS NOT NULL"
        ),
        expected,
    )


def test_run_sql_executes_query_verbatim_and_is_read_only(spark):
    query = "WITH odd AS (SELECT * FROM dataset WHERE id % 2 = 1) SELECT '{id}', id FROM odd ORDER BY id DESC; "
    assert run_sql(spark.range(4), query).collect() == [("{id}", 3), ("{id}", 1)]
    assert not spark.catalog.tableExists("dataset")
    with pytest.raises(ParseException):
        run_sql(spark.range(4), "DROP TABLE dataset")


def test_range_search_logs_matches_and_pushes_down_filters(spark, lab, caplog):
    with caplog.at_level(logging.INFO, "assaymill"):
        matches_df = positive_range_search(spark, lab)
    assert (
        f"{matches_df.count()} samples match" in caplog.text
        and caplog.text.count("'sample_id'") == 3
    )
    assert "EqualNullSafe(cancer_detected,Yes)" in get_executed_plan(matches_df)


def test_latest_samples_does_not_shuffle(spark, lab):
    assert "Exchange" not in get_executed_plan(latest_samples(spark, lab))


@pytest.mark.parametrize(
    "command, expected",
    [
        (["search", "id = 1"], [("id = 1", "match", None, 1, "north", 1)]),
        (["sql", "SELECT sum(value) AS total FROM dataset"], [(9,)]),
        (
            ["histogram", "value", "--bins", "2"],
            [("value", 0, None, 1.0, 3.0, 1), ("value", 1, None, 3.0, 5.0, 2)],
        ),
        (["histogram", "Site Name"], [("Site Name", None, "north", None, None, 2)]),
        (["counts"], [("Site Name", "north", 2)]),
        (
            ["boxplot", "value", "--by", "Site Name"],
            [
                ("north", "value", 2, 1.5, 2.0, 2.5, 1.0, 3.0, 0),
                (None, "value", 1, 5.0, 5.0, 5.0, 5.0, 5.0, 0),
            ],
        ),
    ],
    ids=lambda value: value[0] if isinstance(value[0], str) else "",
)
def test_dataset_commands(spark, dataset, tmp_path, command, expected):
    output_path = str(tmp_path / "answer.parquet")
    assert main([command[0], dataset, *command[1:], "--save", output_path]) == 0
    assert_rows(load_dataset(spark, output_path), expected)


def test_queries_are_listed_and_run_by_name(spark, lab, capsys):
    assert main(["list"]) == 0
    assert "stream_latest_results: Follow the result feed" in capsys.readouterr().out
    assert main(["run", "latest_samples", "--tables", lab]) == 0
    assert "run_date" in capsys.readouterr().out


def test_exit_codes(spark, dataset, tmp_path):
    batch_args = [
        "batch",
        "--cohorts",
        dataset,
        "--registrations",
        dataset,
        "--output",
        str(tmp_path / "out"),
    ]
    assert main([*batch_args, "--results", dataset]) == EXIT_REJECTED
    assert main([*batch_args, "--results", "lost.csv"]) == EXIT_BAD_INPUT
    assert main(["monitor", "runs.json"]) == EXIT_BAD_INPUT
    assert main(["counts", dataset, "--save", dataset]) == EXIT_BAD_INPUT
    assert main(["run", "no_such_query", "--tables", str(tmp_path)]) == EXIT_BAD_INPUT


@pytest.mark.parametrize(
    "gate", ["study_batch_run", "join_key_violations", "contract_failure_cases"]
)
def test_failed_quality_gate_fails_command_and_reports_errors(
    spark, conflicting, tmp_path, monkeypatch, caplog, gate
):
    monkeypatch.setattr("assaymill.cli._DEFAULT_OUTPUTS", str(tmp_path))
    assert main(["run", gate, "--tables", conflicting]) == EXIT_REJECTED
    if gate == "join_key_violations":
        assert "keys repeat in cohorts, results, subjects" in caplog.text
    else:
        assert list(tmp_path.glob(f"{gate}-*/**/*.csv/part-*"))


def test_predicates_on_double_columns_are_pushed_down(spark, lab):
    assert "GreaterThan(detection_value,0.5)" in get_executed_plan(
        dataset_search(spark, lab)
    )


def test_predicates_treat_nan_as_null(spark):
    values_expr = "explode(array(double('nan'), NULL, 0D, 2D))"
    df = spark.sql(f"SELECT {values_expr} AS x").selectExpr("x", f"{values_expr} AS y")
    predicates = [
        "x > 1",
        "NOT X < 1",
        "x IS NULL",
        "x <=> y",
        "x > 1 OR y IS NULL",
        "NOT (x > 1 AND y > 1)",
    ]
    result_df = search(df, {predicate: predicate for predicate in predicates}).select(
        "search_name", "x", "y"
    )
    nan_as_null_df = df.selectExpr("nanvl(x, NULL) AS x", "nanvl(y, NULL) AS y")
    expected = [
        (predicate, *row)
        for predicate in predicates
        for row in nan_as_null_df.filter(predicate).collect()
    ]
    assert Counter(result_df.collect()) == Counter(expected)
