"""Tests for reading and writing CSV and Parquet."""

import math
import random

import pytest
from pyspark.errors import AnalysisException

from assaymill.operators.cleaning import normalize_columns
from assaymill.plans.analysis.tools import validate_csv_files
from assaymill.session import session_settings
from assaymill.sources import csv_files
from assaymill.sources.csv_files import (
    CsvFiles,
    MalformedCsvError,
    read_header_and_records,
)
from assaymill.sources.datasets import (
    load_dataset,
    read_csv_text,
    write_csv,
    write_parquet,
)
from assaymill.sources.workspace import checkpoint
from tests.comparing import assert_rows, get_executed_plan, work_done
from tests.slow_uploads import validate_csv


@pytest.fixture(params=["whole files", "split files"])
def either_split(request, spark):
    """Run a test with default settings, then again with many input splits and small Arrow batches."""
    settings = {
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.files.minPartitionNum": 12,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with session_settings(spark, settings if request.param == "split files" else {}):
        yield


def write_csv_file(folder, text, name="data.csv"):
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, either_split):
    # Fuzz with text built from every character that is special to a CSV parser.
    rng, tokens = random.Random(3), [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "\0",
        "é",
        "𝛄",
        "﻿",
        "a",
    ]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(2))
        for _ in range(3000)
    ]
    df = spark.createDataFrame(
        [*rows, (None, None), ("a", None)], "first string, last string"
    )
    assert write_csv(df, str(tmp_path / "out.csv")) == 3002
    assert_rows(load_dataset(spark, str(tmp_path / "out.csv")), df)


def test_types_are_inferred_from_all_values(spark, tmp_path, either_split):
    lines = [
        "id,gaps,late text,flag,no.values,ratio",
        *([" 1,2,3,TRUE,NA,1e-1"] * 2000),
        "-2,,x,false,,inf",
    ]
    df = load_dataset(spark, write_csv_file(tmp_path, "\n".join(lines), "v1.2.CSV"))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "boolean",
        "double",
        "double",
    ]
    assert_rows(
        df.distinct(),
        [(1, 2.0, "3", True, None, 0.1), (-2, None, "x", False, None, math.inf)],
    )


def test_reads_spreadsheet_exports(spark, tmp_path, either_split):
    text = '﻿"Sample ID",Note (free)\r\n1, padded \r\n\r\n2\r\n3,"two\r\nlines, ""quoted"""\r\n4,"NA"\r\n'
    df = normalize_columns(read_csv_text(spark, write_csv_file(tmp_path, text)))
    assert df.columns == ["sample_id", "note"]
    assert_rows(
        df,
        [("1", " padded "), ("2", None), ("3", 'two\r\nlines, "quoted"'), ("4", None)],
    )
    assert df.count() == 4


@pytest.mark.parametrize("note", ["2", '"two\nlines"'])
def test_record_with_extra_fields_is_rejected(spark, tmp_path, either_split, note):
    with pytest.raises(
        MalformedCsvError, match="data.csv is malformed: long_record in record 2"
    ):
        read_csv_text(
            spark, write_csv_file(tmp_path, f"a,b\n1,{note}\n\n3,4,5\n")
        ).select("b").collect()


@pytest.mark.parametrize("note", ["2", '"two\nlines"'])
def test_part_files_with_mismatched_headers_are_rejected(
    spark, tmp_path, either_split, note
):
    write_csv_file(tmp_path, f"x0,x1\n1,{note}\n", "one.csv")
    write_csv_file(tmp_path, "x1,x0\n2,1\n", "two.csv")
    with pytest.raises(MalformedCsvError, match="two.csv has another header"):
        read_csv_text(spark, str(tmp_path)).collect()


def test_multiline_field_resembling_records_can_span_splits(
    spark, tmp_path, either_split
):
    note = "\n\n".join(f"{i},fake" for i in range(500))
    path = write_csv_file(tmp_path, f'id,"two\nlines"\n1,"{note}"\n"2\n","\n"\n3,last')
    assert_rows(read_csv_text(spark, path), [("1", note), ("2\n", "\n"), ("3", "last")])


def test_multiline_records_are_not_reshuffled_on_each_read(spark, tmp_path):
    df = read_csv_text(spark, write_csv_file(tmp_path, 'id,note\n1,"two\nlines"\n'))
    assert "hashpartitioning" not in get_executed_plan(df)


def test_sparse_multiline_records_do_not_checkpoint_every_line(
    spark, tmp_path, monkeypatch
):
    checkpoints = []
    monkeypatch.setattr(
        csv_files,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    texts = [
        "id,note",
        *(f'{i},"a\nb"' if i % 5000 == 0 else f'{i},"a,b"' for i in range(25_000)),
    ]
    records_df = CsvFiles(spark, write_csv_file(tmp_path, "\n".join(texts))).records()
    assert sum(df.count() for df in checkpoints) < 100
    assert sorted(map(tuple, records_df.select("number", "text").collect())) == list(
        enumerate(texts)
    )


@pytest.mark.parametrize(
    "parts, is_read_in_place",
    [
        (
            ['﻿a,b\r\n1,"x,""y"""\n\r\n2\n \n3,5" tube\r\r\n', "a,b\r\n4,last", "a,b"],
            True,
        ),
        (["\n\r\na,b\n1,2\n1,2\n"], True),
        (["a,b\n1,2\na,b\n"], False),
        (["a,b\n1,2\r"], False),
        (["﻿a,b\n1,2\n\r"], False),
        (["a,b\n1,2\n", '"a",b\n3,4\n'], False),
        (["a,b\n1,2\n", 'a,b\n3,"\n4,5\n"\n'], False),
    ],
)
def test_lines_are_materialized_only_when_positions_are_needed(
    spark, tmp_path, parts, is_read_in_place
):
    for i, text in enumerate(parts):
        write_csv_file(tmp_path, text, f"{i}.csv")
    files = CsvFiles(spark, str(tmp_path))
    with session_settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": 5, "spark.sql.files.maxPartitionNum": 3},
    ):
        header, records_df = read_header_and_records(spark, str(tmp_path))
    assert (header, bool(records_df.inputFiles())) == (["a", "b"], is_read_in_place)
    assert_rows(records_df, files.records().filter("number > 0").select("text"))


def test_dataset_without_multiline_records_is_validated_in_one_pass(
    spark, tmp_path, either_split
):
    row_count = 50_000
    path = write_csv_file(tmp_path, "id,note\n" + '1,"a,b"\n' * row_count)
    with work_done(spark) as metrics:
        df = read_csv_text(spark, path)
    assert row_count < metrics["rows_read"] < 2 * row_count
    assert df.count() == row_count


def test_open_quote_is_detected_at_end_of_large_file(spark, tmp_path, either_split):
    unquoted_csv = "id,note\n" + "1,a\n" * 50_000
    df = read_csv_text(
        spark, write_csv_file(tmp_path, unquoted_csv + ',\n\n2,"two\n3,lines"\n')
    )
    assert_rows(
        df.groupBy("id", "note").count(),
        [("1", "a", 50_000), (None, None, 1), ("2", "two\n3,lines", 1)],
    )
    # This synthetic file is deliberately truncated.
    with pytest.raises(
        MalformedCsvError, match="cut.csv is malformed: open_quote in record 50001"
    ):
        read_csv_text(
            spark,
            write_csv_file(tmp_path, unquoted_csv + '2,"never closed\n', "cut.csv"),
        )


def test_header_is_detected_after_leading_empty_lines(spark, tmp_path):
    df = read_csv_text(
        spark, write_csv_file(tmp_path, "\n" * 50_000 + "id,note\n1,a\n")
    )
    assert df.columns == ["id", "note"]
    assert_rows(df, [("1", "a")])


def test_empty_part_file_among_valid_parts_is_rejected(spark, tmp_path):
    write_csv_file(tmp_path, "a,b\n1,2\n", "one.csv")
    write_csv_file(tmp_path, "", "two.csv")
    with pytest.raises(MalformedCsvError, match="two.csv is malformed: no_header"):
        read_csv_text(spark, str(tmp_path))


def test_quotes_inside_unquoted_fields_are_literal(spark, tmp_path, either_split):
    path = write_csv_file(tmp_path, 'id,note\n1,5" tube\n2,"two\nlines"\n3,7" tube\n')
    assert_rows(
        read_csv_text(spark, path),
        [("1", '5" tube'), ("2", "two\nlines"), ("3", '7" tube')],
    )


def test_reads_mixed_line_endings_within_and_across_part_files(
    spark, tmp_path, either_split
):
    write_csv_file(tmp_path, ",id,v\r\n0,1,a\r\n1,9001,x\n2,9002,\r\n", "one.csv")
    write_csv_file(
        tmp_path, ',id,v\n3,3,Finished\r\n  \n4,"a"b,"c\r\nx"\r\n', "two.csv"
    )
    expected = [
        ("0", "1", "a"),
        ("1", "9001", "x"),
        ("2", "9002", None),
        ("3", "3", "Finished"),
        ("  ", None, None),
    ]
    assert_rows(read_csv_text(spark, str(tmp_path)), [*expected, ("4", "ab", "c\r\nx")])


@pytest.mark.parametrize(
    "text, fault",
    [('a\n1\n"cracked tube\n3\n', "open_quote in record 2"), ("", "no_header")],
)
def test_malformed_file_raises_error_with_file_name(spark, tmp_path, text, fault):
    with pytest.raises(MalformedCsvError, match=f"data.csv is malformed: {fault}"):
        load_dataset(spark, write_csv_file(tmp_path, text))


@pytest.mark.parametrize("split_bytes", [1_000_000, 5])
def test_csv_validation_matches_reference_parser(spark, tmp_path, split_bytes):
    # Fuzz with random, often malformed files.
    rng = random.Random(4)
    tokens = ['"', '"', ",", "\n", "\n", "\r", "\r\n", " ", "é", "NA", "x"]
    prefixes = ["", "a,b,c,d\n", "\ufeffa,b,c\r\n", "\ufeff"]
    texts = [
        rng.choice(prefixes) + "".join(rng.choices(tokens, k=rng.randrange(20)))
        for _ in range(300)
    ]
    for i, text in enumerate(texts):
        write_csv_file(tmp_path, text, f"file {i:03}.csv")
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 8,
    }
    with session_settings(spark, settings):
        report = (
            validate_csv_files(spark, str(tmp_path))
            .orderBy("path")
            .drop("path")
            .collect()
        )
    assert list(zip(texts, map(tuple, report), strict=True)) == [
        (text, validate_csv(text)) for text in texts
    ]


def test_blank_and_duplicate_headers_get_unique_column_names(
    spark, tmp_path, either_split
):
    df = read_csv_text(spark, write_csv_file(tmp_path, ',a,a\n0,1,"2\n"\n'))
    assert len(set(df.columns)) == 3
    assert_rows(df, [("0", "1", "2\n")])


@pytest.mark.parametrize(
    "name, extension",
    [("data.json", "json"), ("data.csv.GZ", "gz"), ("v1.csv/parquet", "")],
)
def test_unsupported_extension_is_reported_in_error(spark, name, extension):
    with pytest.raises(ValueError, match=f"extension '{extension}'"):
        load_dataset(spark, name)


def test_missing_dataset_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_dataset(spark, str(tmp_path / "absent.parquet"))


@pytest.mark.parametrize(
    "write, name", [(write_csv, "out.csv"), (write_parquet, "out.parquet")]
)
def test_writers_overwrite_even_with_no_rows(spark, tmp_path, write, name):
    path = str(tmp_path / name)
    assert [write(spark.range(row_count), path) for row_count in (5, 0)] == [5, 0]
    df = load_dataset(spark, path)
    assert (df.columns, df.count()) == (["id"], 0)


@pytest.mark.parametrize("headers", [("Sample ID", "sample_id"), ("a", "(note)")])
def test_duplicate_or_empty_normalized_headers_are_rejected(spark, headers):
    with pytest.raises(ValueError, match="empty or clashing"):
        normalize_columns(spark.createDataFrame([(1, 2)], list(headers)))
