"""Tests for reading directories with many small CSV files."""

import gzip
import random

import pytest

from assaymill.plans.analysis.tools import validate_csv_files
from assaymill.session import session_settings
from assaymill.sources.csv_files import CsvFiles, MalformedCsvError
from assaymill.sources.datasets import read_csv_text
from tests.comparing import assert_rows
from tests.slow_uploads import validate_csv

DISTRIBUTED_LISTING_CONF = {"spark.assaymill.listedFiles": 0}


def store(directory, files):
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def test_many_small_files_use_few_partitions_and_no_driver_listing(
    spark, tmp_path, monkeypatch
):
    # Synthetic test data: deliberately malformed files.
    rng = random.Random(5)
    tokens = [
        '"',
        '"',
        ",",
        "\n",
        "\n",
        "\r",
        "\r\n",
        " ",
        "é",
        "𝛄",
        "\ufeff",
        "NA",
        "x",
    ]
    prefixes = ["", "a,b,c,d\n", "\ufeffa,b,c\r\n", "\ufeff"]
    texts = [
        rng.choice(prefixes) + "".join(rng.choices(tokens, k=rng.randrange(20)))
        for _ in range(4000)
    ]
    input_dir = store(
        tmp_path, {f"{i:04}.csv": text.encode() for i, text in enumerate(texts)}
    )
    monkeypatch.setattr(
        type(spark.range(0)),
        "inputFiles",
        lambda _: pytest.fail("all paths were gathered"),
    )
    assert (
        CsvFiles(spark, input_dir).records().rdd.getNumPartitions()
        <= spark.sparkContext.defaultParallelism
    )
    report = validate_csv_files(spark, input_dir).orderBy("path").drop("path").collect()
    assert list(zip(texts, map(tuple, report), strict=True)) == [
        (text, validate_csv(text)) for text in texts
    ]


def test_distributed_listing_matches_spark_reader(spark, tmp_path):
    # Synthetic test data: unusual file names and invalid byte sequences.
    names = [
        "a b%20+#?.csv",
        "[x]{y}*^.csv",
        "d/e/z.txt",
        "_day=1/z.csv",
        "_SUCCESS",
        ".z",
        "_tmp/z",
        "z._COPYING_",
    ]
    files = dict.fromkeys(names, b"a,b\n1,2\n") | {
        "empty.csv": b"",
        "latin.csv": b'a,b\ncaf\xe9,"\xff\n"\n',
        "packed.csv.gz": gzip.compress(b"a,b\n1,2\n3,4\n"),
        "large [1] 5%.csv": b"a,b\n" + (b'1,"two\n' + b"x" * 1000 + b'"\n') * 1100,
    }
    input_dir = store(tmp_path, files)
    expected = validate_csv_files(spark, input_dir)
    with session_settings(spark, DISTRIBUTED_LISTING_CONF):
        report_df = validate_csv_files(spark, input_dir)
    assert (report_df.dtypes, report_df.count()) == (expected.dtypes, 8)
    assert_rows(report_df, expected)


def test_multi_file_dataset_loads_unless_a_file_is_malformed(spark, tmp_path):
    with session_settings(spark, DISTRIBUTED_LISTING_CONF):
        input_dir = store(
            tmp_path, {"one.csv": b'a,b\n1,"x\ny"\n', "two.csv": b"a,b\r\n2"}
        )
        assert_rows(read_csv_text(spark, input_dir), [("1", "x\ny"), ("2", None)])
        with pytest.raises(
            MalformedCsvError, match="three.csv is malformed: open_quote in record 2"
        ):
            read_csv_text(spark, store(tmp_path, {"three.csv": b'a,b\n3,4\n5,"'}))
