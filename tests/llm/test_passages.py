"""Tests for suffix arrays and repeated passage removal against brute-force references."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assaymill.llm.passages import remove_repeated_passages
from assaymill.llm.queries import repeated_passages
from assaymill.llm.suffix_array import common_prefix_lengths, sort_suffixes
from tests.comparing import assert_rows, get_executed_plan, read_stored_rows
from tests.llm.made_up import documents, mutate_text, make_text, with_clashing_columns


def reference_remove_passages(texts, length):
    """Yield (byte count, removed byte count, removed spans, retained bytes) for each text, in order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        retained = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield len(data), sum(removed_mask), [
            match.span() for match in re.finditer(b"\1+", removed_mask)
        ], retained


def collect_results(result):
    rows = result.orderBy(result.doc_id.asc_nulls_last(), "n_removed").collect()
    return [
        (row.n_bytes, row.n_removed, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=70).map(bytes),
    st.integers(1, 30),
)
def test_suffix_and_lcp_arrays_match_brute_force(data, depth):
    suffix_array = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    expected = [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert (
        common_prefix_lengths(
            np.frombuffer(data, np.uint8), suffix_array, depth
        ).tolist()
        == expected
    )


def test_stored_documents_match_brute_force_with_single_scan(spark, lab):
    rows = sorted(read_stored_rows(lab, "documents"), key=lambda row: row["doc_id"])
    expected = [
        (
            row["doc_id"],
            size,
            n_removed,
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for row, (size, n_removed, spans, retained) in zip(
            rows, reference_remove_passages([row["text"] for row in rows], 100)
        )
    ]
    result = repeated_passages(spark, lab)
    assert_rows(result, expected)
    assert get_executed_plan(result).partition("Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize(
    "sizes", [{}, {"block_bytes": 5000, "bucket_bytes": 600}], ids=["roomy", "salted"]
)
def test_injected_passages_and_edge_cases_match_brute_force(spark, sizes):
    passage = make_text(60, 0)
    base = make_text(200, 1)
    min_passage = "<" + make_text(40, 2)[:98] + ">"
    texts = [
        f"{make_text(i % 30, 100 + i)} {passage} {make_text(i % 7, 300 + i)}"
        for i in range(150)
    ]
    texts += [mutate_text(base, 3, seed) for seed in range(40)] + [
        base,
        base,
        None,
        "",
        "short",
        "short",
    ]
    texts += [
        f"1{min_passage}2",
        f"3{min_passage}4",
        f"5{min_passage[:-1]}6",
        min_passage[:50],
        min_passage[50:],
    ]
    texts += [
        "a" * 101,
        "a" * 70_000,
        "\0" * 300,
        "é" * 150,
        "ab " * 30_000,
        make_text(15_000, 3) * 2,
    ]
    random.Random(0).shuffle(texts)
    df = with_clashing_columns(documents(spark, texts), "kept", "n_bytes")
    assert collect_results(remove_repeated_passages(df, **sizes)) == list(
        reference_remove_passages(texts, 100)
    )


@pytest.mark.parametrize("length", [1, 7, 13])
def test_short_windows_on_binary_alphabet_match_brute_force(
    spark, large_table_strategies, length
):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]
    result = remove_repeated_passages(
        documents(spark, texts), length, bucket_bytes=2000
    )
    assert collect_results(result) == list(reference_remove_passages(texts, length))


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = make_text(30, 1)
    other_text = make_text(30, 2)
    df = documents(
        spark,
        [text, text, text, other_text + "!", other_text + "?"],
        ids=[5, 5, None, 7, 7],
    )
    removed_counts = [row[1] for row in collect_results(remove_repeated_passages(df))]
    assert removed_counts == [0, 0, 0, len(other_text), len(text)]
    assert remove_repeated_passages(df.limit(0)).count() == 0


def test_duplicate_rows_exceeding_block_size_do_not_skew_partitions(spark):
    texts = [make_text(30, 1), make_text(30, 1) + "!", None]
    df = (
        documents(spark, texts)
        .selectExpr("*", "explode(sequence(1, if(doc_id = 0, 1, 2000)))")
        .repartition(8)
    )
    result = remove_repeated_passages(df, block_bytes=5000)
    first, second, third = reference_remove_passages(texts, 100)
    assert collect_results(result) == [first] + [second] * 2000 + [third] * 2000
    assert (
        max(
            row["count"]
            for row in result.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1000
    )
