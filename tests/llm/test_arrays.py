"""Tests for the flat-array helpers against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from assaymill.llm.arrays import union_roots, chunk_slices, shingle_hashes, split_words
from assaymill.llm.frames import bounded_sample, map_groups

TEXTS = st.lists(st.text("ab \n\0é", max_size=40), max_size=6)


def is_same_partition(values, labels):
    return (
        len(set(values))
        == len(set(labels))
        == len(set(zip(values, labels, strict=True)))
    )


@settings(deadline=None)
@given(TEXTS)
def test_word_and_shingle_hashes_match_iff_values_are_equal(texts):
    expected = [re.findall(rb"[^ \n]+", text.encode()) for text in texts]
    flat_words = [word for words in expected for word in words]
    actual = split_words(pa.array(["skipped", *texts])[1:])
    assert actual.spellings().to_pylist()[::2] == flat_words
    assert np.diff(actual.offsets).tolist() == list(map(len, expected))
    assert is_same_partition(flat_words, actual.hashes())
    shingles = [
        tuple(words[i : i + 3])
        for words in expected
        if words
        for i in range(max(1, len(words) - 2))
    ]
    assert is_same_partition(
        shingles, shingle_hashes(actual.hashes(), actual.offsets, 3)[0]
    )


def test_chunk_slices_respect_size_limit_and_cover_all_items():
    assert list(chunk_slices(np.array([3, 3, 9, 1, 5]), 6)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_union_roots_returns_minimum_of_each_component():
    assert union_roots(
        np.arange(6), np.array([5, 4, 3]), np.array([4, 1, 2])
    ).tolist() == [0, 1, 2, 2, 1, 1]


def test_map_groups_keeps_groups_intact_across_arrow_batches(
    spark, large_table_strategies
):
    df = spark.range(500).selectExpr("bigint(sqrt(id)) AS key")
    counts = map_groups(
        df,
        "key",
        lambda t: [t.group_by("key").aggregate([([], "count_all")])],
        "key long, n long",
    )
    assert sorted(counts.collect()) == sorted(df.groupBy("key").count().collect())


def test_sample_is_bounded_stratified_and_deterministic(spark):
    df = spark.range(5000).selectExpr("id", "if(id < 20, 'rare', 'common') AS kind")
    sample = bounded_sample(df, ["id"], 200, "kind").collect()
    assert 90 < len(sample) <= 200 and sum(row.kind == "rare" for row in sample) == 20
    assert sorted(sample) == sorted(
        bounded_sample(df.repartition(3), ["id"], 200, "kind").collect()
    )
