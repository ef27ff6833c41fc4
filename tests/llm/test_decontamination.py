"""Tests for benchmark contamination detection against SQL and brute-force references."""

import random
import re

import pytest

from assaymill.llm.decontamination import find_contamination
from assaymill.llm.queries import benchmark_overlaps
from assaymill.llm.sql import BENCHMARK_OVERLAPS
from tests.comparing import assert_matches_sql
from tests.llm.made_up import (
    assert_clashing_columns_intact,
    documents,
    make_text,
    with_clashing_columns,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_search(text, items, window):
    tokens = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, passage in (
        (item_id, reference_tokenize(passage)) for item_id, passage in items
    ):
        width = min(window, len(passage))
        ngrams = {
            tuple(passage[start : start + width])
            for start in range(len(passage) - width + 1)
            if width
        }
        for start in range(len(tokens)):
            if tuple(tokens[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(tokens),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


def assert_matches_brute_force(spark, texts, items, window, **options):
    df = with_clashing_columns(documents(spark, texts).coalesce(2), "n_words")
    rows = (
        find_contamination(
            df, spark.createDataFrame(items, ITEMS_SCHEMA), window, **options
        )
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (row.n_words, row.hit_words, row.item_ids, row.contaminated) for row in rows
    ]
    assert actual == [reference_search(text, items, window) for text in texts]
    assert_clashing_columns_intact(rows)


def test_stored_documents_match_sql(spark, lab):
    result = benchmark_overlaps(spark, lab)
    assert_matches_sql(result, BENCHMARK_OVERLAPS, lab)
    assert result.filter("contaminated").count()


def test_injected_passages_and_edge_cases_match_brute_force(spark):
    passage = words(30, 1)
    items = [
        (9, " ".join(passage)),
        (10, " ".join(passage[5:20])),
        (10, "École 42"),
        (None, "nameless"),
    ]
    items += [(3, None), (4, "?!"), (9, " ".join(passage))]
    texts = [
        " ".join(passage[:9]),
        " ".join(passage[9:18]),
        ",\n".join(passage[3:17]).upper(),
        None,
        "",
        "...",
    ]
    texts += ["ÉCOLE_42", "école 42", "École 421", "École 42", "École 42", "nameless"]
    texts += [make_text(100_000, 2) + " " + " ".join(passage[20:])]
    assert_matches_brute_force(spark, texts, items, 10)


@pytest.mark.parametrize("window, shard_bytes", [(1, 10_000), (4, 10_000), (10, 1000)])
def test_dense_overlaps_match_brute_force_with_one_or_more_shards(
    spark, window, shard_bytes
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(200))) for _ in range(60)]
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randrange(3, 16))))
        for item_id in range(30)
    ]
    assert_matches_brute_force(spark, texts, items, window, shard_bytes=shard_bytes)


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, ["some words", None], [], 10)
    assert (
        find_contamination(
            documents(spark, []), spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
