"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import pytest

from assaymill.llm.chosen_paths import required_repetitions
from assaymill.llm.near_duplicates import JaccardJoin
from assaymill.llm.queries import near_duplicate_classes
from tests.comparing import assert_rows, read_stored_rows
from tests.llm.made_up import (
    assert_clashing_columns_intact,
    documents,
    mutate_text,
    make_text,
    with_clashing_columns,
    words,
)


def reference_clusters(texts, threshold=0.8):
    """Return each text's index, the smallest index in its cluster and its number of near-duplicates."""
    tokenized = [(text or "").lower().split() for text in texts]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    adjacency = [
        [
            j
            for j, right in enumerate(shingles)
            if i != j and left and len(left & right) / len(left | right) >= threshold
        ]
        for i, left in enumerate(shingles)
    ]
    cluster_ids = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = root
                stack += adjacency[node]
    return [(i, cluster_ids[i], len(adjacency[i])) for i in range(len(texts))]


def test_stored_documents_match_brute_force(spark, lab):
    rows = sorted(read_stored_rows(lab, "documents"), key=lambda row: row["doc_id"])
    assert_rows(
        near_duplicate_classes(spark, lab),
        reference_clusters([row["text"] for row in rows]),
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"bucket_rows": 8, "tile_rows": 16, "tile_shingles": 1500}]
)
def test_dense_clusters_chains_and_shared_passages_match_brute_force(spark, sizes):
    base = make_text(150, 1)
    long_base = make_text(300, 5)
    passage = make_text(60, 2)
    chain_words = words(400, 3)
    texts = [mutate_text(base, seed % 5, seed) for seed in range(120)] + [
        mutate_text(long_base, 1, seed) for seed in range(90)
    ]
    texts += [f"{passage} {make_text(seed % 25, 1000 + seed)}" for seed in range(80)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [make_text(40, seed) for seed in range(2000, 2030)] + [texts[130]] * 3
    assert_rows(
        JaccardJoin(**sizes).classes(documents(spark, texts)), reference_clusters(texts)
    )


def test_matches_pairs_at_threshold_but_not_below(spark):
    base_words = [[f"w{pair_id}x{i}" for i in range(54)] for pair_id in range(600)]
    texts = [
        " ".join(tokens[:size])
        for pair_id, tokens in enumerate(base_words)
        for size in (54, 44 - pair_id % 2)
    ]
    link_counts = {
        row.doc_id: row.n_links
        for row in JaccardJoin().classes(documents(spark, texts)).collect()
    }
    assert [link_counts[doc_id] for doc_id in range(1200)] == [1, 1, 0, 0] * 300


def test_handles_edge_case_rows(spark, large_table_strategies):
    text = make_text(50, 1)
    long_text = make_text(100_000, 2)
    cases = [
        (7, text),
        (7, text),
        (None, text.upper()),
        (9, mutate_text(text, 0, 0) + " more"),
        (7, "two words"),
    ]
    cases += [
        (8, "Two\n words"),
        (None, "alone"),
        (1, None),
        (2, ""),
        (3, ""),
        (4, long_text),
        (5, long_text + " end"),
    ]
    ids, texts = zip(*cases)
    df = with_clashing_columns(
        documents(spark, texts, ids=ids), "class_id", "n_links", "times"
    )
    expected = [
        (7, 7, 3),
        (7, 7, 3),
        (None, 7, 3),
        (9, 7, 3),
        (7, 7, 1),
        (8, 7, 1),
        (None, None, 0),
    ]
    assert_rows(
        JaccardJoin().classes(df),
        expected + [(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 1), (5, 4, 1)],
    )
    deduplicated_df = JaccardJoin().deduplicate(df)
    assert deduplicated_df.columns == df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [cases[i] for i in (0, 4, 6, 7, 8, 9, 10)],
    )
    assert_clashing_columns_intact(deduplicated_df.collect())


def test_handles_empty_table(spark):
    assert JaccardJoin().deduplicate(documents(spark, [])).count() == 0


def test_higher_recall_requires_more_repetitions():
    assert (
        1
        == required_repetitions(1.0, 0.999)
        < required_repetitions(0.8, 0.9)
        < required_repetitions(0.8, 0.995)
        < 25
    )
