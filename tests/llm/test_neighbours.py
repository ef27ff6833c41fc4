"""Tests for multi-index hashing: exact retrieval within a Hamming radius, and recall against brute force."""

import numpy as np
import pytest

from assaymill.llm.neighbours import SubstringIndex, VectorIndex
from assaymill.llm.queries import nearest_embeddings
from tests.comparing import read_stored_rows
from tests.llm.made_up import with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(result, vectors, k):
    """Return mean recall@k after checking every rank and score. Vector IDs must be row indices into ``vectors``."""
    rows = result.orderBy("query_id", "rank").collect()
    recalls = []
    for i, query_id in enumerate(range(0, len(vectors), 20)):
        top_k, scores = rows[i * k : i * k + k], vectors @ vectors[query_id]
        assert [(row.query_id, row["rank"]) for row in top_k] == [
            (query_id, rank + 1) for rank in range(k)
        ]
        assert [row.score for row in top_k] == pytest.approx(
            [scores[row.vec_id] for row in top_k], abs=1e-12
        )
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        scores[query_id] = -np.inf
        recalls.append(
            len({row.vec_id for row in top_k} & set(np.argsort(-scores)[:k])) / k
        )
    assert len(rows) == k * len(recalls)
    return np.mean(recalls)


def test_probing_is_exact_at_every_hamming_radius():
    rng = np.random.default_rng(0)
    flip_masks = (
        np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)), axis=1)
        .view(np.uint64)
        .ravel()
    )
    code = np.uint64(0xFEDCBA9876543210)
    index = SubstringIndex(flip_masks ^ code)
    for radius in range(65):
        assert (
            index.within(code, radius).tolist()
            == np.flatnonzero(np.bitwise_count(flip_masks) <= radius).tolist()
        )


def test_recall_on_stored_embeddings(spark, lab):
    rows = sorted(read_stored_rows(lab, "embeddings"), key=lambda row: row["vec_id"])
    assert (
        compute_recall(
            nearest_embeddings(spark, lab),
            np.array([row["embedding"] for row in rows]),
            20,
        )
        >= 0.9
    )


@pytest.mark.parametrize("dimensions", [6, 100])
def test_sharded_index_recall_on_clustered_vectors_with_varying_norms(
    spark, dimensions
):
    rng = np.random.default_rng(1)
    centers = rng.normal(0.3, 1, (30, dimensions))
    vectors = rng.choice(centers, 2000) + rng.normal(0, 0.5, (2000, dimensions))
    vectors *= rng.uniform(1, 3, (2000, 1))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = VectorIndex(df, max_sample=500, shard_bytes=4000 * dimensions)
    assert (
        index.shards == 4
        and compute_recall(index.nearest(df.filter("vec_id % 20 = 0"), 10), vectors, 10)
        >= 0.9
    )


def test_handles_edge_case_rows_ties_and_radius_expansion(spark):
    valid_rows = [(0, [1.0, 0.0]), (3, [2.0, 1.0]), (2, [2.0, 1.0]), (2, [2.0, 1.0])]
    valid_rows += [(4, [-1.0]), (5, [9.0, 9.0]), (5, [0.5, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [7.0, 7.0])],
        VECTORS_SCHEMA,
    )
    df = with_clashing_columns(df, "vector", "score", "shard")
    result = (
        VectorIndex(df)
        .nearest(df.filter("vec_id = 0 OR vec_id >= 10"), radius=0)
        .orderBy("rank")
    )
    assert list(map(tuple, result.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 5, 0.5),
        (0, 4, 4, -1.0),
    ]


def test_empty_and_single_row_tables_have_no_neighbours(spark):
    single_row_df = spark.createDataFrame([(0, [1.0])], VECTORS_SCHEMA)
    assert [
        VectorIndex(df).nearest(df).count()
        for df in (single_row_df, single_row_df.limit(0))
    ] == [0, 0]
