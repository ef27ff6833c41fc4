"""Nearest-neighbour search by inner product, using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors are encoded as 64-bit codes using a rotation learned by iterative quantization (Gong and Lazebnik, 2011).
Each code is split into four substrings, each indexed in its own hash table. Two codes within a Hamming radius must
be within a quarter of that radius in at least one substring, so probing the tables finds every such code. The
candidates are then reranked using their floating-point vectors.

Rows are hash-partitioned into shards of bounded size, each with its own tables. Every query block searches every shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from assaymill.llm.arrays import distinct, flatten_lists, sizes_to_offsets, ranges
from assaymill.llm.frames import bounded_sample, column
from assaymill.operators.joins import shuffle_join, union_all
from assaymill.operators.ranking import top_rows
from assaymill.session import shuffle_partitions
from assaymill.sources.workspace import checkpoint, checkpoint_with_metrics

CODE_BITS = 64
_SUBSTRINGS, _SUBSTRING_VALUES = 4, 1 << 16
_BLOCK_QUERIES = 4096
_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double, distance int"


class SubstringIndex:
    """Hamming-distance index with one hash table per 16-bit substring of ``codes``."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        substrings = codes.view(np.uint16).reshape(-1, _SUBSTRINGS).T
        self.rows = np.argsort(substrings, axis=1, kind="stable")
        self.sizes = [
            np.bincount(values, minlength=_SUBSTRING_VALUES) for values in substrings
        ]
        self.starts = [sizes_to_offsets(sizes) for sizes in self.sizes]
        popcounts = np.bitwise_count(np.arange(_SUBSTRING_VALUES))
        self.flips = np.argsort(popcounts, kind="stable")
        self.flips_below = sizes_to_offsets(np.bincount(popcounts))

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the sorted row indices of all codes within Hamming distance ``radius`` of ``code``."""
        matches = []
        for table, substring in enumerate(np.array([code]).view(np.uint16).tolist()):
            # Pigeonhole principle: sum(probe_radius + 1) > radius, so every match is found in at least one table.
            probe_radius = (radius - table) // _SUBSTRINGS
            probes = self.flips[: self.flips_below[probe_radius + 1]] ^ substring
            probes = probes[self.sizes[table][probes] > 0]
            candidates = self.rows[table][
                ranges(self.starts[table][probes], self.sizes[table][probes])
            ]
            matches.append(
                candidates[np.bitwise_count(self.codes[candidates] ^ code) <= radius]
            )
        return distinct(np.concatenate(matches))[0]


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes vectors as binary codes, where a small Hamming distance indicates a large inner product.

    Indexed vectors are divided by the maximum norm (``longest``) and lifted onto the unit sphere with an extra
    dimension, and queries are normalized. Maximizing the inner product is then equivalent to minimizing the angle.
    """

    longest: float
    center: np.ndarray
    projection: np.ndarray

    @classmethod
    def learn(
        cls, sample: np.ndarray, max_norm: float, seed: int, iterations: int = 30
    ) -> BinaryEncoder:
        """Fit the encoder with PCA followed by an iterative quantization (ITQ) rotation."""
        points = _lift_to_unit_sphere(sample, max_norm)
        center = points.sum(axis=0) / max(len(points), 1)
        points = points - center
        components = np.linalg.eigh(points.T @ points)[1][:, -CODE_BITS:]
        projected = points @ components
        cross_covariance = np.random.default_rng(seed).standard_normal(
            (components.shape[1], CODE_BITS)
        )
        for _ in range(iterations):
            u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
            rotation = u @ vt
            cross_covariance = projected.T @ np.sign(projected @ rotation)
        return cls(max_norm, center, components @ rotation)

    def encode(self, vectors: np.ndarray, as_queries: bool = False) -> np.ndarray:
        scale = (
            np.linalg.norm(vectors, axis=1, keepdims=True)
            if as_queries
            else self.longest
        )
        signs = (
            _lift_to_unit_sphere(vectors, scale) - self.center
        ) @ self.projection > 0
        return np.packbits(signs, axis=1).view(np.uint64).ravel()


class VectorIndex:
    """Index over the valid rows of ``vectors``. The encoder is trained on at most ``max_sample`` of them.

    A row is excluded, as both a candidate and a query, if its integer ``key`` is null or its vector is null, empty,
    all zeros, or contains a null or non-finite value. Rows are deduplicated by key, keeping the lexicographically
    smallest vector. Shorter vectors are zero-padded. Other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        *,
        key: str = "vec_id",
        vector: str = "embedding",
        max_sample: int = 10_000,
        shard_bytes: int = 32 << 20,
        seed: int = 0,
    ) -> None:
        self.columns = key, vector
        norm = (
            "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * double(x)))"
        )
        valid_df = _prepare_vectors(vectors, key, vector)
        self.rows, metrics = checkpoint_with_metrics(
            valid_df, dimensions="max(size(vector))", longest=f"max({norm})"
        )
        self.dimensions = metrics["dimensions"] or 1
        self.shards = max(
            1, math.ceil(metrics["rows"] * 8 * self.dimensions / shard_bytes)
        )
        sample = bounded_sample(self.rows, ["id"], max_sample).toArrow().sort_by("id")
        self.coder = BinaryEncoder.learn(
            _to_matrix(sample["vector"], self.dimensions),
            metrics["longest"] or 1.0,
            seed,
        )

    def nearest(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.95,
        radius: int | None = None,
    ) -> DataFrame:
        """Return each query's top ``k`` matches: ``query_id``, one-based ``rank``, ``vec_id`` and inner product ``score``.

        ``queries`` uses the same columns as the indexed table. A query never matches the row with its own key, and
        ties go to the smaller key. If ``radius`` is omitted, it is estimated to meet the target ``recall``. Queries
        with fewer than ``k`` matches are retried with a larger radius until they have ``k`` or all rows are covered.
        """
        if k < 1 or not 0 < recall <= 1 or not 0 <= (radius or 0) <= CODE_BITS:
            raise ValueError(
                f"k must be positive, the recall a share, and the radius from 0 to {CODE_BITS}."
            )
        pending_queries, metrics = checkpoint_with_metrics(
            _prepare_vectors(queries, *self.columns)
        )
        radius = (
            self._radius_for(pending_queries, k, recall) if radius is None else radius
        )
        results = []
        while True:
            matches = checkpoint(
                self._search(pending_queries, metrics["rows"], k, radius)
            )
            if radius < CODE_BITS:
                completed_ids = matches.filter(F.col("rank") == k).select(
                    F.col("query_id").alias("id")
                )
                pending_queries, metrics = checkpoint_with_metrics(
                    shuffle_join(pending_queries, completed_ids, ["id"], "left_anti")
                )
            if radius == CODE_BITS or not metrics["rows"]:
                return union_all([*results, matches]).select(
                    "query_id", "rank", "vec_id", "score"
                )
            results.append(
                shuffle_join(
                    matches, completed_ids.toDF("query_id"), ["query_id"], "left_semi"
                )
            )
            radius = min(CODE_BITS, radius + max(_SUBSTRINGS, radius // 2))

    def _radius_for(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 200
    ) -> int:
        """Estimate the smallest radius that achieves ``recall``, using exact search over all rows for sampled queries."""
        ground_truth = self._search(
            bounded_sample(queries, ["id"], sample_size), sample_size, k, None
        )
        distances = ground_truth.select("distance").toArrow()["distance"].to_numpy()
        return (
            int(np.quantile(distances, recall, method="higher"))
            if len(distances)
            else CODE_BITS
        )

    def _search(
        self, queries: DataFrame, max_queries: int, k: int, radius: int | None
    ) -> DataFrame:
        """Return the top ``k`` matches within ``radius`` (brute force if None) for up to ``max_queries`` queries."""
        spark = queries.sparkSession
        num_shards = self.shards
        encoder = self.coder
        dimensions = self.dimensions
        num_blocks = max(
            math.ceil(max_queries / _BLOCK_QUERIES),
            math.ceil(spark.sparkContext.defaultParallelism / num_shards),
        )

        def replicate_and_group(
            df: DataFrame,
            bucket_col: str,
            num_buckets: int,
            replica_col: str,
            num_replicas: int,
        ) -> GroupedData:
            bucket_expr = f"int(pmod(xxhash64(id), {num_buckets})) AS {bucket_col}"
            replicated_df = df.selectExpr(
                "*",
                bucket_expr,
                f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
            )
            return replicated_df.repartition(
                shuffle_partitions(spark), "shard", "block"
            ).groupBy("shard", "block")

        index_groups = replicate_and_group(
            self.rows, "shard", num_shards, "block", num_blocks
        )
        cogrouped = index_groups.cogroup(
            replicate_and_group(queries, "block", num_blocks, "shard", num_shards)
        )
        matches = cogrouped.applyInArrow(
            lambda shard, block: _search_shard(
                shard, block, encoder, dimensions, k, radius
            ),
            _NEIGHBOUR_SCHEMA,
        )
        return top_rows(
            matches, [F.desc("score"), "vec_id"], k, ["query_id"]
        ).withColumnRenamed("position", "rank")


def _prepare_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        column(key).cast("bigint").alias("id"), column(vector).alias("vector")
    )
    is_finite = "forall(vector, x -> coalesce(abs(double(x)) < double('inf'), false))"
    valid_df = vectors_df.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Build a zero-padded float64 matrix. Extra dimensions are truncated, as they would only be multiplied by zero."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = flatten_lists(vectors)
    return matrix[:, :dimensions]


def _lift_to_unit_sphere(vectors: np.ndarray, scale: np.ndarray | float) -> np.ndarray:
    scaled = vectors / np.maximum(scale, np.finfo(float).tiny)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))]
    )


def _search_shard(
    shard: pa.Table,
    queries: pa.Table,
    encoder: BinaryEncoder,
    dimensions: int,
    k: int,
    radius: int | None,
):
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    vectors = _to_matrix(shard["vector"], dimensions)
    query_vectors = _to_matrix(queries["vector"], dimensions)
    index = SubstringIndex(encoder.encode(vectors))
    query_codes = encoder.encode(query_vectors, as_queries=True)
    match_queries = [ids[:0]]
    match_rows = [ids[:0]]
    match_scores = [np.empty(0)]
    for query_idx, (query_id, code) in enumerate(zip(query_ids, query_codes)):
        candidates = (
            np.arange(len(ids)) if radius is None else index.within(code, radius)
        )
        candidates = candidates[ids[candidates] != query_id]
        # Unlike matmul, einsum sums every row in the same order, so identical vectors get identical scores.
        scores = np.einsum(
            "ij,j->i", vectors.take(candidates, axis=0), query_vectors[query_idx]
        )
        top_k = np.flatnonzero(
            scores >= (np.partition(scores, -k)[-k] if len(scores) > k else -np.inf)
        )
        top_k = top_k[np.argsort(-scores[top_k], kind="stable")[:k]]
        match_queries.append(np.full(len(top_k), query_idx))
        match_rows.append(candidates[top_k])
        match_scores.append(scores[top_k])
    query_idx, row_idx, score = map(
        np.concatenate, (match_queries, match_rows, match_scores)
    )
    distance = np.bitwise_count(index.codes[row_idx] ^ query_codes[query_idx]).astype(
        np.int32
    )
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": ids[row_idx],
            "score": score,
            "distance": distance,
        }
    )
