"""Candidate generation for a Jaccard similarity join, using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each set is embedded as 128 MinHash tokens. A bucket of sets is split by sampling token positions: for each sampled
position, the sets that share the token there form a child bucket. On average ``1 / threshold`` positions are
sampled, so similar pairs tend to collide in at least one child while dissimilar pairs are quickly separated. Small
buckets are searched by brute force on short sketches, and oversized ones are split again. Independent repetitions,
which share the same Spark stages, raise the recall to its target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaymill.llm.arrays import (
    to_byte_buffer,
    flatten_lists,
    union_roots,
    to_list_array,
    mix64,
    sizes_to_offsets,
    owners,
    ranges,
    runs,
)
from assaymill.llm.frames import map_groups
from assaymill.operators.joins import Lookup, union_all
from assaymill.sources.workspace import stage

_SIGNATURE_LENGTH = 128
# A sketch keeps two bits of each token.
_SKETCH_WORDS = _SIGNATURE_LENGTH // 32
# Tree levels expanded per distributed pass, and the maximum number of passes.
_LEVELS, _PASSES = 3, 3
# Fraction of the false negative budget allocated to sketch comparison.
_SKETCH_FALSE_NEGATIVE_RATE = 0.01


def minhash_signatures(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compute a MinHash signature of 16-bit tokens for each set in the flattened 64-bit ``hashes``."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    tokens = np.zeros((len(sizes), _SIGNATURE_LENGTH), np.uint16)
    min_hashes = np.empty((_SIGNATURE_LENGTH, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for position, (mask, multiplier) in enumerate(
        mix64(np.arange(_SIGNATURE_LENGTH)).view(np.uint32).reshape(-1, 2) | 1
    ):
        np.multiply(
            np.bitwise_xor(values, mask, out=permuted), multiplier, out=permuted
        )
        min_hashes[position] = np.minimum.reduceat(permuted, starts)
    tokens[sizes > 0] = mix64(min_hashes.T)
    return _to_binary_array(tokens)


def required_repetitions(threshold: float, recall: float) -> int:
    """Return the repetitions needed to reach ``recall`` for pairs exactly at the threshold, even at maximum depth."""
    match_rates = np.arange(_SIGNATURE_LENGTH + 1) / _SIGNATURE_LENGTH
    min_children, extra_child_prob = divmod(1 / threshold, 1)
    miss_prob = np.zeros_like(match_rates)
    for _ in range(_LEVELS * _PASSES):
        child_miss_prob = 1 - match_rates * (1 - miss_prob)
        miss_prob = child_miss_prob**min_children * (
            1 - extra_child_prob + extra_child_prob * child_miss_prob
        )
    match_pmf = _binomial_pmf(threshold)
    return next(
        n
        for n in count(1)
        if match_pmf @ miss_prob**n <= (1 - recall) * (1 - _SKETCH_FALSE_NEGATIVE_RATE)
    )


def find_candidate_clusters(
    signatures_df: DataFrame,
    threshold: float,
    recall: float,
    max_bucket_rows: int,
    staging_dir: str,
) -> DataFrame:
    """Group similar sets into overlapping clusters. Return ``cluster``, ``node`` and ``least`` (its minimum node).

    ``signatures_df`` has a unique bigint ``node`` and its ``signature``. A cluster is a connected component of
    similar sketches in a bucket of at most ``max_bucket_rows`` sets, or an entire bucket that is still oversized at
    maximum depth. Pairs are never materialized. Intermediate tables are written under ``staging_dir``.
    """
    root_paths = F.lit(
        mix64(np.arange(required_repetitions(threshold, recall)))
        .view(np.int64)
        .tolist()
    )
    frontier_df = signatures_df.select("node", "signature", root_paths.alias("paths"))
    small_bucket_dfs = []
    cluster_dfs = []
    for depth in range(_PASSES):
        expanded_df = frontier_df.select(
            "node", "signature", _expand_paths(threshold).alias("next")
        )
        bucketed_df = stage(
            expanded_df.select("node", "signature", "next.*"),
            f"{staging_dir}/paths-{depth}",
        )
        bucketed_df = bucketed_df.withColumn("path", F.explode("paths")).drop("paths")
        bucket_stats_df = bucketed_df.groupBy("path").agg(
            F.count("*").alias("size"), F.min("node").alias("least")
        )
        oversized_buckets = Lookup(
            bucket_stats_df.filter(F.col("size") > max_bucket_rows).drop("size"),
            ["path"],
        )
        small_bucket_dfs.append(
            oversized_buckets.join(bucketed_df.drop("signature"), "left_anti")
        )
        if not oversized_buckets.metrics["rows"]:
            break
        frontier_df = oversized_buckets.join(
            bucketed_df.drop("sketch"), "left_semi"
        ).withColumn("paths", F.array("path"))
    else:
        cluster_dfs.append(
            oversized_buckets.join(
                bucketed_df.select("path", "node")
            ).withColumnRenamed("path", "cluster")
        )

    match_prob = threshold + (1 - threshold) / 4
    min_matches = int(
        np.searchsorted(
            np.cumsum(_binomial_pmf(match_prob)),
            (1 - recall) * _SKETCH_FALSE_NEGATIVE_RATE,
        )
    )
    schema = "cluster bigint, node bigint, least bigint"
    components_df = map_groups(
        union_all(small_bucket_dfs),
        "path",
        lambda table: _cluster_buckets(table, _SIGNATURE_LENGTH - min_matches),
        schema,
    )
    return union_all([components_df, *cluster_dfs]).distinct()


def _binomial_pmf(p: float) -> np.ndarray:
    """Return the probability of each number of matching tokens, given the per-token match probability ``p``."""
    return np.array(
        [
            math.comb(_SIGNATURE_LENGTH, k) * p**k * (1 - p) ** (_SIGNATURE_LENGTH - k)
            for k in range(_SIGNATURE_LENGTH + 1)
        ]
    )


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    width = matrix.shape[1] * matrix.itemsize
    return pa.Array.from_buffers(
        pa.binary(width), len(matrix), [None, pa.py_buffer(matrix)]
    ).cast(pa.binary())


def _expand_paths(threshold: float) -> Column:
    """Extend each set's ``paths`` by ``_LEVELS`` levels and build its sketch. Sampling depends only on the path hash."""
    min_children, extra_child_prob = divmod(1 / threshold, 1)

    @F.arrow_udf("paths array<bigint>, sketch binary")
    def expand(signature: pa.Array, paths: pa.Array) -> pa.Array:
        tokens = (
            to_byte_buffer(signature)[0].view(np.uint16).reshape(-1, _SIGNATURE_LENGTH)
        )
        row_ids = owners(paths.value_lengths().to_numpy())
        path_hashes = flatten_lists(paths).view(np.uint64)
        for _ in range(_LEVELS):
            child_counts = int(min_children) + (
                mix64(path_hashes) < extra_child_prob * 2.0**64
            )
            row_ids = np.repeat(row_ids, child_counts)
            child_seeds = mix64(
                np.repeat(path_hashes, child_counts)
                + ranges(1, child_counts).view(np.uint64)
            )
            path_hashes = mix64(
                child_seeds
                ^ tokens[row_ids, child_seeds % np.uint64(_SIGNATURE_LENGTH)]
            )
        fields = {
            "paths": to_list_array(
                np.bincount(row_ids, minlength=len(tokens)), path_hashes.view(np.int64)
            ),
            "sketch": _to_binary_array(
                np.packbits(np.hstack([tokens & 1, tokens & 2]), axis=1)
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return expand("signature", "paths")


def _cluster_buckets(buckets: pa.Table, max_mismatches: int) -> Iterator[pa.Table]:
    """Find connected components of similar sketches per bucket, vectorized across buckets one row offset at a time."""
    starts, sizes = runs(buckets["path"].to_numpy())
    buckets = buckets.filter(np.repeat(sizes > 1, sizes))
    sizes = sizes[sizes > 1]
    if not len(sizes):
        return
    sketches = (
        to_byte_buffer(buckets["sketch"])[0].view(np.uint64).reshape(-1, _SKETCH_WORDS)
    )
    ends = np.repeat(np.cumsum(sizes), sizes)
    rows = np.arange(len(ends))
    roots = np.arange(len(ends))
    for offset in range(1, sizes.max()):
        rows = rows[rows + offset < ends[rows]]
        left = rows[roots[rows] != roots[rows + offset]]
        low, high = np.hsplit(
            sketches.take(left, axis=0) ^ sketches.take(left + offset, axis=0), 2
        )
        left = left[sum(np.bitwise_count(low | high).T) <= max_mismatches]
        roots = union_roots(roots, left, left + offset)
    order = np.argsort(roots, kind="stable")
    nodes = buckets["node"].to_numpy()[order]
    starts, sizes = runs(roots[order])
    # Derive the cluster id from its members, so a cluster found by several repetitions can be deduplicated.
    cluster_ids = np.add.reduceat(mix64(nodes), starts).view(np.int64)
    min_nodes = np.minimum.reduceat(nodes, starts)
    members = pa.table(
        {
            "cluster": np.repeat(cluster_ids, sizes),
            "node": nodes,
            "least": np.repeat(min_nodes, sizes),
        }
    )
    yield members.filter(np.repeat(sizes > 1, sizes))
