"""Near-duplicate detection and removal using a Jaccard similarity self-join on word shingles.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further work.
2. ``chosen_paths`` generates candidate clusters of potentially similar nodes.
3. Each node is assigned to one cell, keyed by the smallest node it shares a cluster with. Two cells are compared if
   they share a cluster. Each pair of nodes is therefore compared at most once, however many buckets it appears in,
   and in a long chain of similar texts only neighbours are compared.
4. Cells are split into tiles of bounded size, and tile pairs are compared exactly. Each task emits per-node link
   counts and a spanning forest instead of the matching pairs.
5. The connected components of those forests are the duplicate classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaymill.functions.columns import named
from assaymill.llm.arrays import (
    union_roots,
    mix64,
    sizes_to_offsets,
    owners,
    chunk_slices,
    runs,
    shingle_hashes,
    split_words,
)
from assaymill.llm.chosen_paths import find_candidate_clusters, minhash_signatures
from assaymill.llm.frames import (
    CHUNK_BYTES,
    column,
    map_groups,
    packed,
    map_texts,
    unpack_with_results,
    sanitize_text,
)
from assaymill.operators.graphs import connected_components
from assaymill.operators.joins import Lookup, shuffle_join
from assaymill.sources.workspace import checkpoint, scratch_folder, stage

# Number of distinct shingles per matrix multiplication when computing intersection sizes.
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``width`` consecutive lowercased words, split on ASCII whitespace. A shorter text forms a single
    shingle. Null, empty and blank texts have no shingles and are never linked. Shingles and shingle sets are
    identified by 64-bit hashes. Every reported link is verified against the full texts. ``recall`` is the minimum
    expected recall for pairs exactly at the threshold; more similar pairs are missed far less often.

    ``bucket_rows``, ``tile_rows`` and ``tile_shingles`` control the work per task. No data is dropped to meet them.

    Repeated rows are duplicates of each other. Rows with a null ``key`` are processed normally and sort last.
    Empty input returns an empty result.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.995
    key: str = "doc_id"
    text: str = "text"
    bucket_rows: int = 500
    tile_rows: int = 500
    tile_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1 and self.width > 0):
            raise ValueError(
                "The threshold must be from 0.5 to 1, the recall below 1, and the width positive."
            )

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return the key, ``class_id`` and ``n_links`` for each input row. Other columns are dropped.

        A class is a connected component of linked documents, identified by its smallest key. ``n_links`` is the
        number of other rows directly linked to the row.
        """
        with scratch_folder(documents.sparkSession, "near-duplicates") as scratch_dir:
            classified_df = self._classified(documents, scratch_dir)
            return checkpoint(
                classified_df.select(
                    F.col("id").alias(self.key),
                    F.col("keeper.id").alias("class_id"),
                    "n_links",
                )
            )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the smallest key in each class, with all its columns. Ties are broken by text hash."""
        with scratch_folder(documents.sparkSession, "near-duplicates") as scratch_dir:
            duplicates = (
                self._classified(documents, scratch_dir)
                .filter("n_links > 0")
                .groupBy("id", "digest")
            )
            decisions = duplicates.agg(
                *named(
                    stays="any(keeper.id <=> id AND keeper.digest = digest)",
                    times="count(*)",
                )
            )
            duplicate_lookup = Lookup(
                decisions.filter("NOT stays OR times > 1"),
                ["id", "digest"],
                repeated="count_if(stays)",
            )
        flagged_df = duplicate_lookup.join(
            packed(documents, **self._identity()), "left"
        )
        deduplicated_df = flagged_df.filter("stays IS NULL")
        if duplicate_lookup.metrics["repeated"]:
            deduplicated_df = deduplicated_df.unionByName(
                flagged_df.filter("stays").dropDuplicates(["id", "digest"])
            )
        return unpack_with_results(deduplicated_df, {})

    def _identity(self) -> dict[str, Column]:
        return {
            "id": column(self.key),
            "digest": F.xxhash64(column(self.text).cast("string")),
        }

    def _classified(self, documents: DataFrame, scratch_dir: str) -> DataFrame:
        """Return each row's ``id``, text ``digest``, ``n_links`` and ``keeper`` (its canonical row's id and digest)."""
        width = self.width
        texts = packed(documents, **self._identity(), text=column(self.text)).drop(
            "row"
        )
        sketch = map_texts(
            lambda batch: _compute_signatures(batch, width),
            "node bigint, shingles bigint, signature binary",
            "text",
        )
        signatures = stage(
            texts.withColumn("set", sketch).select("id", "digest", "set.*"),
            f"{scratch_dir}/signed",
        )
        row_key = "named_struct('is_last', id IS NULL, 'id', id, 'digest', digest)"
        aggregations = named(
            copies="count(*)",
            first=f"min({row_key})",
            shingles="max(shingles)",
            signature="min(signature)",
        )
        shingle_sets = stage(
            signatures.filter("shingles > 0").groupBy("node").agg(*aggregations),
            f"{scratch_dir}/sets",
        )

        clusters = find_candidate_clusters(
            shingle_sets, self.threshold, self.recall, self.bucket_rows, scratch_dir
        )
        shingle_sets = shingle_sets.drop("signature")
        forests = stage(
            self._compare(
                texts,
                shingle_sets,
                stage(clusters, f"{scratch_dir}/clusters"),
                scratch_dir,
            ),
            f"{scratch_dir}/forests",
        )
        components = connected_components(forests.select("node", "root"))
        linked_nodes = shuffle_join(
            forests.groupBy("node").agg(F.sum("links").alias("links")),
            components,
            ["node"],
        )
        nodes = shuffle_join(shingle_sets, linked_nodes, ["node"], "left").select(
            "node",
            "first",
            *named(
                component="coalesce(component, node)",
                n_links="copies - 1 + coalesce(links, 0)",
            ),
        )
        nodes = checkpoint(nodes.filter("n_links > 0"))
        canonical_lookup = Lookup(
            nodes.groupBy("component").agg(F.min("first").alias("keeper")),
            ["component"],
        )
        class_lookup = Lookup(
            canonical_lookup.join(nodes).select("node", "keeper", "n_links"), ["node"]
        )
        joined_df = class_lookup.join(signatures.select("id", "digest", "node"), "left")
        return joined_df.select(
            "id",
            "digest",
            *named(
                keeper=f"coalesce(keeper, {row_key})", n_links="coalesce(n_links, 0)"
            ),
        )

    def _compare(
        self,
        texts: DataFrame,
        shingle_sets: DataFrame,
        clusters: DataFrame,
        scratch_dir: str,
    ) -> DataFrame:
        """Return rows of ``node``, a partial count of ``links`` to other nodes' documents, and a connected ``root``."""
        cell_assignments = clusters.groupBy("node").agg(F.min("least").alias("cell"))
        members = stage(
            shuffle_join(cell_assignments, shingle_sets, ["node"]),
            f"{scratch_dir}/members",
        )
        tiles_by_size = f"least(count(*), sum(shingles) / {self.tile_shingles})"
        num_tiles = f"int(ceil(greatest(count(*) / {self.tile_rows}, {tiles_by_size})))"
        tile_count_lookup = Lookup(
            members.groupBy("cell").agg(*named(tiles=num_tiles)), ["cell"]
        )
        members = tile_count_lookup.join(members)

        by_cluster = shuffle_join(clusters, members, ["node"]).groupBy("cluster")
        cell_groups = (
            by_cluster.agg(
                *named(circle="sort_array(collect_set(struct(cell, tiles)))")
            )
            .select("circle")
            .distinct()
        )
        cell_pairs = cell_groups.selectExpr(
            "explode(circle.cell) AS cell", "circle"
        ).selectExpr("cell", "explode(circle)")
        partner_lookup = Lookup(
            cell_pairs.groupBy("cell").agg(F.collect_set("col").alias("partners")),
            ["cell"],
        )

        candidates = members.selectExpr(
            "first.id",
            "first.digest",
            "node",
            "copies",
            "cell",
            "pmod(node, tiles) AS tile",
        )
        candidate_texts = (
            Lookup(candidates, ["id", "digest"])
            .join(texts)
            .drop("id", "digest")
            .dropDuplicates(["node"])
        )
        replicated_df = (
            partner_lookup.join(candidate_texts)
            .selectExpr("*", "explode(partners) AS partner")
            .drop("partners")
        )
        replicated_df = replicated_df.selectExpr(
            "*", "explode(sequence(0L, partner.tiles - 1)) AS partner_tile"
        )
        tile_key = "xxhash64(cell, tile)"
        partner_key = "xxhash64(partner.cell, partner_tile)"
        tile_pair_columns = named(
            meeting=f"xxhash64(least({tile_key}, {partner_key}), greatest({tile_key}, {partner_key}))",
            is_left=f"{tile_key} <= {partner_key}",
            is_right=f"{tile_key} >= {partner_key}",
        )
        replicated_df = replicated_df.select(
            *tile_pair_columns, "node", "copies", sanitize_text("text").alias("text")
        )
        width = self.width
        threshold = self.threshold
        schema = "node bigint, links bigint, root bigint"
        return map_groups(
            replicated_df,
            "meeting",
            lambda batch: _verify_candidates(batch, width, threshold),
            schema,
        )


def _hash_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.utf8_lower(texts))
    return shingle_hashes(words.hashes(), words.offsets, width)


def _build_postings(
    hashes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, document index) pairs, sorted by hash."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    doc_indices = owners(sizes)[order]
    run_starts, _ = runs(hashes, doc_indices)
    return hashes[run_starts], doc_indices[run_starts]


def _compute_signatures(texts: pa.Array, width: int) -> pa.Array:
    hashes, sizes = _hash_shingles(texts, width)
    shingles, doc_indices = _build_postings(hashes, sizes)
    hash_sums = np.zeros(len(sizes), np.uint64)
    np.add.at(hash_sums, doc_indices, shingles)
    fields = {
        "node": mix64(hash_sums).view(np.int64),
        "shingles": sizes,
        "signature": minhash_signatures(hashes, sizes),
    }
    return pa.record_batch(fields).to_struct_array()


def _verify_candidates(
    tile_pairs: pa.Table, width: int, threshold: float
) -> Iterator[pa.Table]:
    """Compare the left and right rows of each tile pair. In a self-paired tile, every row is on both sides."""
    nodes, copies, is_left, is_right = (
        tile_pairs[name].to_numpy()
        for name in ("node", "copies", "is_left", "is_right")
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    starts, sizes = runs(tile_pairs["meeting"].to_numpy())
    for chunk in chunk_slices(
        np.add.reduceat(pc.binary_length(tile_pairs["text"]).to_numpy(), starts),
        CHUNK_BYTES,
    ):
        chunk_start = starts[chunk.start]
        hashes, shingle_counts = _hash_shingles(
            tile_pairs["text"].slice(chunk_start, sizes[chunk].sum()), width
        )
        offsets = sizes_to_offsets(shingle_counts)
        for start, size in zip(starts[chunk] - chunk_start, sizes[chunk]):
            rows = slice(chunk_start + start, chunk_start + start + size)
            left = np.flatnonzero(is_left[rows])
            right = np.flatnonzero(is_right[rows])
            pair_hashes = hashes[offsets[start] : offsets[start + size]]
            is_link = (
                _jaccard_similarities(
                    pair_hashes, shingle_counts[start : start + size], left, right
                )
                >= threshold
            )
            is_link &= left[:, None] != right
            link_counts[rows][left], link_counts[rows][right] = (
                is_link @ copies[rows][right],
                copies[rows][left] @ is_link,
            )
            left_matches, right_matches = np.nonzero(is_link)
            roots[rows] = nodes[rows][
                union_roots(np.arange(size), left[left_matches], right[right_matches])
            ]
    yield pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _jaccard_similarities(
    hashes: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each left/right pair. Only shared shingles enter the matrix products."""
    shingles, doc_indices = _build_postings(hashes, sizes)
    _, doc_freqs = runs(shingles)
    row_indices = doc_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = sizes_to_offsets(doc_freqs)
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, len(doc_freqs), _MATRIX_COLUMNS):
        batch_freqs = doc_freqs[start : start + _MATRIX_COLUMNS]
        incidence = np.zeros((len(sizes), len(batch_freqs)), np.float32)
        incidence[
            row_indices[offsets[start] : offsets[start + len(batch_freqs)]],
            owners(batch_freqs),
        ] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    set_sizes = np.bincount(doc_indices, minlength=len(sizes))
    return intersection_sizes / (
        set_sizes[left, None] + set_sizes[right] - intersection_sizes
    )
