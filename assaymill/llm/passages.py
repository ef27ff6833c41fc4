"""Exact substring deduplication using suffix arrays over bounded partitions of the corpus.

A window is a substring of ``length`` bytes. Its anchor (minimizer) is its lowest-hash substring of roughly a third
of that length. Equal windows have equal anchors, and adjacent windows usually share one. The job has five steps:

1. Hash-partition documents into blocks and count the distinct anchors in each block.
2. Skip windows whose anchor occurs only once. Route every other anchor to a bucket keyed by the address of one of
   its occurrences, so that all copies of a passage land in the same bucket, each as one contiguous segment.
3. Group equal windows with a suffix array per bucket. All but the earliest occurrence are duplicates.
4. Salt the buckets of very frequent anchors to limit skew, then compare the earliest windows across salts.
5. Shuffle the duplicate ranges back to their blocks and remove them from the text.

The full texts are shuffled only once, into blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from assaymill.functions.columns import named
from assaymill.llm.arrays import (
    GOLDEN_GAMMA,
    extract_byte_ranges,
    to_byte_buffer,
    flatten_lists,
    to_list_array,
    mix64,
    owners,
    chunk_slices,
    ranges,
    runs,
)
from assaymill.llm.frames import ROW_BYTES, column, map_groups
from assaymill.llm.suffix_array import common_prefix_lengths, sort_suffixes
from assaymill.operators.joins import Lookup
from assaymill.session import shuffle_partitions
from assaymill.sources.workspace import checkpoint, checkpoint_with_metrics

# Anchors are computed in chunks of 2 ** _CHUNK_BITS windows. Salts are also assigned per chunk.
_CHUNK_BITS = 15
# An address packs the block number into the high bits and the byte offset within the block into the low bits.
_OFFSET_BITS = 32
# Small buckets are sorted together, up to this many bytes.
_SORT_BYTES = 1 << 18
_BLOCKS_PER_SHARD = 3

_ANCHOR_SCHEMA = "shard int, block bigint, anchors array<bigint>, offsets array<int>, counts array<int>"
_ROUTE_SCHEMA = (
    "block bigint, anchors array<bigint>, buckets array<bigint>, salts array<bigint>"
)
_SEGMENT_SCHEMA = "bucket bigint, salted boolean, id bigint, key bigint, start bigint, address bigint, text binary"
_MATCH_SCHEMA = "id bigint, key bigint, start bigint, address bigint, windows bigint, unsettled binary"
_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
_RESULT_SCHEMA = f"key bigint, id bigint, n_bytes bigint, n_removed bigint, spans {_SPANS_TYPE}, kept binary"


def remove_repeated_passages(
    documents: DataFrame,
    length: int = 100,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = 4 << 20,
    bucket_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by the document's integer ``key``, then by start offset. Matches are computed on the
    original input, may overlap, and never cross document boundaries. ``block_bytes`` and ``bucket_bytes`` control
    how much data a task processes and do not affect the result.

    Returns one row per input row: the key, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as byte offsets,
    and the ``kept`` bytes, which may split a multi-byte character. Other columns are dropped. Null text is treated
    as empty. Null keys sort last, and different texts with the same key are ordered by hash. Rows with the same key
    and text count as one document: all get the same result, and only one is processed if together they would exceed
    the block size. Empty input produces an empty result.
    """
    if not 0 < length <= 1 << _CHUNK_BITS:
        raise ValueError(f"The length must be from 1 to {1 << _CHUNK_BITS} bytes.")
    text_bytes = F.coalesce(column(text).cast("string"), F.lit("")).cast("binary")
    texts = documents.select(
        column(key).cast("bigint").alias("id"), text_bytes.alias("text")
    )
    keyed = texts.withColumn("key", F.xxhash64("id", "text"))
    sizes = keyed.groupBy("key").agg(
        *named(copies="count(*)", size=f"max(length(text)) + {ROW_BYTES}L")
    )
    sizes, metrics = checkpoint_with_metrics(
        sizes, total=f"sum(least(copies * size, size + {block_bytes}))"
    )
    clean = partial(
        _clean_blocks, length, metrics["total"] or 0, block_bytes, bucket_bytes
    )
    hot_keys = Lookup(
        sizes.filter(f"(copies - 1) * size > {block_bytes}").select("key"), ["key"]
    )
    cleaned = (
        _clean_once_per_duplicate_group(keyed, hot_keys, clean)
        if hot_keys.metrics["rows"]
        else clean(keyed)
    )
    return cleaned.drop("key").withColumnRenamed("id", key)


def _clean_once_per_duplicate_group(
    keyed: DataFrame, hot_keys: Lookup, clean: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate the rows matching ``hot_keys``, apply ``clean``, and join the results back to the duplicates."""
    hot_rows = hot_keys.join(keyed, "left_semi")
    cleaned = checkpoint(
        clean(hot_keys.join(keyed, "left_anti").unionByName(hot_rows.distinct()))
    )
    hot_results = Lookup(hot_keys.join(cleaned, "left_semi"), ["key"])
    return hot_keys.join(cleaned, "left_anti").unionByName(
        hot_results.join(hot_rows.select("key"))
    )


def _clean_blocks(
    length: int, total: int, block_bytes: int, bucket_bytes: int, keyed: DataFrame
) -> DataFrame:
    """Run the five deduplication steps on about ``total`` bytes of (``id``, ``text``, ``key``) rows."""
    num_partitions = shuffle_partitions(keyed.sparkSession)
    num_shards = max(num_partitions, math.ceil(total / block_bytes / _BLOCKS_PER_SHARD))

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartition(num_partitions, "block").groupBy("block")

    blocks = group_by_block(
        keyed.withColumn("block", F.pmod("key", F.lit(num_shards * _BLOCKS_PER_SHARD)))
    )
    anchors = blocks.applyInArrow(
        lambda block: _list_anchors(_Block(block), length, num_shards), _ANCHOR_SCHEMA
    )
    by_shard = anchors.repartitionById(num_partitions, "shard").groupBy("shard")
    routes = by_shard.applyInArrow(
        lambda shard: _route_anchors(shard, length, bucket_bytes), _ROUTE_SCHEMA
    )
    segments = blocks.cogroup(group_by_block(routes)).applyInArrow(
        lambda b, r: _split_segments(_Block(b), r, length), _SEGMENT_SCHEMA
    )
    matches = map_groups(
        segments,
        "bucket",
        lambda buckets: _search_buckets(buckets, length),
        _MATCH_SCHEMA,
    )
    repeats = group_by_block(_resolve_repeats(matches, length))
    return blocks.cogroup(repeats).applyInArrow(
        lambda b, r: _remove_repeats(_Block(b), r, length), _RESULT_SCHEMA
    )


class _Block:
    """A block's documents concatenated into one byte buffer, sorted by key so that offsets are deterministic."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by("key")
        self.number = rows["block"][0].as_py()
        self.address = self.number << _OFFSET_BITS
        self.data, self.offsets = to_byte_buffer(self.rows["text"])

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. ``counts`` holds the anchor's occurrence count per run."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    counts: np.ndarray


def _find_anchor_runs(block: _Block, length: int) -> _AnchorRuns:
    anchor_length = 1 << max(length // 3, 1).bit_length() - 1
    position_bits = _CHUNK_BITS + 1
    positions = np.arange(1 << position_bits)
    # Windows starting in a document's tail would cross the document boundary.
    doc_ends = block.offsets[1:]
    tail_starts = np.maximum(doc_ends - length + 1, block.offsets[:-1])
    anchor_runs = [np.empty((4, 0), np.int64)]
    for base in range(0, len(block.data) - length + 1, 1 << _CHUNK_BITS):
        hashes = _substring_hashes(
            block.data[base : base + (1 << _CHUNK_BITS) + length - 1], anchor_length
        )
        minima = _sliding_minimum(
            (hashes | 1) << position_bits | positions[: len(hashes)],
            length - anchor_length + 1,
        )
        doc_slice = slice(
            np.searchsorted(doc_ends, base),
            np.searchsorted(tail_starts, base + len(minima)),
        )
        low, high = (
            np.clip(bound[doc_slice] - base, 0, len(minima))
            for bound in (tail_starts, doc_ends)
        )
        minima[ranges(low, high - low)] = 0
        occurrences, _ = runs(minima)
        first_idx, counts = runs(
            minima[occurrences] >> position_bits, block.document_at(base + occurrences)
        )
        starts = occurrences[first_idx]
        chunk_runs = np.stack(
            [
                base + starts,
                np.diff(starts, append=len(minima)),
                minima[starts] >> position_bits,
                counts,
            ]
        )
        anchor_runs.append(chunk_runs[:, minima[starts] != 0])
    return _AnchorRuns(*np.concatenate(anchor_runs, axis=1))


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes by prefix doubling. ``size`` must be a power of two."""
    width = min(size, 8)
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    while width < size:
        left = hashes[:-width] * GOLDEN_GAMMA
        hashes = (left ^ left >> np.uint64(29)) + hashes[width:]
        width *= 2
    return mix64(hashes).view(np.int64)


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _collect_lists_by(name: str, groups: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Collect values into lists, one row per group. Per-row overhead would far exceed the size of a single anchor."""
    order = np.argsort(groups, kind="stable")
    starts, sizes = runs(groups[order])
    return pa.table(
        {name: groups[order[starts]]}
        | {n: to_list_array(sizes, values[order]) for n, values in columns.items()}
    )


def _list_anchors(block: _Block, length: int, num_shards: int) -> pa.Table:
    """Return the block's distinct anchors by shard, each with its count and the offset of its first run."""
    anchor_runs = _find_anchor_runs(block, length)
    anchors, first_idx, inverse_idx = np.unique(
        anchor_runs.anchors, return_index=True, return_inverse=True
    )
    table = _collect_lists_by(
        "shard",
        (mix64(anchors) % np.uint64(num_shards)).astype(np.int32),
        anchors=anchors,
        offsets=anchor_runs.starts[first_idx].astype(np.int32),
        counts=np.bincount(inverse_idx, anchor_runs.counts).astype(np.int32),
    )
    return table.add_column(1, "block", pa.array(np.full(len(table), block.number)))


def _route_anchors(shard: pa.Table, length: int, bucket_bytes: int) -> pa.Table:
    """Assign a bucket and a salt count to each anchor that occurs more than once, and group the result by block.

    Anchors share a bucket if they have similar counts and first occur in the same address range. More frequent
    anchors use smaller ranges so that their segments fit in the bucket. At the minimum range, salting is used instead.
    """
    blocks = np.repeat(
        shard["block"].to_numpy(), pc.list_value_length(shard["anchors"]).to_numpy()
    )
    anchors = flatten_lists(shard["anchors"])
    order = np.argsort(anchors)
    starts, sizes = runs(anchors[order])
    counts = np.add.reduceat(
        flatten_lists(shard["counts"])[order], starts, dtype=np.int64
    )
    first_addresses = np.minimum.reduceat(
        (blocks << _OFFSET_BITS | flatten_lists(shard["offsets"]))[order], starts
    )
    is_repeated = counts > 1
    repeated_idx = order[np.repeat(is_repeated, sizes)]
    sizes = sizes[is_repeated]
    counts = counts[is_repeated]
    first_addresses = first_addresses[is_repeated]

    min_range_bytes = 2 * length
    num_salts = 1 << np.ceil(
        np.log2(np.maximum(counts * min_range_bytes / bucket_bytes, 1))
    ).astype(np.int64)
    range_bytes = np.maximum(
        bucket_bytes >> 4 * np.ceil(np.log2(counts) / 4).astype(np.int64),
        min_range_bytes,
    )
    buckets = mix64(
        mix64(first_addresses // range_bytes) ^ mix64(range_bytes << 32 | num_salts)
    ).view(np.int64)
    routes = {
        "buckets": np.repeat(buckets, sizes),
        "salts": np.repeat(num_salts, sizes),
    }
    return _collect_lists_by(
        "block", blocks[repeated_idx], anchors=anchors[repeated_idx], **routes
    )


def _split_segments(block: _Block, routes: pa.Table, length: int) -> pa.Table:
    """Merge consecutive windows routed to the same bucket into segments, and extract each segment's bytes."""
    anchor_runs = _find_anchor_runs(block, length)
    route_idx = (
        pc.index_in(anchor_runs.anchors, pa.array(flatten_lists(routes["anchors"])))
        .fill_null(-1)
        .to_numpy()
    )
    starts = anchor_runs.starts[route_idx >= 0]
    windows = anchor_runs.windows[route_idx >= 0]
    route_idx = route_idx[route_idx >= 0]
    num_salts = flatten_lists(routes["salts"])[route_idx]
    salt = mix64((block.address + starts) >> _CHUNK_BITS) % num_salts.view(np.uint64)
    buckets = flatten_lists(routes["buckets"])[route_idx] ^ mix64(salt).view(np.int64)
    # This difference is constant across contiguous runs and changes at every gap.
    gaps = starts + windows - np.cumsum(windows)
    doc_idx = block.document_at(starts)
    first_idx, sizes = runs(buckets, gaps, doc_idx)
    starts, stops, doc_idx = (
        starts[first_idx],
        (starts + windows)[first_idx + sizes - 1],
        doc_idx[first_idx],
    )
    segments = {
        "bucket": buckets[first_idx],
        "salted": num_salts[first_idx] > 1,
        "id": block.rows["id"].take(doc_idx),
        "key": block.rows["key"].take(doc_idx),
        "start": starts - block.offsets[doc_idx],
        "address": block.address + starts,
        "text": extract_byte_ranges(block.data, starts, stops - starts + length - 1),
    }
    return pa.table(segments)


def _search_buckets(buckets: pa.Table, length: int) -> Iterator[pa.Table]:
    starts, sizes = runs(buckets["bucket"].to_numpy())
    for chunk in chunk_slices(
        np.add.reduceat(pc.binary_length(buckets["text"]).to_numpy(), starts),
        _SORT_BYTES,
    ):
        yield _find_repeats(
            buckets.slice(starts[chunk.start], sizes[chunk].sum()), length
        )


def _find_repeats(segments: pa.Table, length: int) -> pa.Table:
    """Return the runs of duplicate windows, plus the unresolved runs of salted segments along with their bytes."""
    segments = segments.sort_by([("id", "ascending"), ("key", "ascending")])
    data, offsets = to_byte_buffer(segments["text"])
    ids = segments["id"]
    starts = segments["start"].to_numpy()
    doc_ranks = owners(
        runs(
            ids.is_null().to_numpy(),
            ids.fill_null(0).to_numpy(),
            segments["key"].to_numpy(),
        )[1]
    )
    byte_to_segment = np.repeat(
        np.arange(len(segments), dtype=np.int32), np.diff(offsets)
    )
    is_window = (
        byte_to_segment
        == np.pad(byte_to_segment, (0, length - 1), constant_values=-1)[length - 1 :]
    )
    positions = ranges(doc_ranks << _OFFSET_BITS | starts, np.diff(offsets))
    is_repeat = _has_earlier_duplicate(data, is_window, positions, length)

    keep, unresolved, repeat = np.arange(3, dtype=np.int8)
    status = np.where(
        is_repeat,
        repeat,
        np.where(
            segments["salted"].to_numpy()[byte_to_segment] & is_window, unresolved, keep
        ),
    )
    run_starts, sizes = runs(status, byte_to_segment)
    run_starts, sizes = (
        run_starts[status[run_starts] != keep],
        sizes[status[run_starts] != keep],
    )
    segment_idx = np.searchsorted(offsets, run_starts, "right") - 1
    matches = {
        "id": ids.take(segment_idx),
        "key": segments["key"].take(segment_idx),
        "start": starts[segment_idx] + run_starts - offsets[segment_idx],
        "address": segments["address"].to_numpy()[segment_idx]
        + run_starts
        - offsets[segment_idx],
        "windows": sizes,
        "unsettled": extract_byte_ranges(
            data,
            run_starts,
            np.where(status[run_starts] == unresolved, sizes + length - 1, 0),
        ),
    }
    return pa.table(matches)


def _has_earlier_duplicate(
    data: np.ndarray, is_window: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the windows that also occur earlier, using ``positions`` as the corpus order."""
    order = sort_suffixes(data, length)
    groups = np.cumsum(
        common_prefix_lengths(data, order, length) < length, dtype=np.int32
    )
    is_window = is_window[order]
    order = order[is_window]
    group_starts, sizes = runs(groups[is_window])
    positions = positions[order]
    is_repeat = np.zeros(len(data), bool)
    is_repeat[order] = positions > np.repeat(
        np.minimum.reduceat(positions, group_starts), sizes
    )
    return is_repeat


def _resolve_repeats(matches: DataFrame, length: int) -> DataFrame:
    """Return all duplicate runs. An unresolved window is a duplicate unless it is the earliest across all salts."""
    is_unresolved = "length(unsettled) > 0"
    exploded = matches.selectExpr(
        "*", f"explode(sequence(0, if({is_unresolved}, windows - 1, 0))) AS shift"
    )
    windows = exploded.selectExpr(
        "id",
        "key",
        "start + shift AS start",
        "address + shift AS address",
        f"if({is_unresolved}, 1, windows) AS windows",
        f"substring(unsettled, int(shift) + 1, {length}) AS unsettled",
    )
    # Resolved runs pass through as single-row partitions, so the suffix array stage appears only once in the plan.
    window_spec = Window.partitionBy(
        "unsettled", F.expr(f"if({is_unresolved}, 0, address)")
    )
    ranked = windows.withColumn(
        "rank",
        F.rank().over(window_spec.orderBy(F.asc_nulls_last("id"), "key", "start")),
    )
    repeats = ranked.filter(f"rank > 1 OR NOT {is_unresolved}")
    return repeats.select(
        F.shiftright("address", _OFFSET_BITS).alias("block"), "address", "windows"
    )


def _remove_repeats(block: _Block, repeats: pa.Table, length: int) -> pa.Table:
    repeats = repeats.sort_by("address")
    starts = repeats["address"].to_numpy() - block.address
    stops = starts + repeats["windows"].to_numpy() + length - 1
    doc_idx = block.document_at(starts)
    first_idx, sizes = runs(doc_idx, np.cumsum(starts > np.roll(stops, 1)))
    starts = starts[first_idx]
    stops = stops[first_idx + sizes - 1]
    doc_idx = doc_idx[first_idx]

    bounds = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(block.data)]]
    )
    kept_bytes = block.data[
        np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    ]
    n_bytes = np.diff(block.offsets)
    n_kept = n_bytes - np.bincount(doc_idx, stops - starts, len(n_bytes)).astype(
        np.int64
    )
    spans = pa.record_batch(
        {
            "start": starts - block.offsets[doc_idx],
            "stop": stops - block.offsets[doc_idx],
        }
    )
    result = {
        "key": block.rows["key"],
        "id": block.rows["id"],
        "n_bytes": n_bytes,
        "n_removed": n_bytes - n_kept,
        "spans": to_list_array(
            np.bincount(doc_idx, minlength=len(n_bytes)), spans.to_struct_array()
        ),
        "kept": extract_byte_ranges(kept_bytes, np.cumsum(n_kept) - n_kept, n_kept),
    }
    return pa.table(result)
