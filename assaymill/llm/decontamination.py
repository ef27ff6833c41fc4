"""Benchmark contamination detection, using word-level multi-pattern matching (Wu and Manber, 1994).

A cursor hashes the suffix block (the last few words) of its current window. A shift table gives the distance it
can skip before that block could be part of any pattern. When the shift is zero, the block's hash selects a bucket
of patterns, the prefix hash narrows the candidates, and a word-by-word comparison verifies the match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaymill.llm.arrays import (
    GOLDEN_GAMMA,
    TokenizedBatch,
    distinct,
    to_list_array,
    sizes_to_offsets,
    ranges,
    split_words,
    build_word_byte_mask,
)
from assaymill.llm.frames import (
    ROW_BYTES,
    column,
    packed,
    map_texts,
    unpack_with_results,
    sanitize_text,
)
from assaymill.operators.ordered import running_totals
from assaymill.sources.workspace import checkpoint, checkpoint_with_metrics

# After ASCII lowercasing, every non-alphanumeric ASCII character is a word delimiter.
_WORD_BYTES = build_word_byte_mask(
    bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
)
# Words scanned per cursor. All cursors in a chunk advance in one vectorized step.
_LANE_WORDS = 128
_MATCH_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 10,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag every occurrence, in any document, of ``window_size`` consecutive words from a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, and only A to Z are lowercased. Items
    shorter than the window are matched in full, and items with no words are ignored.

    Every row is returned with ``n_words``, ``hit_words`` (sorted indexes of the matched words), ``item_ids``
    (matched items, as sorted strings) and ``contaminated``. These replace input columns of the same names. A null
    or empty text has no words. Duplicate documents get identical results, and rows that share an item id count as
    one item. An item with a null id flags words but is omitted from ``item_ids``. An empty benchmark flags nothing.

    Documents are not shuffled. The benchmark is measured and broadcast in shards of ``shard_bytes`` of text plus
    at most one item, and each additional shard costs one more pass over the documents.
    """
    if window_size < 1:
        raise ValueError("A window has at least one word.")
    items_df = benchmark_df.select(
        column(item_id).cast("string").alias("item"),
        sanitize_text(item_text).alias("text"),
    )
    packed_df = packed(documents_df)
    for shard in _shards(items_df, shard_bytes):
        matches = map_texts(
            _BenchmarkIndex(shard, window_size).search,
            _MATCH_SCHEMA,
            F.col("row")[text],
        )
        if "found" in packed_df.columns:
            packed_df = checkpoint(packed_df).withColumn("more", matches)
            merged_cols = [
                F.array_union(f"found.{name}", f"more.{name}").alias(name)
                for name in ("hit_words", "item_ids")
            ]
            matches = F.struct("found.n_words", *merged_cols)
        packed_df = packed_df.select("row", matches.alias("found"))
    results = {
        "n_words": F.col("found.n_words"),
        "hit_words": F.sort_array("found.hit_words"),
        "item_ids": F.sort_array("found.item_ids"),
        "contaminated": F.size("found.hit_words") > 0,
    }
    return unpack_with_results(packed_df, results)


def _shards(items_df: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Collect the benchmark items to the driver as one or more Arrow tables of bounded size."""
    sized_df = items_df.withColumn("bytes", F.octet_length("text") + ROW_BYTES)
    sized_df, metrics = checkpoint_with_metrics(sized_df, bytes="sum(bytes)")
    num_shards = math.ceil((metrics["bytes"] or 1) / shard_bytes)
    if num_shards == 1:
        yield sized_df.toArrow()
        return
    cumulative_df = checkpoint(
        running_totals(
            sized_df.withColumn("turn", F.xxhash64("item", "text")),
            [],
            "turn",
            ["bytes"],
        )
    )
    for shard in range(num_shards):
        yield cumulative_df.filter(
            f"(running_bytes - 1) DIV {shard_bytes} = {shard}"
        ).select("item", "text").toArrow()


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> TokenizedBatch:
    return split_words(pc.ascii_lower(texts), _WORD_BYTES)


def _hash_windows(
    hashes: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Hash the ``window_size`` words that begin at each start position."""
    combined = np.zeros(len(starts), np.uint64)
    for position in range(window_size):
        combined = (combined + hashes[starts + position]) * GOLDEN_GAMMA
    return combined


class _BenchmarkIndex:
    """Search index for one benchmark shard. Each pattern length has its own tables, so short items don't cap all shifts."""

    def __init__(self, items: pa.Table, window_size: int) -> None:
        words = _tokenize(items["text"])
        encoded_words = (
            words.spellings().take(2 * np.arange(len(words.starts))).dictionary_encode()
        )
        encoded_items = items["item"].combine_chunks().dictionary_encode()
        self.vocabulary = encoded_words.dictionary
        self.item_ids = encoded_items.dictionary
        hashes = words.hashes()
        codes = encoded_words.indices.to_numpy()
        item_codes = encoded_items.indices.fill_null(-1).to_numpy()
        sizes = np.diff(words.offsets)
        lengths = np.minimum(sizes, window_size)
        self.pattern_sets = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            counts = np.where(lengths == length, sizes - length + 1, 0)
            starts = ranges(words.offsets[:-1], counts)
            self.pattern_sets.append(
                _PatternIndex(
                    length, hashes, codes, starts, np.repeat(item_codes, counts)
                )
            )

    def search(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        hashes = words.hashes()
        word_strings = words.spellings()
        is_hit = np.zeros(len(hashes), bool)
        text_item_pairs = [np.empty(0, np.int64)]
        for patterns in self.pattern_sets:
            starts, pattern_ids = patterns.candidates(hashes)
            text_ids = np.searchsorted(words.offsets, starts, "right") - 1
            is_match = starts + patterns.length <= words.offsets[text_ids + 1]
            for position in range(patterns.length):
                expected = self.vocabulary.take(patterns.codes[pattern_ids, position])
                is_match &= np.asarray(
                    pc.equal(word_strings.take(2 * (starts + position)), expected)
                )
            is_hit[starts[is_match, None] + np.arange(patterns.length)] = True
            text_item_pairs.append(
                patterns.mentions(text_ids[is_match], pattern_ids[is_match])
            )
        hits = np.flatnonzero(is_hit)
        hit_counts = np.diff(np.searchsorted(hits, words.offsets))
        text_ids, item_codes = np.divmod(
            distinct(np.concatenate(text_item_pairs))[0], 1 << 32
        )
        fields = {
            "n_words": np.diff(words.offsets),
            "hit_words": to_list_array(
                hit_counts,
                (hits - np.repeat(words.offsets[:-1], hit_counts)).astype(np.int32),
            ),
            "item_ids": to_list_array(
                np.bincount(text_ids, minlength=len(texts)),
                self.item_ids.take(item_codes),
            ),
        }
        return pa.record_batch(fields).to_struct_array()


class _PatternIndex:
    """Shift table, suffix buckets and pattern-to-item mapping for the distinct patterns of one length."""

    def __init__(
        self,
        length: int,
        hashes: np.ndarray,
        codes: np.ndarray,
        starts: np.ndarray,
        item_codes: np.ndarray,
    ):
        self.length = length
        self.block = min(3, max(1, length // 2))
        windows = np.lib.stride_tricks.sliding_window_view(codes, length)[starts]
        _, first_indices, pattern_ids = np.unique(
            windows.view(f"V{4 * length}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        self.codes = windows[first_indices]
        starts = starts[first_indices]
        pattern_ids, self.items = np.divmod(
            distinct((pattern_ids << 32 | item_codes)[item_codes >= 0])[0], 1 << 32
        )
        self.item_offsets = sizes_to_offsets(
            np.bincount(pattern_ids, minlength=len(starts))
        )

        self.slot_bits = (4 * length * len(starts)).bit_length()
        suffix_offset = length - self.block
        self.shifts = np.full(
            1 << self.slot_bits, min(suffix_offset + 1, 255), np.uint8
        )
        for shift in reversed(range(min(suffix_offset + 1, 255))):
            self.shifts[self._slots(hashes, starts + suffix_offset - shift)] = shift
        keys = self._keys(hashes, starts)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def _slots(self, hashes: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return (
            _hash_windows(hashes, block_starts, self.block)
            >> np.uint64(64 - self.slot_bits)
        ).view(np.int64)

    def _keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack each window's suffix hash (high bits) and prefix hash (low bits). Sorted keys form suffix buckets."""
        prefix_length = self.length - self.block
        half_bits = np.uint64(32)
        return (
            _hash_windows(hashes, starts + prefix_length, self.block)
            >> half_bits
            << half_bits
            | _hash_windows(hashes, starts, prefix_length) >> half_bits
        )

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and pattern id of each candidate match."""
        num_windows = len(hashes) - self.length + 1
        cursors = np.arange(0, num_windows, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, num_windows)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(hashes, cursors + self.length - self.block)
            ]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        starts = np.concatenate(candidate_starts)
        keys = self._keys(hashes, starts)
        bucket_starts = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        return np.repeat(starts, sizes), self.by_key[ranges(bucket_starts, sizes)]

    def mentions(self, text_ids: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
        """Return ``text_id << 32 | item_code`` for every item that contains a pattern matched in a text."""
        text_ids, pattern_ids = np.divmod(
            distinct(text_ids << 32 | pattern_ids)[0], 1 << 32
        )
        item_starts = self.item_offsets[pattern_ids]
        sizes = self.item_offsets[pattern_ids + 1] - item_starts
        return np.repeat(text_ids, sizes) << 32 | self.items[ranges(item_starts, sizes)]
