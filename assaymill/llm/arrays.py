"""Vectorized NumPy helpers for processing a batch of texts as one flat array.

Concatenated texts are indexed by ``offsets``: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd-valued constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to a well-distributed unsigned 64-bit value using SplitMix64."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    values = np.sort(values)
    starts, counts = runs(values)
    return values[starts], counts


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge ``left`` and ``right`` with vectorized union-find; return the lowest index in each element's component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of a string array, which must not contain nulls."""
    utf32_bytes = str(to_byte_buffer(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def build_alphabet(code_points: np.ndarray) -> np.ndarray:
    """Return every character up to the maximum of ``code_points``, for building lookup tables with ``np.strings``."""
    return np.arange(code_points.max(initial=127) + 1, dtype=np.uint32).view("U1")


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Extract possibly overlapping byte ranges from ``data`` into a binary array."""
    # Slice a bytes copy, since PyArrow never releases a converted memoryview or its underlying array.
    raw_bytes = data.tobytes()
    bounds = zip(starts.tolist(), (starts + sizes).tolist())
    return pa.array([raw_bytes[start:stop] for start, stop in bounds], pa.binary())


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Split ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return np.asarray(pc.list_flatten(column))


class TokenizedBatch(NamedTuple):
    """A batch of texts split into words. Text ``i`` contains the words from ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            unused_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
            return mix64(
                (uint64_view[starts] << unused_bits)
                + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA
            )

        sizes = self.ends - self.starts
        hashes = hash_blocks(self.starts, sizes)
        long_word_idx = np.flatnonzero(sizes > 8)
        extra_block_counts = (sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_block_counts)
        block_offsets = 8 * ranges(1, extra_block_counts)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self.starts[word_idx] + block_offsets, sizes[word_idx] - block_offsets
            ),
        )
        return hashes

    def spellings(self) -> pa.Array:
        """Return a zero-copy binary array with word ``i`` at index ``2 * i`` and separators at odd indices."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def build_word_byte_mask(separators: bytes) -> np.ndarray:
    """Build a lookup table that is true for every byte value not in ``separators``."""
    return ~np.isin(np.arange(256), list(separators))


NOT_WHITE_SPACE = build_word_byte_mask(b" \t\n\v\f\r")


def split_words(
    texts: pa.Array | pa.ChunkedArray, is_word_byte: np.ndarray = NOT_WHITE_SPACE
) -> TokenizedBatch:
    """Tokenize each text into maximal runs of word bytes."""
    data, offsets = to_byte_buffer(texts)
    in_word = is_word_byte.take(data)
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[offsets] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    return TokenizedBatch(
        data,
        starts,
        np.flatnonzero(in_word & ~continues[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def shingle_hashes(
    hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each shingle of ``shingle_size`` consecutive words, and the shingle count per text.

    A shorter text with at least one word produces a single shingle.
    """
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    padded_starts = offsets[:-1] + (shingle_size - 1) * np.arange(len(word_counts))
    padded = np.zeros(
        len(hashes) + (shingle_size - 1) * (len(word_counts) + 1), np.uint64
    )
    padded[ranges(padded_starts, word_counts)] = hashes
    combined = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for position in range(shingle_size):
        combined *= GOLDEN_GAMMA
        combined += padded[position : position + len(combined)]
    return mix64(combined[ranges(padded_starts, shingle_counts)]), shingle_counts
