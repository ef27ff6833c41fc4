"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999), for a bounded partition of a corpus.

Suffixes are sorted only by their first ``depth`` bytes, which is enough to find matches of that length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assaymill.llm.arrays import sizes_to_offsets, ranges, runs

# Batch size in bytes for comparing adjacent prefixes.
_COMPARED_BYTES = 1 << 18


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by their first ``depth`` bytes.

    The input is treated as zero-padded. S-type suffixes (smaller than their successors) are sorted directly.
    The order of the L-type suffixes is then induced from their successors in one scan over the first-byte buckets.
    """
    prefixes = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, depth)), depth)
    is_s_type, run_starts = _suffix_types(data)
    s_suffixes = np.flatnonzero(is_s_type).astype(np.int32)
    s_suffixes = s_suffixes[np.argsort(data[s_suffixes], kind="stable")]
    bucket_offsets = sizes_to_offsets(np.bincount(data[s_suffixes], minlength=256))
    queues: list[list[np.ndarray]] = [[s_suffixes[:0]] for _ in range(256)]

    def induce(suffixes: np.ndarray, byte: int) -> None:
        """Add each predecessor whose first byte is greater than ``byte`` to its bucket's queue."""
        predecessors = suffixes[suffixes > 0] - 1
        predecessors = predecessors[data[predecessors] > byte]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        for start, size in zip(*(part.tolist() for part in runs(data[predecessors]))):
            queues[data[predecessors[start]]].append(predecessors[start : start + size])

    induce(np.array([len(data)], np.int32), -1)
    order = [s_suffixes[:0]]
    for byte in np.flatnonzero(np.bincount(data)).tolist():
        s_bucket = s_suffixes[bucket_offsets[byte] : bucket_offsets[byte + 1]]
        keys = pa.Array.from_buffers(
            pa.binary(depth),
            len(s_bucket),
            [None, pa.py_buffer(prefixes[s_bucket].reshape(-1))],
        )
        # Each queued suffix ends a run of equal bytes. Interleave the runs back to front, as a sequential scan would.
        queued = np.concatenate(queues[byte])
        run_lengths = queued - run_starts[queued] + 1
        steps_back = ranges(0, run_lengths)
        induced = (np.repeat(queued, run_lengths) - steps_back)[
            np.argsort(steps_back, kind="stable")
        ]
        order.append(
            np.concatenate(
                [induced, s_bucket[pc.array_sort_indices(keys).to_numpy()]],
                dtype=np.int32,
            )
        )
        induce(order[-1], byte)
    return np.concatenate(order)


def _suffix_types(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each suffix is S-type (smaller than its successor) and the start of its run of equal bytes."""
    starts, sizes = runs(data)
    run_bytes = data[starts]
    is_s_type = np.append(run_bytes[:-1] < run_bytes[1:], False)
    return np.repeat(is_s_type, sizes), np.repeat(starts.astype(np.int32), sizes)


def common_prefix_lengths(
    data: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) array for the suffix array ``order``, capped at ``depth`` bytes."""
    prefixes = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, depth)), depth + 1
    )
    lcp = np.zeros(len(order), np.int32)
    batch_size = _COMPARED_BYTES // depth + 1
    for start in range(1, len(order), batch_size):
        batch = prefixes[order[start - 1 : start + batch_size]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lcp[start : start + batch_size] = mismatches.argmax(axis=1)
    return lcp
