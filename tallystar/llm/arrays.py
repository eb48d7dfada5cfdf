"""Vectorised operations on ragged arrays, stored as flat arrays of contiguous segments."""

from __future__ import annotations

import numpy as np

# 2**64 divided by the golden ratio. Its multiples are evenly distributed, so they make good hash offsets.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_with_index(hashes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Combine each hash with a small integer index to derive a new hash."""
    return mix64(hashes + (indices.astype(np.uint64) + np.uint64(1)) * GOLDEN_GAMMA)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always true."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def distinct_and_duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each distinct value, and all occurrences of duplicated values."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    distinct_mask = np.empty_like(is_run_start)
    duplicate_mask = np.empty_like(is_run_start)
    distinct_mask[order] = is_run_start
    duplicate_mask[order] = ~(is_run_start & np.roll(is_run_start, -1))
    return distinct_mask, duplicate_mask


def merge_spans(
    segment_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per segment. Starts and ends must both ascend within each segment."""
    is_first = run_start_mask(segment_ids)
    is_first[1:] |= starts[1:] > ends[:-1]
    return segment_ids[is_first], starts[is_first], ends[np.roll(is_first, -1)]


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at each offset of ``data`` as one integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), f"{byte_order}u8", padded, strides=(1,))
