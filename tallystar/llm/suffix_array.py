"""Depth-limited suffix, longest common prefix (LCP) and longest previous factor (LPF) arrays for one shard.

See Crochemore and Ilie, "Computing longest previous factor in linear time and applications", 2008.
"""

from __future__ import annotations

import numpy as np

from tallystar.llm.arrays import sliding_uint64

_BYTE_PLACE_VALUES = np.array([1 << 8 * exponent for exponent in range(8)], np.uint64)


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes, which must lie within ``text``.

    Returns the suffix array and the LCP of each suffix with its predecessor, capped at ``depth`` bytes.
    Each pass reads a few more bytes and sorts only the groups of tied suffixes that differ in those bytes.
    """
    windows = sliding_uint64(text, ">")
    suffixes = starts.copy()
    lcp = np.full(len(suffixes), depth, np.int32)
    lcp[:1] = 0
    # Each 64-bit sort key packs the tie group id with as many text bytes as fit.
    bytes_per_pass = min(7, (64 - len(suffixes).bit_length()) // 8)
    for offset in range(0, depth, bytes_per_pass):
        step = min(bytes_per_pass, depth - offset)
        keys = windows[suffixes + offset].astype(np.uint64) >> np.uint64(64 - 8 * step)
        is_tied = lcp == depth
        split_points = np.flatnonzero(is_tied[1:] & (keys[1:] != keys[:-1]))
        if not len(split_points):
            continue
        group_ids = np.cumsum(~is_tied)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[split_points]] = True
        indices = np.flatnonzero(needs_sort[group_ids])
        order = indices[
            np.argsort(
                group_ids[indices].astype(np.uint64) << np.uint64(8 * step)
                | keys[indices]
            )
        ]
        suffixes[indices], keys[indices] = suffixes[order], keys[order]
        indices = indices[is_tied[indices]]
        unmatched_bytes = np.searchsorted(
            _BYTE_PLACE_VALUES, keys[indices] ^ keys[indices - 1], side="right"
        )
        lcp[indices] = np.where(
            unmatched_bytes > 0, offset + step - unmatched_bytes, depth
        )
    return suffixes, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, at_least: int = 1
) -> np.ndarray:
    """Return, in suffix order, the length of each suffix's longest match at a strictly smaller position.

    The best such match is with the previous or the next smaller position in suffix order. Matches shorter than
    ``at_least`` are skipped and reported as 0.
    """
    previous_lengths = _match_with_previous_smaller(positions, lcp, at_least)
    next_lengths = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], at_least
    )
    return np.maximum(previous_lengths, next_lengths[::-1])


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, at_least: int
) -> np.ndarray:
    """Return each suffix's LCP with the previous smaller position, using pointer jumping with a running minimum."""
    previous = np.arange(len(positions)) - 1
    lengths = lcp.copy()
    active = np.flatnonzero(lengths >= at_least)
    while len(active):
        active = active[positions[previous[active]] >= positions[active]]
        skipped = previous[active]
        lengths[active] = np.minimum(lengths[active], lengths[skipped])
        previous[active] = previous[skipped]
        active = active[lengths[active] >= at_least]
    return np.where(lengths >= at_least, lengths, 0)
