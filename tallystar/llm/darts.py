"""Build weighted sets of word shingles and compute their DartMinHash signatures.

See Christiani, "DartMinHash: fast sketching for weighted sets", 2020. Each element's hash alone determines a set of
random points (darts) in the weight-rank plane. A dart hits a set if it lies below the set's weight for that element.
Each dart maps to one signature coordinate, which keeps its lowest-ranked hit. Two signatures agree in a coordinate
with a probability equal to the weighted Jaccard similarity of their sets.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tallystar.llm.arrays import (
    counts_to_offsets,
    run_start_mask,
    mix64,
    hash_with_index,
    counts_to_segment_ids,
    concat_ranges,
)
from tallystar.llm.texts import TextBlock, window_hashes

# CDF of the number of darts in a unit area (Poisson with mean 1), scaled to the 64-bit hash range.
_POISSON_STEPS = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(14)]) * 2.0**64
).astype(np.uint64)

_SETS_PER_BATCH = 32


class WeightedSets(NamedTuple):
    """The hashes and positive weights of each set's distinct elements, and the number of elements in each set."""

    elements: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    def take(self, set_ids: np.ndarray) -> WeightedSets:
        indices = concat_ranges(
            counts_to_offsets(self.counts)[set_ids], self.counts[set_ids]
        )
        return WeightedSets(
            self.elements[indices], self.weights[indices], self.counts[set_ids]
        )

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand integer weights into unit elements and return the set id and hash of each.

        The unweighted Jaccard similarity of the expanded sets equals the weighted similarity of the originals.
        """
        hashes = hash_with_index(
            np.repeat(self.elements, self.weights), concat_ranges(0, self.weights)
        )
        return np.repeat(counts_to_segment_ids(self.counts), self.weights), hashes


def shingle_counts(texts: TextBlock, words_per_shingle: int) -> WeightedSets:
    """Count the word shingles in each text. A text shorter than a shingle yields one, or none if it has no words."""
    words = texts.words()
    sizes = np.minimum(words.counts, words_per_shingle)
    counts = np.where(words.counts > 0, words.counts - sizes + 1, 0)
    starts = concat_ranges(counts_to_offsets(words.counts)[:-1], counts)
    shingles = window_hashes(
        texts.hashes(words.starts, words.lengths), starts, np.repeat(sizes, counts)
    )
    for text_shingles in np.split(shingles, counts_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    text_ids = counts_to_segment_ids(counts)
    run_starts = np.flatnonzero(run_start_mask(text_ids, shingles))
    weights = np.diff(run_starts, append=len(shingles))
    return WeightedSets(
        shingles[run_starts],
        weights,
        np.bincount(text_ids[run_starts], minlength=len(texts)),
    )


def dart_minhash(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return each set's signature: the minimum dart rank per coordinate. The ranks of an empty set are infinite.

    The cost per set is one step per element plus about ``num_hashes * log(num_hashes)``, not the product of the two.
    """
    signatures = np.full((len(sets.counts), num_hashes), np.inf)
    pending = np.flatnonzero(sets.counts)
    expected_hits = num_hashes * (math.log(num_hashes) + 2)
    while len(pending):
        for batch in np.array_split(pending, math.ceil(len(pending) / _SETS_PER_BATCH)):
            signatures[batch] = _min_dart_ranks(
                sets.take(batch), num_hashes, expected_hits
            )
        pending = pending[np.isinf(signatures[pending]).any(axis=1)]
        expected_hits *= 2
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of each signature."""
    hashed = hash_with_index(
        mix64(signatures.view(np.uint64)), np.arange(signatures.shape[1])
    )
    return hashed.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)


def _min_dart_ranks(
    sets: WeightedSets, num_hashes: int, expected_hits: float
) -> np.ndarray:
    """Return the minimum rank per coordinate, generating darts up to the rank that gives ``expected_hits`` per set."""
    set_ids = counts_to_segment_ids(sets.counts)
    rank_limits = expected_hits / np.bincount(set_ids, sets.weights)

    # Region v of an element starts at weight 2**v - 1 and has height 2**v.
    region_counts = np.maximum(np.ceil(np.log2(sets.weights + 1)), 1).astype(np.int64)
    element_ids = counts_to_segment_ids(region_counts)
    level = concat_ranges(0, region_counts)
    region_hashes = hash_with_index(sets.elements[element_ids], level)
    heights = 1 << level
    set_ids = set_ids[element_ids]
    fill_ratios = (sets.weights[element_ids] - (heights - 1)) / heights

    # Split each region along the rank axis into unit areas, each with a Poisson-distributed number of darts.
    area_counts = np.ceil(rank_limits[set_ids] * heights).astype(np.int64)
    region_ids = counts_to_segment_ids(area_counts)
    area_offsets = concat_ranges(0, area_counts)
    area_hashes = hash_with_index(region_hashes[region_ids], area_offsets)
    dart_counts = np.searchsorted(_POISSON_STEPS, area_hashes)
    area_ids = counts_to_segment_ids(dart_counts)
    region_ids = region_ids[area_ids]
    dart_hashes = hash_with_index(area_hashes[area_ids], concat_ranges(0, dart_counts))

    ranks = (area_offsets[area_ids] + _hash_to_uniform(dart_hashes)) / heights[
        region_ids
    ]
    rehashed = mix64(dart_hashes)
    ranks[_hash_to_uniform(rehashed) >= fill_ratios[region_ids]] = np.inf
    min_ranks = np.full((len(sets.counts), num_hashes), np.inf)
    np.minimum.at(
        min_ranks.ravel(),
        set_ids[region_ids] * num_hashes + rehashed.astype(np.uint32) % num_hashes,
        ranks,
    )
    return np.where(min_ranks < rank_limits[:, None], min_ranks, np.inf)


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53
