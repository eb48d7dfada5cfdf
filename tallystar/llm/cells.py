"""Partition a vector space into overlapping cells using residual quantisation.

Each level has a k-means codebook fitted on the residuals of the previous levels, and a cell is a path of one centroid
per level. The model stays small: six codebooks of 32 centroids describe up to a billion cells.

A dense cluster attracts several centroids. Noise then decides the assignment at that level and all later ones, which
scatters the cluster across cells. Points very close to a centroid therefore also share a *core* cell that is not
subdivided.
"""

from __future__ import annotations

import math

import numpy as np

_CENTROIDS_PER_LEVEL = 32
_LEVELS = 6
_KMEANS_PASSES = 8


def fit_codebooks(sample: np.ndarray) -> np.ndarray:
    """Fit k-means centroids for each level on the residuals of the previous levels."""
    rng = np.random.default_rng(0)
    residuals = sample
    codebooks = []
    for _ in range(_LEVELS):
        centroids = residuals[
            rng.choice(
                len(sample),
                _CENTROIDS_PER_LEVEL,
                replace=len(sample) < _CENTROIDS_PER_LEVEL,
            )
        ]
        for _ in range(_KMEANS_PASSES):
            membership = (
                _squared_distances(residuals, centroids).argmin(axis=1)
                == np.arange(_CENTROIDS_PER_LEVEL)[:, None]
            )
            sizes = membership.sum(axis=1, keepdims=True)
            centroids = np.where(
                sizes > 0, membership @ residuals / np.maximum(sizes, 1), centroids
            )
        residuals = (
            residuals
            - centroids[_squared_distances(residuals, centroids).argmin(axis=1)]
        )
        codebooks.append(centroids)
    return np.array(codebooks)


def nearest_cells(
    points: np.ndarray,
    codebooks: np.ndarray,
    num_cells: int,
    overlap: int,
    radius: float,
) -> np.ndarray:
    """Return each point's ``overlap`` nearest cells, out of at least ``num_cells``, followed by its core cell.

    The core cell is the shortest path that ends within ``radius``, with ties broken by lowest path id. Points with
    fewer cells are padded with repeated cell ids.
    """
    num_levels = min(_LEVELS, math.ceil(math.log(num_cells, _CENTROIDS_PER_LEVEL)))
    paths = np.zeros((len(points), 1), np.int64)
    residuals = points[:, None]
    rows = np.arange(len(points))[:, None]
    core_ids = np.zeros(len(points), np.int64)
    for level, codebook in enumerate(codebooks[:num_levels]):
        centroids = codebook[: math.ceil(num_cells ** (1 / num_levels))]
        errors = _squared_distances(residuals, centroids).reshape(len(points), -1)
        candidates = (
            paths[:, :, None] * _CENTROIDS_PER_LEVEL + np.arange(len(centroids))
        ).reshape(len(points), -1)
        in_radius = errors <= radius**2
        # Core cell ids are negative so that they cannot collide with path ids.
        core_id = (
            -1
            - level
            - _LEVELS
            * candidates.min(
                axis=1, where=in_radius, initial=_CENTROIDS_PER_LEVEL**_LEVELS
            )
        )
        core_ids = np.where((core_ids == 0) & in_radius.any(axis=1), core_id, core_ids)
        best = np.argsort(errors, axis=1, kind="stable")[:, :overlap]
        parents, centroid_ids = np.divmod(best, len(centroids))
        paths = candidates[rows, best]
        residuals = residuals[rows, parents] - centroids[centroid_ids]
    return np.column_stack(
        [
            paths[:, np.arange(overlap) % paths.shape[1]],
            np.where(core_ids, core_ids, paths[:, 0]),
        ]
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=-1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )
