"""Multi-probe locality-sensitive hashing (LSH) for Euclidean distance.

See Datar, Immorlica, Indyk and Mirrokni, "Locality-sensitive hashing scheme based on p-stable distributions", 2004,
and Lv, Josephson, Wang, Charikar and Li, "Multi-probe LSH", 2007.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_BISECTIONS = 6
_STEPS = np.array([0, -1, 1])


@dataclass(frozen=True)
class StableHashing:
    """LSH tables that quantize Gaussian ``projections`` into slots of equal ``width``, which identify a bucket."""

    dimensions: int
    width: float = 1.0
    tables: int = 24
    projections: int = 12
    probes_per_table: int = 32
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._locate(vectors)[0]

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query across all tables, in order of increasing cost.

        Moving to an adjacent slot costs the squared distance to its boundary, and the probability of finding a
        neighbour decays exponentially with the total cost. Costs are additive, so keeping the cheapest perturbations
        after each projection yields the cheapest overall.
        """
        base_keys, slot_positions, multipliers = self._locate(queries)
        keys = base_keys[..., None]
        costs = np.zeros((*base_keys.shape, 1))
        for position, multiplier in zip(
            np.moveaxis(slot_positions, 2, 0), multipliers.T
        ):
            step_costs = np.stack(
                [np.zeros_like(position), position**2, (1 - position) ** 2], axis=2
            )
            costs = (costs[..., None] + step_costs[:, :, None]).reshape(
                *base_keys.shape, -1
            )
            keys = (keys[..., None] + np.outer(multiplier, _STEPS)[:, None]).reshape(
                *base_keys.shape, -1
            )
            if costs.shape[2] > self.probes_per_table:
                best = np.argpartition(costs, self.probes_per_table, axis=2)[
                    ..., : self.probes_per_table
                ]
                costs = np.take_along_axis(costs, best, 2)
                keys = np.take_along_axis(keys, best, 2)
        order = np.argsort(costs.reshape(len(base_keys), -1), axis=1)
        return np.take_along_axis(keys.reshape(len(base_keys), -1), order, 1)

    def recall(
        self, queries: np.ndarray, query_idx: np.ndarray, neighbours: np.ndarray
    ) -> float:
        """Return the fraction of ``neighbours`` that fall in a bucket probed by their query, ``queries[query_idx]``."""
        probed = self.probes(queries)[query_idx]
        return float(
            np.any(
                [
                    (probed == keys[:, None]).any(axis=1)
                    for keys in self.buckets(neighbours).T
                ],
                0,
            ).mean()
        )

    def tuned(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        neighbours: np.ndarray,
        recall: float,
    ) -> StableHashing:
        """Return a copy with roughly the smallest width that achieves ``recall``, to minimize the candidate count."""
        distances = np.linalg.norm(neighbours - queries[query_idx], axis=1)
        width = float(np.quantile(distances, recall) or distances.max() or 1.0)

        def meets_recall(trial_width: float) -> bool:
            return (
                replace(self, width=trial_width).recall(queries, query_idx, neighbours)
                >= recall
            )

        while not meets_recall(width):
            width *= 2
        for iteration in range(1, _BISECTIONS + 1):
            if meets_recall(smaller_width := width / 2 ** (0.5**iteration)):
                width = smaller_width
        return replace(self, width=width)

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bucket keys, each projection's fractional position in its slot, and its key increment per slot."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.projections)
        directions = rng.standard_normal((self.dimensions, *shape))
        offsets = rng.random(shape)
        multipliers = rng.integers(2**63, size=shape)
        table_keys = rng.integers(2**63, size=self.tables)
        slots, slot_positions = np.divmod(
            np.tensordot(vectors, directions, 1) / self.width + offsets, 1
        )
        keys = (
            np.clip(slots, -(2.0**62), 2.0**62).astype(np.int64) * multipliers
        ).sum(axis=2) + table_keys
        return keys, slot_positions, multipliers
