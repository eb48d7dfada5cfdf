"""Vectorized construction and search of a flat proximity graph over the unit vectors of one shard.

See Subramanya et al., "DiskANN", 2019, for robust pruning, and Manohar, Kim and Blelloch, "Range retrieval with
graph-based indices", 2025. All distances are cosine distances, equal to half the squared Euclidean distance.
A graph is stored as a matrix with one adjacency list per row, padded with ``NO_NODE``.
"""

from __future__ import annotations

import numpy as np

from tallystar.llm.arrays import concat_ranges
from tallystar.llm.components import min_component_labels

NO_NODE = -1

# Prune an edge if a nearer neighbour is closer to its target by this factor. Values above 1 keep some long edges.
_PRUNE_ALPHA = 1.2
_BUILD_BATCHES = 3
_MEDOIDS = 8
# A dense group of this size can have almost all of its edges pointing back into the group.
_MIN_DENSE_GROUP_SIZE = 8
# Range search traverses points within twice the Euclidean radius, to find matches only reachable through them.
_RADIUS_SLACK = 2.0**2


def build_graph(points: np.ndarray, degree: int, beam_width: int) -> np.ndarray:
    """Build a graph from random edges: search for each point, prune the visited nodes, and add reverse edges."""
    points = points.astype(np.float32)
    rng = np.random.default_rng(0)
    graph = rng.integers(len(points), size=(len(points), degree))
    entry_nodes = find_medoids(points)
    for batch in np.array_split(
        rng.permutation(len(points)), min(_BUILD_BATCHES, len(points))
    ):
        visited = greedy_search(points, graph, entry_nodes, points[batch], beam_width)
        graph[batch] = robust_prune(
            points, batch, np.hstack([visited, graph[batch]]), degree
        )
        sources = np.repeat(batch, degree)
        targets = graph[batch].ravel()
        sources = sources[targets != NO_NODE]
        targets = targets[targets != NO_NODE]
        nearest_first = np.argsort(
            -np.einsum("ij,ij->i", points[sources], points[targets]), kind="stable"
        )
        incoming = graph_from_edges(
            targets[nearest_first], sources[nearest_first], len(points)
        )[:, :degree]
        affected = np.unique(targets)
        graph[affected] = robust_prune(
            points, affected, np.hstack([graph[affected], incoming[affected]]), degree
        )
    return graph


def graph_from_edges(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Convert an edge list to padded adjacency lists, preserving the order of each node's edges."""
    degrees = np.bincount(sources, minlength=num_nodes)
    order = np.argsort(sources, kind="stable")
    graph = np.full((num_nodes, degrees.max(initial=1)), NO_NODE)
    graph[sources[order], concat_ranges(0, degrees)] = targets[order]
    return graph


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the medoids of a few well-separated regions, so that a search does not get stuck in one dense group."""
    seeds = [0]
    for _ in range(_MEDOIDS - 1):
        seeds.append(int((points @ points[seeds].T).max(axis=1).argmin()))
    return _masked_medoids(
        points,
        (points @ points[seeds].T).argmax(axis=1) == np.arange(_MEDOIDS)[:, None],
    )


def find_dense_medoids(
    points: np.ndarray, graph: np.ndarray, radius: float
) -> np.ndarray:
    """Return the medoid of each large connected component formed by edges no longer than ``radius``.

    Pruning leaves few or no edges into such a component, so a search that starts outside it can miss it.
    """
    sources, slots = np.nonzero(
        (graph != NO_NODE) & (_cosine_distances(points[graph], points) <= radius)
    )
    labels = min_component_labels(sources, graph[sources, slots], len(points))
    return _masked_medoids(
        points,
        labels == np.flatnonzero(np.bincount(labels) >= _MIN_DENSE_GROUP_SIZE)[:, None],
    )


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select each node's neighbours by repeatedly taking the nearest candidate and pruning those it makes redundant."""
    vectors = points[candidates]
    rows = np.arange(len(nodes))
    distances = _cosine_distances(vectors, points[nodes])
    distances[(candidates == NO_NODE) | (candidates == nodes[:, None])] = np.inf
    pairwise = 1 - vectors @ vectors.transpose(0, 2, 1)
    neighbours = np.full((len(nodes), degree), NO_NODE)
    for slot in range(degree):
        nearest = distances.argmin(axis=1)
        selected = candidates[rows, nearest]
        neighbours[:, slot] = np.where(
            np.isfinite(distances[rows, nearest]), selected, NO_NODE
        )
        distances[
            (_PRUNE_ALPHA**2 * pairwise[rows, nearest] < distances)
            | (candidates == selected[:, None])
        ] = np.inf
    return neighbours


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_nodes: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the nodes expanded by each query's beam search, which always takes the beam's nearest unexpanded node."""
    active = np.arange(len(queries))
    # The extra last column is indexed by ``NO_NODE``.
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, NO_NODE] = seen[:, entry_nodes] = True
    nodes = np.tile(entry_nodes, (len(queries), 1))
    distances = _cosine_distances(points[nodes], queries)
    expanded = []
    while True:
        # An expanded node keeps its slot in the beam but is marked ``NO_NODE``.
        pending_distances = np.where(nodes == NO_NODE, np.inf, distances)
        has_pending = np.isfinite(pending_distances.min(axis=1))
        if not has_pending.any():
            return np.column_stack(expanded)
        active = active[has_pending]
        nodes = nodes[has_pending]
        distances = distances[has_pending]
        nearest = np.arange(len(active)), pending_distances[has_pending].argmin(axis=1)
        expanded.append(np.full(len(queries), NO_NODE))
        expanded[-1][active] = nodes[nearest]
        neighbours = graph[nodes[nearest]]
        nodes[nearest] = NO_NODE
        new_distances = _cosine_distances(points[neighbours], queries[active])
        new_distances[seen[active[:, None], neighbours]] = np.inf
        seen[active[:, None], neighbours] = True
        nodes = np.hstack([nodes, neighbours])
        distances = np.hstack([distances, new_distances])
        best = nearest[0][:, None], np.argsort(distances, axis=1)[:, :beam_width]
        nodes, distances = nodes[best], distances[best]


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    radius: float,
    beam_width: int,
) -> np.ndarray:
    """Return a mask of the candidate points found for each query, which may include points beyond ``radius``.

    A greedy search from the region and dense-group medoids locates the query's neighbourhood. A breadth-first search
    then follows edges in both directions until it finds no more nearby points, with no limit on their number.
    """
    points = points.astype(np.float32)
    queries = queries.astype(np.float32)
    max_distance = max(_RADIUS_SLACK * radius, 1e-4)
    entry_nodes = np.union1d(
        find_medoids(points), find_dense_medoids(points, graph, max_distance)
    )
    adjacency = np.zeros((len(points), len(points) + 1), np.float32)
    np.put_along_axis(adjacency, graph, 1, axis=1)
    adjacency = np.maximum(adjacency[:, :NO_NODE], adjacency[:, :NO_NODE].T)
    seen = np.zeros((len(queries), len(points) + 1), bool)
    np.put_along_axis(
        seen,
        greedy_search(points, graph, entry_nodes, queries, beam_width),
        True,
        axis=1,
    )
    seen = seen[:, :NO_NODE]

    candidate_mask = np.zeros_like(seen)
    active = np.arange(len(queries))
    frontier = seen.copy()
    while len(active):
        frontier_nodes = np.flatnonzero(frontier.any(axis=0))
        is_near = frontier[:, frontier_nodes] & (
            1 - queries[active] @ points[frontier_nodes].T <= max_distance
        )
        candidate_mask[np.ix_(active, frontier_nodes)] |= is_near
        frontier = (is_near.astype(np.float32) @ adjacency[frontier_nodes] > 0) & ~seen[
            active
        ]
        seen[active] |= frontier
        active = active[frontier.any(axis=1)]
        frontier = frontier[frontier.any(axis=1)]
    return candidate_mask


def _masked_medoids(points: np.ndarray, is_member: np.ndarray) -> np.ndarray:
    """Return the distinct medoids of the groups defined by the rows of a membership mask."""
    return np.unique(
        np.where(is_member, is_member @ points @ points.T, -np.inf).argmax(axis=1)
    )


def _cosine_distances(candidates: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return 1 - (candidates @ queries[:, :, None])[:, :, 0]
