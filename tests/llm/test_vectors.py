"""Tests for nearest-neighbour search and embedding deduplication against brute-force references."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from tallystar.llm.cells import fit_codebooks, nearest_cells
from tallystar.llm.components import min_component_labels
from tallystar.llm.embedding_dedup import GraphIndex, near_duplicate_vectors
from tallystar.llm.neighbours import fit_hashing, nearest_neighbours
from tallystar.llm.pruned_graph import NO_NODE, build_graph, range_search, robust_prune
from tallystar.llm.stable_hashing import StableHashing
from tests.llm.corpus import (
    assert_preserves_columns,
    make_embeddings_df,
    collect_in_input_order,
)
from tests.support import collect_rows

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


class TestNeighbours:
    @pytest.mark.parametrize("spread", [0.0, 5.0])
    def test_recall_on_unclustered_and_clustered_vectors(
        self, spark, monkeypatch, spread
    ):
        monkeypatch.setattr("tallystar.llm.neighbours.VALUES_PER_SHARD", 32 * 200)
        rng = np.random.default_rng(2)
        points = (
            rng.normal(size=(1_500, 32))
            + spread * rng.normal(size=(30, 32))[rng.integers(30, size=1_500)]
        )
        vectors_df = make_embeddings_df(
            spark, [(vec_id, point.tolist(), 0) for vec_id, point in enumerate(points)]
        )
        neighbours_df = nearest_neighbours(
            vectors_df,
            vectors_df.filter("vec_id % 5 = 0"),
            10,
            fit_hashing(vectors_df, sample_size=50),
        )
        rows = neighbours_df.orderBy("rank").collect()
        hits = 0
        for query_id in range(0, 1_500, 5):
            distances = np.linalg.norm(points - points[query_id], axis=1)
            neighbours = [row for row in rows if row.query_id == query_id]
            assert [row.rank for row in neighbours] == list(range(1, 11))
            exact_distances = sorted(distances[[row.vec_id for row in neighbours]])
            assert [row.score for row in neighbours] == pytest.approx(
                exact_distances, rel=1e-12
            )
            hits += len(
                {row.vec_id for row in neighbours} & set(np.argsort(distances)[1:11])
            )
        assert hits >= 0.95 * 3_000

    def test_handles_ties_duplicate_ids_and_invalid_vectors(self, spark):
        valid_rows = [
            (0, [1.0, 0.0]),
            (7, [1.0]),
            (3, [1.0, 0.0]),
            (3, [1.0, 0.0]),
            (5, [1.0, 2.0]),
            (5, [4.0, 4.0]),
        ]
        rows = [
            *valid_rows,
            valid_rows[0],
            (None, [1.0, 0.0]),
            *enumerate(INVALID_EMBEDDINGS, 100),
        ]
        vectors_df = make_embeddings_df(spark, [(*row, None) for row in rows])
        neighbours_df = nearest_neighbours(
            vectors_df,
            vectors_df.filter("vec_id % 100 = 0"),
            10,
            fit_hashing(vectors_df, recall=1),
        )
        expected = [(0, 1, 3, 0.0), (0, 2, 7, 0.0), (0, 3, 5, 2.0)]
        assert (
            sorted(collect_rows(neighbours_df, "query_id", "rank", "vec_id", "score"))
            == expected
        )

    def test_returns_neighbours_for_outlier_query(self, spark):
        vectors_df = make_embeddings_df(
            spark, [(1, [1.0], 0), (2, [1.001], 0), (3, [1.003], 0), (4, [1e6], 0)]
        )
        neighbours_df = nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id IN (1, 4)"), 2, StableHashing(1)
        )
        assert sorted(collect_rows(neighbours_df, "query_id", "rank", "vec_id")) == [
            (1, 1, 2),
            (1, 2, 3),
            (4, 1, 3),
            (4, 2, 2),
        ]

    @pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)]])
    def test_empty_or_single_vector_input_returns_no_neighbours(self, spark, rows):
        vectors_df = make_embeddings_df(spark, rows)
        assert (
            nearest_neighbours(
                vectors_df, vectors_df, 10, fit_hashing(vectors_df)
            ).collect()
            == []
        )

    def test_probes_buckets_in_ascending_cost_order(self):
        hashing = StableHashing(3, tables=1, projections=4, probes_per_table=20)
        query = np.array([[0.3, -1.2, 0.8]])
        (query_bucket,), (offsets,), factors = (
            np.squeeze(part, 0) for part in hashing._locate(query)
        )

        def compute_probe_cost(perturbation):
            return sum(
                {0: 0, -1: offset, 1: 1 - offset}[step] ** 2
                for step, offset in zip(perturbation, offsets)
            )

        best_perturbations = np.array(
            sorted(product((0, -1, 1), repeat=4), key=compute_probe_cost)[:20]
        )
        assert (
            hashing.probes(query)[0].tolist()
            == (query_bucket + best_perturbations @ factors).tolist()
        )


class TestNearDuplicates:
    def test_finds_pairs_and_dense_cluster_across_cells_and_slices(
        self, spark, as_on_a_cluster
    ):
        rng = np.random.default_rng(3)
        centroids = l2_normalize(rng.normal(size=(500, 32)))
        centroid_ids = np.concatenate(
            [np.arange(500), np.arange(100), np.zeros(300, int)]
        )
        points = l2_normalize(
            centroids[centroid_ids] + 0.02 * rng.normal(size=(len(centroid_ids), 32))
        )
        points = np.vstack([points, points[:20]])
        labels = np.append(centroid_ids, centroid_ids[:20]) % 2
        adjacency = (
            (points @ points.T >= 0.98)
            & (labels[:, None] == labels)
            & ~np.eye(len(points), dtype=bool)
        )
        vectors_df = make_embeddings_df(
            spark, zip(range(len(points)), (3 * points).tolist(), labels.tolist())
        )

        result_df = near_duplicate_vectors(
            vectors_df, index=GraphIndex(cell_size=64, audit_size=200)
        )
        link_counts, component_ids, recall = np.array(
            collect_in_input_order(
                result_df, "n_links", "component_id", "audited_recall"
            )
        ).T
        assert (link_counts <= adjacency.sum(axis=1)).all()
        assert link_counts.sum() >= 0.99 * adjacency.sum() and recall[0] >= 0.95
        assert (
            component_ids == min_component_labels(*np.nonzero(adjacency), len(points))
        ).mean() >= 0.99

    def test_handles_edge_cases_and_transitive_duplicates(self, spark):
        chain_rows = [
            (9 - step, [np.cos(0.19 * step).item(), np.sin(0.19 * step).item()], 1)
            for step in range(3)
        ]
        edge_case_rows = [
            (20, [1.0], 2),
            (20, [1.0], 2),
            (None, [1e300, 0.0], 2),
            (21, [1.0], None),
            (22, [1.0], None),
        ]
        invalid_rows = [
            (30 + i, vector, 1) for i, vector in enumerate(INVALID_EMBEDDINGS * 2)
        ]
        vectors_df = make_embeddings_df(
            spark, [*chain_rows, *edge_case_rows, *invalid_rows]
        )
        result_df = near_duplicate_vectors(vectors_df)
        assert collect_in_input_order(result_df, "n_links", "component_id", "kept") == [
            *[(1, 7, False), (2, 7, False), (1, 7, True)],
            *[
                (2, 20, True),
                (2, 20, True),
                (2, 20, False),
                (0, 21, True),
                (0, 22, True),
            ],
            *[(0, 30 + i, True) for i in range(2 * len(INVALID_EMBEDDINGS))],
        ]
        assert_preserves_columns(
            result_df, vectors_df, ["n_links", "component_id", "kept", "audited_recall"]
        )

    def test_rebuilds_index_when_audited_recall_is_low(self, spark, caplog):
        rng = np.random.default_rng(4)
        points = l2_normalize(
            np.tile(l2_normalize(rng.normal(size=(150, 32))), (2, 1))
            + 0.02 * rng.normal(size=(300, 32))
        )
        vectors_df = make_embeddings_df(
            spark, [(vec_id, point.tolist(), 0) for vec_id, point in enumerate(points)]
        )
        with caplog.at_level("INFO", "tallystar.llm.embedding_dedup"):
            result_df = near_duplicate_vectors(
                vectors_df, index=GraphIndex(degree=2, beam=4, min_recall=0.9)
            )
        assert caplog.text.count("The graph finds") > 1
        assert result_df.first().audited_recall >= 0.9

    @pytest.mark.parametrize("cell_count", [30, 30_000, 10**8])
    @pytest.mark.parametrize("group_size", [60, 1_000])
    def test_dense_cluster_pairs_share_a_cell_for_any_cell_count(
        self, group_size, cell_count
    ):
        rng = np.random.default_rng(6)
        dense_cluster = l2_normalize(
            l2_normalize(rng.normal(size=(1, 64)))
            + 0.012 * rng.normal(size=(group_size, 64))
        )
        codebooks = fit_codebooks(
            np.vstack([dense_cluster, l2_normalize(rng.normal(size=(2_000, 64)))])
        )
        cell_sets = [
            set(cell_ids)
            for cell_ids in nearest_cells(
                dense_cluster[:60], codebooks, cell_count, 3, radius=0.2
            ).tolist()
        ]
        assert all(left & right for left, right in product(cell_sets, repeat=2))

    def test_empty_input_returns_no_rows(self, spark):
        assert near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []

    def test_range_search_finds_disconnected_dense_cluster(self):
        rng = np.random.default_rng(5)
        background = l2_normalize(
            rng.normal(size=(400, 32))
            + 3 * rng.normal(size=(8, 32))[np.arange(400) % 8]
        )
        dense_cluster = l2_normalize(
            background[0]
            + 0.1 * rng.normal(size=32)
            + 0.005 * rng.normal(size=(10, 32))
        )
        background_graph = build_graph(background, 8, 16)
        cluster_graph = build_graph(dense_cluster, 8, 16)
        graph = np.vstack(
            [
                background_graph,
                np.where(cluster_graph == NO_NODE, NO_NODE, cluster_graph + 400),
            ]
        )
        assert range_search(
            np.vstack([background, dense_cluster]), graph, dense_cluster, 0.02, 16
        )[:, 400:].all()

    def test_pruning_keeps_one_edge_per_direction(self):
        angles = np.array([0.0, 0.1, 0.2, 0.3, -0.25])
        points = np.column_stack([np.cos(angles), np.sin(angles)])
        assert robust_prune(
            points, np.array([0]), np.array([[3, 2, 1, 1, 0, 4, NO_NODE]]), 3
        ).tolist() == [[1, 4, NO_NODE]]
