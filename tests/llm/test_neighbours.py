"""Tests for near-duplicate embedding detection against the full cosine similarity matrix."""

import numpy as np
import pyarrow as pa
import pytest

from poolscope.llm import queries
from poolscope.llm.neighbours import NNDescentConfig, find_near_duplicates
from tests.llm.corpora import collect_by_id, reference_components
from tests.support.compare import read_table_rows, collect_sorted_tuples


def make_embeddings_df(spark, vectors, ids=None):
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
        "component_id": pa.array(["clashes"] * len(vectors), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def exact_adjacency_matrix(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(matrix), dtype=bool)


def sample_cluster(rng, centre: np.ndarray, count: int, noise: float) -> np.ndarray:
    return centre + noise * rng.standard_normal((count, centre.shape[-1]))


def test_recall_on_pairs_clusters_and_a_chain_among_unrelated_vectors(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((2000, 32))
    angles = np.linspace(0, 3, 40)[:, None]
    matrix = np.vstack(
        [
            base_vectors,
            sample_cluster(rng, base_vectors[:300], 300, 0.42),
            *(
                sample_cluster(rng, base_vectors[400 + size], size, 0.3)
                for size in (5, 12, 25, 60, 300)
            ),
            np.cos(angles) * base_vectors[1000] + np.sin(angles) * base_vectors[1001],
        ]
    )
    adjacency = exact_adjacency_matrix(matrix)
    result = find_near_duplicates(
        make_embeddings_df(spark, matrix.tolist()), NNDescentConfig(leaf_size=64)
    )
    groups = collect_by_id(result.groups, "vec_id")
    degrees = np.array([groups[i]["n_links"] for i in range(len(matrix))])
    true_degrees = adjacency.sum(axis=1)
    recall = (degrees[true_degrees > 0] / true_degrees[true_degrees > 0]).mean()
    assert (
        (degrees <= true_degrees).all()
        and recall >= 0.98
        and abs(result.recall - recall) < 0.02
    )
    assert all(
        adjacency[pair]
        for pair in collect_sorted_tuples(result.links, "vec_id", "other")
    )
    component_ids = reference_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    assert (
        np.mean([groups[i]["component_id"] == component_ids[i] for i in component_ids])
        >= 0.99
    )


def test_nn_descent_recovers_missed_edges_and_reduces_tree_count(spark):
    rng = np.random.default_rng(4)
    matrix = np.vstack(
        [sample_cluster(rng, centre, 6, 0.25) for centre in rng.normal(size=(500, 32))]
    )
    true_degrees = exact_adjacency_matrix(matrix).sum(axis=1)
    config = NNDescentConfig(leaf_size=32, first_trees=2)
    result = find_near_duplicates(make_embeddings_df(spark, matrix.tolist()), config)
    degrees = np.array(
        [
            n_links
            for _, n_links in collect_sorted_tuples(result.groups, "vec_id", "n_links")
        ]
    )
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.99 * true_degrees.sum()
    assert result.n_trees < config.forest(len(matrix))[1]
    assert result.listed_by["trees"] < 0.8 * true_degrees.sum()
    assert result.listed_by["descent"] > 0.2 * true_degrees.sum()


def test_builds_full_forest_when_edges_are_too_sparse_to_estimate_recall(spark):
    rng = np.random.default_rng(5)
    base_vectors = rng.standard_normal((1500, 32))
    matrix = np.vstack([base_vectors, sample_cluster(rng, base_vectors[:10], 10, 0.3)])
    config = NNDescentConfig(leaf_size=64, first_trees=2, audit_queries=20)
    result = find_near_duplicates(make_embeddings_df(spark, matrix.tolist()), config)
    assert result.n_trees == config.forest(len(matrix))[1]
    assert collect_sorted_tuples(result.groups, "vec_id", "n_links") == [
        *enumerate(exact_adjacency_matrix(matrix).sum(axis=1))
    ]


def test_large_duplicate_groups_have_exact_degrees_and_stay_connected(spark):
    rng = np.random.default_rng(2)
    base_vector, orthogonal_vector = np.eye(16)[:2]
    similar_vector = 0.93 * base_vector + (1 - 0.93**2) ** 0.5 * orthogonal_vector
    unrelated = rng.normal(size=(300, 16))
    matrix = np.vstack(
        [
            [base_vector] * 400,
            [similar_vector] * 100,
            sample_cluster(rng, base_vector, 150, 0.1),
            unrelated,
        ]
    )
    adjacency = exact_adjacency_matrix(matrix)
    component_ids = reference_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    groups_df = find_near_duplicates(
        make_embeddings_df(spark, matrix.tolist()), NNDescentConfig(leaf_size=100)
    ).groups
    assert collect_sorted_tuples(groups_df) == [
        (i, adjacency[i].sum(), component_ids[i], i == component_ids[i])
        for i in component_ids
    ]


def test_finds_single_edges_into_dense_cluster_in_oversized_leaf(spark, monkeypatch):
    monkeypatch.setattr(NNDescentConfig, "forest", lambda self, n_vectors: (0, 1))
    axes = np.eye(121)
    cluster = np.cos(0.25) * axes[0] + np.sin(0.25) * axes[1:101]
    outliers = np.cos(0.68) * axes[0] + np.sin(0.68) * axes[1:31]
    matrix = np.vstack([cluster, [axes[0]] * 200, outliers, axes[101:], axes[101:]])
    adjacency = exact_adjacency_matrix(matrix)
    assert (adjacency[300:].sum(axis=1) == 1).all()
    component_ids = reference_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    config = NNDescentConfig(leaf_size=32, max_attempts=1)
    groups_df = find_near_duplicates(
        make_embeddings_df(spark, matrix.tolist()), config
    ).groups
    assert collect_sorted_tuples(groups_df) == [
        (i, adjacency[i].sum(), component_ids[i], i == component_ids[i])
        for i in component_ids
    ]


def test_invalid_vectors_have_no_neighbours(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]]
    vectors = [
        *invalid_vectors,
        *invalid_vectors,
        [1.0, 0.0, 0.0],
        [1e300, 0.0],
        [1e-300, 0.0],
        [1e-300, 0.0],
        [1.0, 0.0],
    ]
    groups_df = find_near_duplicates(
        make_embeddings_df(spark, vectors, [*range(15), 14, None])
    ).groups
    singletons = [(i, 0, i, True) for i in range(13)]
    assert collect_sorted_tuples(groups_df) == [
        *singletons,
        (13, 1, 13, True),
        (14, 1, 13, False),
    ]


def test_raises_when_recall_stays_below_target(spark, monkeypatch):
    monkeypatch.setattr(NNDescentConfig, "forest", lambda self, n_vectors: (30, 1))
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((100, 32))
    embeddings_df = make_embeddings_df(
        spark,
        np.vstack([base_vectors, sample_cluster(rng, base_vectors, 100, 0.3)]).tolist(),
    )
    with pytest.raises(RuntimeError, match="recall"):
        find_near_duplicates(embeddings_df, NNDescentConfig(max_attempts=1))


def test_query_returns_every_vector_with_both_recall_metrics(spark, odd_dir):
    result_df = queries.embedding_duplicates(spark, odd_dir)
    ids = sorted(row["vec_id"] for row in read_table_rows(odd_dir, "embeddings"))
    assert collect_sorted_tuples(result_df) == [
        (vec_id, 0, vec_id, True, 1, 1) for vec_id in ids
    ]


def test_empty_input_returns_no_rows(spark):
    result = find_near_duplicates(make_embeddings_df(spark, []))
    assert (result.groups.count(), result.links.count(), result.recall) == (0, 0, 1)
