"""Tests for MaxScore search against brute-force scoring of every pair."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from poolscope.definitions import definition
from poolscope.llm import maxscore, queries
from tests.support.compare import assert_matches_sql, collect_sorted_tuples


def make_vectors_df(spark, rows: list[tuple], **extra_columns: list):
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "vector": pa.array([row[1] for row in rows], pa.list_(pa.int64())),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def brute_force_top_k(
    query_rows: list[tuple], rows: list[tuple], k: int, exclude_self: bool
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if not (exclude_self and vec_id == query_id)
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(0, 9),
    st.integers(1, 300),
    st.integers(1, 12),
    st.sampled_from([(-1, 2), (-40, 41), (0, 9), (-9, 0), (-(2**29), 2**29)]),
)
def test_search_shard_returns_top_k_with_ties_broken_by_row_order(
    seed, n_dims, n_vectors, k, value_range
):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(*value_range, (n_vectors, n_dims))
    query_vectors = rng.integers(*value_range, (7, n_dims))
    query_vectors[0] *= -1
    hits = maxscore.search_shard(query_vectors, vectors, k)
    scores = query_vectors @ vectors.T
    top_k_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    assert hits.rows.tolist() == top_k_indices.ravel().tolist()
    assert (
        hits.scores.tolist()
        == np.take_along_axis(scores, top_k_indices, 1).ravel().tolist()
    )


def test_only_competitive_candidates_are_probed():
    # The last two terms have upper bounds of 2 and 1, together under half the threshold of 10.
    postings = np.array([[9, 8, 8, 7, 0], [2, 2, 0, 2, 2], [0, 1, 1, 1, 1]])
    hits = maxscore.maxscore_pass(np.array([[1, 1, 1]]), postings, np.array([10]))
    assert (hits.rows.tolist(), hits.scores.tolist(), hits.probes) == (
        [0, 1],
        [11, 11],
        3 + 2,
    )


def test_most_pairs_are_pruned():
    vectors = np.random.default_rng(1).normal(0, 8, (20_000, 64)).astype(np.int8)
    hits = maxscore.search_shard(vectors[:50], vectors, 20)
    assert 0 < hits.probes < 50 * 20_000 / 2


def test_raises_when_scores_could_overflow():
    with pytest.raises(OverflowError):
        maxscore.search_shard(np.array([[2**40]]), np.array([[-(2**40)]]), 1)


@pytest.mark.parametrize("tile_components, skip_own", [(400, True), (10**6, False)])
def test_shards_and_blocks_merge_to_exact_ranking(spark, tile_components, skip_own):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-200, 200, (600, 6))
    vectors[::3] = 150
    rows = list(zip(rng.permutation(600).tolist(), vectors.tolist()))
    result_df = maxscore.top_inner_products(
        make_vectors_df(spark, rows[:150]),
        make_vectors_df(spark, rows),
        5,
        skip_own,
        tile_components,
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        rows[:150], rows, 5, skip_own
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_rows = [
        (-3, [1, 2]),
        (0, []),
        (1, [0, 0, 0]),
        (2, [-128] * 50_000),
        (4, [5, -1, 7]),
    ]
    ignored_rows = [
        (None, [9, 9]),
        (7, None),
        (8, [1, None]),
        (4, [5, -1, 7]),
        (4, [4, 9, 9]),
        (4, None),
    ]
    colliding_columns = dict.fromkeys(["score", "rank", "query_id", "part"], ["x"] * 11)
    vectors_df = make_vectors_df(spark, valid_rows + ignored_rows, **colliding_columns)
    assert collect_sorted_tuples(
        maxscore.top_inner_products(vectors_df, vectors_df)
    ) == brute_force_top_k(valid_rows, valid_rows, 20, False)
    for input_dfs in (
        (vectors_df.limit(0), vectors_df),
        (vectors_df, vectors_df.limit(0)),
    ):
        assert maxscore.top_inner_products(*input_dfs).collect() == []


def test_quantization_floors_components_and_nulls_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.0],
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        None,
        [],
    ]
    embeddings_df = spark.createDataFrame(
        enumerate(embeddings), "vec_id long, embedding array<float>"
    )
    quantized = [
        vector
        for _, vector in collect_sorted_tuples(
            maxscore.quantize_embeddings(embeddings_df)
        )
    ]
    assert quantized == [[32, -1, 0], None, None, None, None, []]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_query_matches_sql_definition(spark, request, folder):
    folder = request.getfixturevalue(folder)
    result_df = queries.nearest_vectors(spark, folder)
    assert_matches_sql(result_df, definition("highest_inner_products"), folder)
