"""Test the Best Position Algorithm against brute-force scoring."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from poolscope.definitions import definition
from poolscope.llm import best_position, queries
from poolscope.llm.best_position import Bm25, ImpactLists, search
from poolscope.llm.term_index import TERM_PATTERN, build_index
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, make_documents_df
from tests.support.compare import assert_matches_sql, collect_sorted_tuples


def make_impact_lists(impacts: np.ndarray, doc_ids=None) -> ImpactLists:
    """Build one posting list per row of ``impacts`` from its nonzero columns."""
    term_indices, doc_indices = impacts.nonzero()
    doc_ids = np.arange(impacts.shape[1]) if doc_ids is None else np.array(doc_ids)
    return ImpactLists(
        doc_ids,
        (impacts > 0).sum(axis=1),
        doc_indices,
        impacts[term_indices, doc_indices],
    )


def extract_terms(text: str | None) -> list[str]:
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def brute_force_bm25(
    docs: list[tuple], query_rows: list[tuple], k: int, k1=12, b=25
) -> list[tuple]:
    doc_tfs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n_docs = len(doc_tfs)
    n_terms = sum(tfs.total() for _, tfs in doc_tfs)
    doc_freqs = Counter(term for _, tfs in doc_tfs for term in tfs)

    def score(query: list[str], tfs: Counter) -> int:
        length_norm = 100 - b + b * tfs.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tfs[term] // (1000 * tfs[term] + k1 * length_norm))
            for term in query
        )

    results = []
    for query_id, text in query_rows:
        query = extract_terms(text)
        ranked = sorted((-score(query, tfs), doc_id) for doc_id, tfs in doc_tfs)[:k]
        results += [
            (query_id, rank, doc, -neg_score)
            for rank, (neg_score, doc) in enumerate(ranked, 1)
            if neg_score
        ]
    return sorted(results)


def make_queries_df(spark, texts, ids=None, **extra_columns):
    return make_documents_df(spark, texts, ids, **extra_columns).withColumnRenamed(
        "doc_id", "query_id"
    )


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 8),
    st.integers(1, 400),
    st.integers(1, 10),
    st.sampled_from([2, 4, 10**6]),
)
def test_returns_top_k_with_ties_broken_by_smaller_id(seed, n_terms, n_docs, k, levels):
    rng = np.random.default_rng(seed)
    has_term = rng.random((n_terms, n_docs)) < rng.random((n_terms, 1))
    impacts = rng.integers(1, levels, (n_terms, n_docs)) * has_term
    doc_ids = rng.permutation(n_docs)
    impact_lists = make_impact_lists(impacts, doc_ids)
    for _ in range(2):
        query_terms = rng.permutation(n_terms)[: rng.integers(1, n_terms + 1)]
        weights = rng.integers(1, 4, len(query_terms))
        scores = weights @ impacts[query_terms]
        expected = sorted(zip(-scores[scores > 0], doc_ids[scores > 0]))[:k]
        actual = impact_lists.top(query_terms, weights, k)
        assert list(zip(-actual.scores, actual.doc_ids)) == expected


def test_best_position_threshold_stops_earlier_than_last_read_threshold(monkeypatch):
    monkeypatch.setattr(best_position, "FIRST_STEP", 1)
    # Each of the first three documents ranks first in one list and in the top three of the others.
    # After one read per list, the next entries still sum to 270, but all have already been seen.
    top_impacts = np.array([[100, 90, 10], [10, 100, 90], [90, 10, 100]])
    actual = make_impact_lists(np.hstack([top_impacts, np.full((3, 50), 9)])).top(
        np.arange(3), np.ones(3, int), 3
    )
    assert (actual.scores.tolist(), actual.n_scored) == ([200] * 3, 3)


def test_search_continues_when_threshold_equals_kth_score():
    impact_lists = make_impact_lists(np.full((1, 100), 7), doc_ids=range(100, 0, -1))
    assert impact_lists.top(np.array([0]), np.array([1]), 2).doc_ids.tolist() == [1, 2]


def test_rare_term_prunes_most_common_term_postings():
    rng = np.random.default_rng(3)
    has_term = rng.random((4, 20_000)) < np.array([[0.9], [0.8], [0.5], [0.002]])
    impact_lists = make_impact_lists(
        rng.integers(400_000, 10**6, has_term.shape) * has_term
    )
    assert (
        impact_lists.top(np.arange(4), np.array([100, 220, 690, 6200]), 20).n_scored
        < 400
    )


@pytest.mark.parametrize(
    "shard_bytes, block_terms, scoring",
    [(3000, 60, Bm25()), (10**7, 10**5, Bm25(20, 75))],
)
def test_shards_and_blocks_merge_to_the_exact_ranking(
    spark, shard_bytes, block_terms, scoring
):
    generator = TextGenerator(4)
    texts = [f"The {generator.text(generator.randint(1, 90))}." for _ in range(200)]
    texts += [texts[0]] * 100
    ids = generator.sample(range(-500, 500), len(texts))
    query_texts = [generator.altered(text, 5) for text in texts[:10]] + [
        "the",
        "KA,ka ka-RI",
        texts[0],
    ]
    index = build_index(make_documents_df(spark, texts, ids), shard_bytes)
    actual = search(index, make_queries_df(spark, query_texts), 7, scoring, block_terms)
    assert collect_sorted_tuples(actual) == brute_force_bm25(
        [*zip(ids, texts)], [*enumerate(query_texts)], 7, *scoring
    )
    assert (index.shards.count() > 10) == (shard_bytes == 3000)


def test_search_handles_edge_case_rows(spark):
    long_text = TextGenerator(5).text(100_000)
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "É é_1"]),
        (4, "one"),
        (4, "one two"),
    ]
    query_rows = [*enumerate([*EDGE_CASE_TEXTS, long_text, "É", "unheard"])]
    ids, texts = zip(*docs, (None, "one"))
    conflicting_columns = dict.fromkeys(
        ["term", "shard", "score", "rank"], ["x"] * len(ids)
    )
    index = build_index(
        make_documents_df(spark, texts, ids, **conflicting_columns), shard_bytes=2000
    )
    ids, texts = zip(*query_rows, (None, "one"), (6, "one"), (6, "two words"))
    queries_df = make_queries_df(
        spark, texts, ids, term=["x"] * len(ids), block=["x"] * len(ids)
    )
    assert collect_sorted_tuples(search(index, queries_df)) == brute_force_bm25(
        docs, query_rows, 20
    )
    assert search(index, queries_df.limit(0)).collect() == []
    for empty_corpus in ([], [None, "?!"]):
        assert (
            search(
                build_index(make_documents_df(spark, empty_corpus)), queries_df
            ).collect()
            == []
        )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_query_matches_sql_definition(spark, request, folder):
    folder = request.getfixturevalue(folder)
    actual = queries.ranked_documents(spark, folder)
    assert_matches_sql(actual, definition("best_matching_documents"), folder)
