"""Tests for the correctness and cost of the passage search steps that run inside a task."""

import numpy as np
import pyarrow as pa
import pytest

from poolscope.llm import passages
from poolscope.llm.arrays import order_by, representative_indices
from poolscope.llm.benches import TokenCountIndex


@pytest.mark.parametrize(
    "bits", [[0], [16], [17], [32], [6, 32], [32, 32], [32, 0, 20, 32, 3]]
)
@pytest.mark.parametrize("size", [0, 1, 4096])
def test_order_by_is_stable_for_any_bit_width(bits, size):
    rng = np.random.default_rng(1)
    columns = [rng.choice(rng.integers(0, 1 << width, 9), size) for width in bits]
    assert order_by(*columns).tolist() == np.lexsort(columns[::-1]).tolist()


def test_distinguishes_tokens_differing_only_in_low_bits():
    tokens = np.uint64([1, 2, 1, 3, 2, 1]) | np.uint64(7 << 32)
    assert passages._previous_occurrences(tokens).tolist() == [-1, -1, 0, -1, 1, 2]


def test_span_search_does_not_recompute_recent_token_counts(monkeypatch):
    doc_tokens = np.arange(200, dtype=np.uint64)
    source_tokens = np.insert(doc_tokens, [70] * 60 + [140] * 60, np.arange(1000, 1120))
    counted_spans, original_bincount = [], np.bincount

    def spy_bincount(codes: np.ndarray, **kwargs) -> np.ndarray:
        counted_spans.extend([(codes.ctypes.data, len(codes))] * bool(len(codes)))
        return original_bincount(codes, **kwargs)

    monkeypatch.setattr(np, "bincount", spy_bincount)
    is_unmatched = np.ones(204, bool)
    matches = list(
        passages._find_similar_spans(
            passages.SimilarityConfig(), doc_tokens, source_tokens, is_unmatched
        )
    )
    assert not is_unmatched.any() and all(
        similarity >= 0.8 for *_, similarity in matches
    )
    assert len(counted_spans) > 4
    assert not any(
        span in counted_spans[max(i - 2, 0) : i] for i, span in enumerate(counted_spans)
    )


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize("shift", [0, 50])
def test_each_distinct_value_has_one_representative_index(size, shift):
    rng = np.random.default_rng(2)
    values = rng.choice(rng.integers(0, 1 << 64, 3000, np.uint64) << shift, size)
    indices = representative_indices(values)
    assert values[indices].tolist() == values.tolist()
    assert len(set(indices)) == len(set(values))


@pytest.mark.parametrize("most", [3, 300])
def test_token_count_index_counts_frequent_and_rare_tokens(most):
    rng = np.random.default_rng(3)
    token_lists = [
        [0] * (i % 2 * most) + list(rng.integers(1, 2000, 30)) for i in range(99)
    ]
    index = TokenCountIndex(
        np.uint64(sum(token_lists, [])), np.array([*map(len, token_lists)])
    )
    query_tokens = np.uint64([*sorted({0, *token_lists[0], *token_lists[1]}), 5000])
    counts = np.array(
        [[tokens.count(token) for token in query_tokens] for tokens in token_lists]
    )
    token_ids = index.kinds_of(query_tokens)
    query_counts = np.where(query_tokens == 0, 257, 1)
    assert (
        index.overlaps(token_ids, query_counts).tolist()
        == np.minimum(counts, query_counts).sum(1).tolist()
    )
    assert (
        index.table(token_ids, np.array([0, 1, 70])).tolist()
        == counts[[0, 1, 70]].tolist()
    )


@pytest.fixture
def hashed(monkeypatch) -> list[str]:
    """Return a list that records every text passed to ``passages._shingles``."""
    hashed_texts = []
    original_shingles = passages._shingles

    def spy_shingles(config: passages.SimilarityConfig, texts: pa.Array) -> tuple:
        hashed_texts.extend(texts.to_pylist())
        return original_shingles(config, texts)

    monkeypatch.setattr(passages, "_shingles", spy_shingles)
    return hashed_texts


def make_near_duplicates(ids: list[int]) -> pa.Table:
    body = " ".join(f"w{i}" for i in range(80))
    rows = [
        {"doc_id": doc_id, "first_word": 0, "text": f"{body} own{doc_id}"}
        for doc_id in ids
    ]
    return pa.Table.from_pylist([row | {"is_open": b"\1" * 81} for row in rows])


@pytest.mark.parametrize("whole", [False, True])
def test_match_candidate_block_hashes_each_text_once(hashed, whole):
    source_block = make_near_duplicates([1, 2, 3]).drop_columns("is_open")
    matches = passages._match_candidate_block(
        passages.SimilarityConfig(), whole, make_near_duplicates([4, 5]), source_block
    )
    assert set(matches["doc_id"].to_pylist()) == {4, 5}
    assert len(hashed) == len(set(hashed)) == 5


def test_source_shared_by_multiple_pairs_is_hashed_once(hashed):
    pairs = make_near_duplicates([2, 3, 4])
    sources = make_near_duplicates([1, 1, 1])
    for name, column in zip(
        ["source_id", "source_word", "source_text"], sources.columns
    ):
        pairs = pairs.append_column(name, column)
    [matches] = passages._verify_region_pairs(
        passages.SimilarityConfig(), pairs.to_batches()[0]
    )
    assert matches["end"].to_pylist() == [80] * 3
    assert len(hashed) == 4


@pytest.mark.parametrize(
    "first_id", [0, -7, (1 << 53) - 2, 1 - (1 << 53), 1 << 53, -(1 << 63)]
)
def test_earliest_segment_uses_sort_aggregate_only_for_ids_over_53_bits(
    spark, first_id
):
    rows = [(1, first_id + 1, 0), (1, first_id, 1023), (1, first_id, 5)]
    segments_df = spark.createDataFrame(rows, "key long, doc_id long, first_word long")
    result_df = segments_df.groupBy("key").agg(passages._earliest_segment(segments_df))
    assert result_df.collect() == [(1, (first_id, 5))]
    uses_sort_aggregate = (
        "SortAggregate" in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert uses_sort_aggregate == (abs(first_id) >= 1 << 53)
