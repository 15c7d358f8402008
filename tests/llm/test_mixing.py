"""Tests for source mixing: hand-computed targets and invariants of the quota-splitting tree."""

from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from poolscope.llm import mixing, queries
from tests.llm.corpora import (
    TextGenerator,
    collect_by_id,
    make_documents_df,
    tokenize_words,
)
from tests.support.compare import collect_dicts, read_table_rows, collect_sorted_tuples

WEIGHTS = {"hot": 1, "small": 5, None: 2}


def corpus(spark):
    generator = TextGenerator(23)
    sources = ["hot"] * 2500 + ["small"] * 40 + [None] * 900 + ["unwanted"] * 30
    texts = [
        generator.choice([None, "", generator.text(generator.randint(1, 60))])
        for _ in sources
    ]
    texts[0] = generator.text(5000)
    return (
        make_documents_df(spark, texts, source=sources, size=sources, shard=sources),
        texts,
        sources,
    )


def test_targets_are_capped_and_excess_is_redistributed(spark):
    def compute_targets(
        sizes: list[int], weights: list[int], budget: float
    ) -> list[float]:
        rows = [(i, *source) for i, source in enumerate(zip(sizes, weights))]
        sources_df = spark.createDataFrame(rows, "no int, source_size long, weight int")
        return [
            row[-1]
            for row in collect_sorted_tuples(
                mixing.capped_targets(sources_df, budget, max_repeats=2)
            )
        ]

    assert compute_targets([10, 100, 40, 0], [3, 1, 2, 3], 1.5) == [20, 125, 80, 0]
    assert compute_targets([10, 100], [1, 0], 1.5) == [20, 0]
    with pytest.raises(ValueError):
        compute_targets([1], [-1], 1)


@pytest.mark.parametrize("colours", [mixing.COLOURS, 2])
def test_shards_contain_exact_quotas_of_disjoint_blocks(spark, monkeypatch, colours):
    monkeypatch.setattr(mixing, "COLOURS", colours)
    docs_df, texts, sources = corpus(spark)
    options = {"budget": 0.8, "block_words": 50, "blocks_per_shard": 40}
    mix = mixing.mix_sources(docs_df, WEIGHTS, **options)
    documents = collect_by_id(mix.documents)
    pieces = collect_dicts(mix.pieces)
    assert [documents[i]["size"] for i in range(len(texts))] == [
        len(tokenize_words(t)) for t in texts
    ]

    words_per_source = Counter()
    word_use_counts = Counter()
    slot_counts = Counter()
    block_sources = {}
    for piece in pieces:
        doc_id, block = piece["doc_id"], (piece["shard"], piece["position"])
        assert block_sources.setdefault(block, sources[doc_id]) == sources[doc_id]
        assert piece["first_word"] + piece["n_words"] <= documents[doc_id]["size"]
        words_per_source[sources[doc_id]] += piece["n_words"]
        word_use_counts.update(
            (doc_id, piece["first_word"] + i) for i in range(piece["n_words"])
        )
        slot_counts.update(
            (block, piece["offset"] + i) for i in range(piece["n_words"])
        )
    assert words_per_source == +Counter(
        {row["source"]: round(row["target"]) for row in documents.values()}
    )
    assert (
        set(slot_counts.values()) == {1}
        and max(offset for _, offset in slot_counts) == 49
    )
    assert {
        (sources[doc_id], n_uses) for (doc_id, _), n_uses in word_use_counts.items()
    } == {
        ("hot", 1),
        ("small", 2),
        (None, 2),
    }
    blocks_per_shard = Counter(shard for shard, _ in block_sources)
    assert max(blocks_per_shard.values()) - min(blocks_per_shard.values()) <= 1
    hot_block_counts = Counter(
        shard for (shard, _), source in block_sources.items() if source == "hot"
    )
    assert all(
        0.1 < hot_block_counts[shard] / count < 0.7
        for shard, count in blocks_per_shard.items()
    )

    repartitioned_mix = mixing.mix_sources(docs_df.repartition(7), WEIGHTS, **options)
    assert collect_sorted_tuples(repartitioned_mix.pieces) == collect_sorted_tuples(
        mix.pieces
    )
    assert collect_sorted_tuples(
        mixing.mix_sources(docs_df, WEIGHTS, seed=1, **options).pieces
    ) != collect_sorted_tuples(mix.pieces)


def test_whole_document_mix_is_within_half_a_document_of_targets(spark):
    docs_df, texts, _ = corpus(spark)
    docs_df = docs_df.filter("doc_id > 0")
    mixed_df = mixing.mixed_documents(docs_df, WEIGHTS, budget=0.8)
    assert mixed_df.columns == docs_df.columns
    words_per_source = Counter()
    for row in collect_dicts(mixed_df):
        assert row["text"] == texts[row["doc_id"]]
        words_per_source[row["source"]] += len(tokenize_words(row["text"]))
    targets_df = mixing.mix_sources(docs_df, WEIGHTS, budget=0.8).documents
    for source, target in collect_sorted_tuples(targets_df, "source", "target"):
        assert abs(words_per_source[source] - target) <= 31


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    docs_df = make_documents_df(
        spark, ["a b", "a b", "c", None], [1, 1, None, 2], source=["s"] * 4
    )
    mix = mixing.mix_sources(docs_df, {"s": 1}, budget=5)
    assert collect_sorted_tuples(mix.documents) == [
        (1, 2, "s", 2, 4.0),
        (2, 0, "s", 2, 4.0),
    ]
    assert collect_sorted_tuples(mix.pieces) == [(0, 0, 0, 1, 0, 2), (0, 0, 2, 1, 0, 2)]
    assert (
        mixing.mixed_documents(make_documents_df(spark, [], source=[]), {}).count() == 0
    )


def test_deduplication_is_independent_of_row_order(spark):
    rows = [(1, "a b", "off", "z"), (1, "a b", "on", "x"), (1, "a b", "on", "y")]
    for ordered_rows in (rows, rows[::-1]):
        docs_df = spark.createDataFrame(
            ordered_rows, "doc_id long, text string, source string, note string"
        )
        docs_df = docs_df.coalesce(1).select("note", "doc_id", "text", "source")
        mixed_df = mixing.mixed_documents(docs_df, {"on": 1})
        assert collect_sorted_tuples(mixed_df, "source", "note") == [("on", "y")]


def test_supports_high_cardinality_sources(spark):
    docs_df = spark.range(210_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "string(id) AS source"
    )
    pieces_df = mixing.mix_sources(
        docs_df, F.col("source_no") % 2, blocks_per_shard=4096
    ).pieces
    assert collect_sorted_tuples(
        pieces_df.agg(F.count_distinct("doc_id"), F.sum("n_words"))
    ) == [(105_000, 420_000)]


def test_large_quotas_are_split_exactly_across_shards():
    quotas = np.int64([4 * 10**10, 3, 0, 10**9])
    shards = [mixing.shard_quotas(quotas, shard, 13, seed=5) for shard in range(13)]
    offsets, counts = map(np.array, zip(*shards))
    assert (counts.sum(axis=0) == quotas).all() and np.ptp(counts.sum(axis=1)) <= 1
    assert (offsets == counts.cumsum(axis=0) - counts).all()


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    draws = [
        mixing.sample_hypergeometric(rng, np.int64([3, 2, 5]), 4)[0]
        for _ in range(6000)
    ]
    assert np.bincount(draws) / 6000 == pytest.approx(
        np.divide([35, 105, 63, 7], 210), abs=0.02
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_blocks_are_permuted(size):
    permuted = mixing.permute_indices(
        np.arange(size), np.full(size, size), np.full(size, 7, np.uint64)
    )
    assert sorted(permuted) == [*range(size)]
    assert size < 16 or (permuted != np.arange(size)).mean() > 0.7


def test_query_matches_reference_targets_on_sample_documents(spark, sample_dir):
    rows = collect_by_id(queries.source_mix(spark, sample_dir))
    documents = read_table_rows(sample_dir, "documents")
    sizes = {row["doc_id"]: len(tokenize_words(row["text"])) for row in documents}
    assert {doc_id: row["size"] for doc_id, row in rows.items()} == sizes
    assert all(row["taken"] <= 2 * row["size"] for row in rows.values())
    targets = {row["source"]: row["target"] for row in rows.values()}
    words_per_source = Counter()
    for row in rows.values():
        words_per_source[row["source"]] += row["taken"]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert words_per_source == pytest.approx(targets, abs=0.5)

    caps, expected = Counter(), {}
    for row in documents:
        caps[row["source"]] += 2 * sizes[row["doc_id"]]
    weights = dict(
        zip(sorted(caps, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    while weights:
        rate = (1.5 * sum(sizes.values()) - sum(expected.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name for name, weight in weights.items() if rate * weight > caps[name]
        ]
        for name in capped_sources or list(weights):
            expected[name] = min(rate * weights.pop(name), caps[name])
    assert targets == pytest.approx(expected)
