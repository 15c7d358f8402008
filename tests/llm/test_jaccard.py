"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from itertools import combinations

import pytest

from poolscope.llm import queries
from poolscope.llm.jaccard import drop_near_duplicates, similar_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    reference_components,
    make_documents_df,
    make_shingles,
)
from tests.support.compare import read_table_rows, collect_sorted_tuples


def brute_force_clusters(
    texts: dict[int, str | None], width: int, percent: int
) -> list[tuple]:
    shingle_sets = {
        doc_id: set(make_shingles(text, width)) for doc_id, text in texts.items()
    }

    def is_similar(a: set, b: set) -> bool:
        if not a or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        return 100 * (overlap := len(a & b)) >= percent * (len(a) + len(b) - overlap)

    component_ids = reference_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )


def corpus() -> dict[int, str | None]:
    """Build a corpus with clusters near the threshold and size-band boundaries, chains and boilerplate."""
    generator = TextGenerator(4)
    texts = [*EDGE_CASE_TEXTS]
    for size in (6, 11, 19, 35, 67, 131, 260, 3000):
        original = generator.text(size)
        texts += [
            generator.altered(original, generator.randint(0, size // 25 + 1))
            for _ in range(8)
        ]
        texts += [
            f"{original} {generator.text(extra * size // 12 + 1)}" for extra in range(4)
        ]
    base_text = generator.text(140)
    footer = generator.text(25)
    texts += [generator.altered(base_text, generator.randint(0, 7)) for _ in range(150)]
    texts += [f"{generator.text(generator.randint(0, 12))} {footer}" for _ in range(60)]
    chain_words = generator.words(700)
    texts += [
        " ".join(chain_words[start : start + 100])
        for start in generator.sample(range(600), 120)
    ]
    return dict(zip(generator.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "options"),
    [
        (4, 85, {}),
        (5, 80, {"tile_documents": 8, "block_bytes": 30_000}),
        (2, 40, {}),
        (4, 85, {"block_bytes": 30_000, "fan_out": 3}),
    ],
)
def test_groups_match_brute_force(spark, width, percent, options):
    texts = corpus()
    docs_df = make_documents_df(spark, texts.values(), list(texts))
    groups_df = similar_groups(docs_df, width, percent / 100, **options)
    assert collect_sorted_tuples(groups_df) == brute_force_clusters(
        texts, width, percent
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [words[:17], words[:20], words[30:52], words[30:56]]
    groups_df = similar_groups(make_documents_df(spark, map(" ".join, texts)), 1, 0.85)
    assert collect_sorted_tuples(groups_df) == [
        (0, 17, 0),
        (1, 20, 0),
        (2, 22, 2),
        (3, 26, 3),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = TextGenerator(5).text(30)
    extra_columns = {name: list("abbcde") for name in ("component_id", "rank", "a.b")}
    docs_df = make_documents_df(
        spark, [text] * 4 + [None] * 2, [None, 4, 4, 7, 8, 9], **extra_columns
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {
        i: row["component_id"] for i, row in collect_by_id(deduplicated_df).items()
    } == {4: "b", 8: "d", 9: "e"}
    assert similar_groups(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    assert collect_sorted_tuples(
        queries.jaccard_groups(spark, sample_dir)
    ) == brute_force_clusters(texts, 4, 85)
