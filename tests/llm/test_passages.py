"""Tests for near-duplicate passage detection against a brute-force all-pairs reference."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from poolscope.llm import benches, queries
from poolscope.llm.arrays import mix64
from poolscope.llm.passages import (
    SimilarityConfig,
    _encode_pair_tokens,
    _pair_candidate_starts,
    _shingles,
    _find_similar_spans,
    _verify_region_pairs,
    compact_windows,
    remove_passages,
    find_repeated_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_documents_df,
    make_shingles,
    tokenize_words,
)
from tests.support.compare import collect_dicts, read_table_rows

SPAN = 46


def jaccard_similarity(a: list, b: list) -> float:
    overlap = (Counter(a) & Counter(b)).total()
    return overlap / (len(a) + len(b) - overlap)


def brute_force_duplicate_passages(shingles: list[list]) -> set[tuple[int, int]]:
    """Return ``(doc_id, start)`` for every passage with a near duplicate in an earlier document."""
    duplicates = set()
    for doc_id, doc_shingles in enumerate(shingles):
        for source_shingles in shingles[:doc_id]:
            if min(len(doc_shingles), len(source_shingles)) < SPAN or not set(
                doc_shingles
            ) & set(source_shingles):
                continue
            match_matrix = np.array([hash(s) for s in doc_shingles])[:, None] == [
                hash(s) for s in source_shingles
            ]
            prefix_sums = np.pad(match_matrix.cumsum(0).cumsum(1), [(1, 0), (1, 0)])
            band_sums = prefix_sums[SPAN:] - prefix_sums[:-SPAN]
            overlap_upper_bounds = band_sums[:, SPAN:] - band_sums[:, :-SPAN]
            for i, j in np.argwhere(overlap_upper_bounds >= 41).tolist():
                pair = doc_shingles[i : i + SPAN], source_shingles[j : j + SPAN]
                if (doc_id, i) not in duplicates and jaccard_similarity(*pair) >= 0.8:
                    duplicates.add((doc_id, i))
    return duplicates


def full_match_similarity(row: dict, shingles: list[list]) -> float:
    doc_shingles = shingles[row["doc_id"]][row["start"] : row["end"] - 4]
    source_shingles = shingles[row["source_id"]][
        row["source_start"] : row["source_end"] - 4
    ]
    assert min(len(doc_shingles), len(source_shingles)) >= SPAN and {
        doc_shingles[0],
        doc_shingles[-1],
    } <= {*source_shingles}
    return jaccard_similarity(doc_shingles, source_shingles)


def words_in_longer_matches(doc_shingles: list, source_shingles: list) -> set[int]:
    """Return the document's word positions in near duplicates of any length. Assumes no repeated shingles."""
    match_matrix = np.array([hash(s) for s in doc_shingles])[:, None] == [
        hash(s) for s in source_shingles
    ]
    prefix_sums = np.pad(match_matrix.cumsum(0).cumsum(1), [(1, 0), (1, 0)])
    match_positions = np.argwhere(match_matrix).tolist()
    covered = set()
    lo = np.flatnonzero(match_matrix.any(axis=0))[:, None]
    hi = lo.T + 1
    for (i, source_i), (j, source_j) in combinations(match_positions, 2):
        if j + 1 - i >= SPAN and not covered.issuperset(range(i, j + 5)):
            band_sums = prefix_sums[j + 1] - prefix_sums[i]
            overlap = band_sums[hi] - band_sums[lo]
            is_valid_span = (
                (hi - lo >= SPAN)
                & (lo <= min(source_i, source_j))
                & (hi > max(source_i, source_j))
            )
            if (is_valid_span & (9 * overlap >= 4 * (j + 1 - i + hi - lo))).any():
                covered.update(range(i, j + 5))
    return covered


def test_longer_passages_with_edited_phrase_are_fully_removed(spark):
    generator, texts, expected = TextGenerator(32), [], []
    edits = [
        (80, 2, 2),
        (60, 2, 2),
        (70, 3, 3),
        (90, 3, 3),
        (60, 0, 3),
        (64, 3, 0),
        (60, 3, 3),
    ]
    for length, n_deleted, n_inserted in edits:
        words, edit_start = generator.words(length), (length - n_deleted) // 2
        edited = [
            *words[:edit_start],
            *["changed"] * n_inserted,
            *words[edit_start + n_deleted :],
        ]
        passages = [" ".join(words), " ".join(edited)]
        texts += [
            f"{generator.text(20)} {passage} {generator.text(20)}"
            for passage in passages
        ]
        is_near_duplicate = (
            jaccard_similarity(*(make_shingles(passage, 5) for passage in passages))
            >= 0.8
        )
        expected += [[], [{"start": 20, "end": 20 + len(edited)}] * is_near_duplicate]
    words = generator.words(3044)
    edited = [
        "changed" if pos % 40 > 37 else word for pos, word in enumerate(words[:3030])
    ]
    texts += [" ".join(words), " ".join(edited)]
    expected += [[], [{"start": 0, "end": 3030}]]
    results = collect_by_id(remove_passages(make_documents_df(spark, texts)))
    assert [results[doc_id]["spans"] for doc_id in range(len(texts))] == expected
    assert sum(map(len, expected)) == 7


def test_near_duplicates_of_every_length_are_covered(spark):
    generator, texts = TextGenerator(33), []
    for length in (58, 66, 75, 90, 110, 130):
        words = generator.words(length)
        versions = [words, words[length // 2 :] + words[: length // 2]]
        for _ in range(6):
            versions.append(edited := list(words))
            for pos in generator.sample(range(length), generator.randint(1, 3)):
                edited[pos : pos + generator.randint(0, 4)] = generator.words(
                    generator.randint(0, 4)
                )
        generator.shuffle(versions)
        texts += [
            " ".join([*generator.words(9), *version, *generator.words(9)])
            for version in versions
        ]
    shingles = [make_shingles(text, 5) for text in texts]
    rows = collect_dicts(
        find_repeated_passages(make_documents_df(spark, texts), block_bytes=10_000)
    )
    full_matches = [row for row in rows if row["as_whole"]]
    assert all(
        full_match_similarity(row, shingles) == row["similarity"] >= 0.8
        for row in full_matches
    )
    window_positions = {
        (doc, start + offset)
        for doc, start in brute_force_duplicate_passages(shingles)
        for offset in range(50)
    }
    long_match_positions = {
        (doc_id, pos)
        for source_id, doc_id in combinations(range(len(texts)), 2)
        for pos in words_in_longer_matches(shingles[doc_id], shingles[source_id])
    }
    removed = {
        (row["doc_id"], pos) for row in rows for pos in range(row["start"], row["end"])
    }
    assert (
        len(long_match_positions - window_positions) > 500
        and removed == long_match_positions | window_positions
    )


def test_matches_are_valid_and_cover_every_near_duplicate(spark):
    generator = TextGenerator(6)
    passages = [generator.text(count) for count in (30, 49, 50, 51, 70, 120, 200)]
    texts = [
        " ".join(
            f"{generator.text(generator.randint(1, 40))} "
            + generator.altered(
                generator.choice(passages), generator.choice([0, 0, 1, 3])
            )
            for _ in range(2)
        )
        for _ in range(60)
    ]
    long_text = generator.text(2500)
    texts += [long_text, generator.altered(long_text, 40), *texts[:3], *EDGE_CASE_TEXTS]
    shingles = [make_shingles(text, 5) for text in texts]

    removed = defaultdict(set)
    for row in collect_dicts(
        find_repeated_passages(make_documents_df(spark, texts), block_bytes=20_000)
    ):
        doc_shingles, source_shingles = (
            shingles[row["doc_id"]],
            shingles[row["source_id"]],
        )
        assert row["source_id"] < row["doc_id"]
        if row["as_whole"]:
            assert full_match_similarity(row, shingles) == row["similarity"] >= 0.8
            continue
        window_offsets = range(row["end"] - row["start"] - 49)
        doc_shingles, source_shingles = (
            doc_shingles[row["start"] :],
            source_shingles[row["source_start"] :],
        )
        min_similarity = min(
            jaccard_similarity(
                doc_shingles[i : i + SPAN], source_shingles[i : i + SPAN]
            )
            for i in window_offsets
        )
        assert min_similarity == row["similarity"] >= 0.8
        removed[row["doc_id"]].update(range(row["start"], row["end"]))

    expected = brute_force_duplicate_passages(shingles)
    expected_positions = {
        (doc, pos) for doc, start in expected for pos in range(start, start + 50)
    }
    assert (
        len(expected) > 3000
        and {(doc, pos) for doc in removed for pos in removed[doc]}
        == expected_positions
    )


def test_similarity_counts_repeated_shingles_with_multiplicity(spark):
    generator = TextGenerator(31)
    repeated_phrase = generator.words(6)
    words = [
        *generator.words(14),
        *repeated_phrase,
        *repeated_phrase,
        *generator.words(24),
    ]
    texts = [" ".join(words), " ".join([*words[:32], "changed", *words[33:]])]
    (row,) = collect_dicts(find_repeated_passages(make_documents_df(spark, texts)))
    assert (row["doc_id"], row["start"], row["end"], row["similarity"]) == (
        1,
        0,
        50,
        41 / 51,
    )


def test_exact_duplicates_in_repetitive_text_are_all_covered(spark):
    generator, seen = TextGenerator(25), set()
    run_lengths = [12, 20, 20, 30, 55, 70, 90, 1500] * 2
    texts = [
        "".join(f"{word} " * n for word in generator.choices("abc", k=5))
        for n in run_lengths
    ]
    results = collect_by_id(remove_passages(make_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        passages, spans = make_shingles(text, 50), results[doc_id]["spans"]
        for start in (pos for pos, passage in enumerate(passages) if passage in seen):
            assert any(span["start"] <= start <= span["end"] - 50 for span in spans)
        seen.update(passages)
    assert not results[0]["spans"] and results[15]["spans"]


def test_finds_match_despite_many_earlier_partial_overlaps(spark):
    generator = TextGenerator(7)
    passage = generator.words(55)
    partial_copies = [" ".join(passage[start : start + 47]) for start in (0, 8)] * 150
    partial_copies = [
        f"{generator.text(6)} {fragment} {generator.text(6)}"
        for fragment in partial_copies
    ]
    body = " ".join([*passage[:27], "changed", *passage[28:]])
    texts = [
        *partial_copies,
        f"{generator.text(30)} {body}",
        f"{body} {generator.text(30)}",
    ]
    last_doc_matches = [
        row
        for row in collect_dicts(
            find_repeated_passages(make_documents_df(spark, texts))
        )
        if row["doc_id"] == 301
    ]
    # Windows extending up to five words past the shared text still match the end of the source.
    expected = [(0, 55, 300), *((start, start + 50, 300) for start in range(6, 11))]
    assert (
        sorted((row["start"], row["end"], row["source_id"]) for row in last_doc_matches)
        == expected
    )


def make_templated_texts(count: int) -> list[str]:
    """Generate variants of a 120-word template in which every eighth word is one of two options."""
    generator = TextGenerator(40)
    choices = [generator.words(2 if pos % 8 == 0 else 1) for pos in range(120)]
    return [" ".join(map(generator.choice, choices)) for _ in range(count)]


def test_templated_documents_are_matched_across_candidate_blocks(spark, monkeypatch):
    monkeypatch.setattr(benches, "BENCH_BYTES", 8000)
    monkeypatch.setattr(benches, "VISITORS_PER_TURN", 20)
    texts = make_templated_texts(60)
    shingles = [make_shingles(text, 5) for text in texts]
    rows = collect_dicts(find_repeated_passages(make_documents_df(spark, texts)))
    full_matches = [row for row in rows if row["as_whole"]]
    assert all(
        full_match_similarity(row, shingles) == row["similarity"] >= 0.8
        for row in full_matches
    )
    window_matches = [row for row in rows if not row["as_whole"]]
    removed = {
        (row["doc_id"], pos)
        for row in window_matches
        for pos in range(row["start"], row["end"])
    }
    expected = brute_force_duplicate_passages(shingles)
    assert removed == {
        (doc, pos) for doc, start in expected for pos in range(start, start + 50)
    }


def test_shuffle_volume_scales_roughly_linearly_for_templated_texts(spark, monkeypatch):
    shuffled_row_counts = Counter()
    original_settle = benches.settle

    def spy_settle(df, purpose, **kwargs):
        materialized_df = original_settle(df, purpose, **kwargs)
        shuffled_row_counts[n_docs] += (
            materialized_df.count() if purpose in ("pairs", "visits") else 0
        )
        return materialized_df

    for module in ("benches", "passages"):
        monkeypatch.setattr(f"poolscope.llm.{module}.settle", spy_settle)
    for n_docs in (200, 800):
        find_repeated_passages(make_documents_df(spark, make_templated_texts(n_docs)))
    assert shuffled_row_counts[800] < 5 * shuffled_row_counts[200]


def test_query_removes_later_duplicates_and_counts_removed_words(spark, odd_dir):
    results = collect_by_id(queries.passage_dedup(spark, odd_dir))
    seen = set()
    for row in sorted(
        read_table_rows(odd_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        result = results[row["doc_id"]]
        words = tokenize_words(row["text"])
        assert (
            result["n_words"]
            == len(words)
            == result["n_removed"] + len(tokenize_words(result["text"]))
        )
        assert (
            result["n_removed"] == len(words)
            or row["text"] not in seen
            or len(words) < 50
        )
        seen.add(row["text"])


def test_keeps_only_first_occurrence_of_passage(spark):
    generator = TextGenerator(8)
    passage = generator.text(51)
    unique_text = generator.text(300)
    texts = [
        f"{generator.text(40)} {passage} {generator.text(40)}" for _ in range(200)
    ] + [unique_text]
    results = collect_by_id(remove_passages(make_documents_df(spark, texts)))
    assert [results[0]["kept_text"], results[200]["kept_text"]] == [
        texts[0],
        unique_text,
    ]
    for doc_id in range(1, 200):
        ((start, end),) = (span.values() for span in results[doc_id]["spans"])
        words = texts[doc_id].split(" ")
        assert (
            33 <= start <= 40 and 91 <= end <= 98 and results[doc_id]["source_id"] == 0
        )
        assert results[doc_id]["kept_text"].split() == words[:start] + words[end:]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = TextGenerator(9).text(60)
    extra_columns = {name: list("abbcdef") for name in ("block", "source_id", "start")}
    docs_df = make_documents_df(
        spark,
        [text] * 4 + [None, "short", "short"],
        [None, 4, 4, 7, 8, 9, 10],
        **extra_columns,
    )
    results = collect_by_id(remove_passages(docs_df))
    assert {
        i: (row["kept_text"], row["source_id"], row["start"])
        for i, row in results.items()
    } == {
        4: (text, None, "b"),
        7: ("", 4, "c"),
        8: (None, None, "d"),
        9: ("short", None, "e"),
        10: ("short", None, "f"),
    }
    assert remove_passages(make_documents_df(spark, [])).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2**32))
def test_candidate_pruning_preserves_all_matches(seed):
    generator = TextGenerator(seed)
    config = SimilarityConfig()
    repeated_words = ["la"] * generator.choice([0, 0, 20, 60])
    words = [
        *generator.words(generator.randint(50, 90)),
        *repeated_words,
        *generator.words(generator.randint(9, 90)),
    ]
    rotation = generator.choice([0, 0, generator.randrange(len(words))])
    versions = words, words[rotation:] + words[:rotation]
    texts = [
        generator.altered(" ".join(version), generator.randint(0, 5))
        for version in versions
    ]
    is_unmatched = np.zeros(len(texts[0].split()), bool)
    is_unmatched[generator.randrange(len(is_unmatched)) :][
        : generator.choice([1, 9, 999])
    ] = True
    tokens, counts = _shingles(config, pa.array(texts))
    doc_tokens, source_tokens = np.split(tokens, counts[:1])

    candidate_starts = _pair_candidate_starts(
        config, _encode_pair_tokens(tokens, counts), counts, is_unmatched
    )
    expected_matches = brute_force_duplicate_passages(
        [(source_tokens >> 8).tolist(), (doc_tokens >> 8).tolist()]
    )
    assert {
        start for _, start in expected_matches if is_unmatched[start : start + 50].any()
    } <= {*candidate_starts}

    key_columns = dict.fromkeys(
        ["doc_id", "first_word", "source_id", "source_word"], [0]
    )
    pair_columns = {
        "text": texts[:1],
        "source_text": texts[1:],
        "is_open": [is_unmatched.tobytes()],
    }
    still_unmatched = is_unmatched.copy()
    for batch in _verify_region_pairs(
        config, pa.record_batch(key_columns | pair_columns)
    ):
        for match in batch.to_pylist():
            still_unmatched[match["start"] : match["end"]] = False
    list(_find_similar_spans(config, doc_tokens, source_tokens, is_unmatched))
    assert (still_unmatched == is_unmatched).all()


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=40), max_size=4), st.integers(1, 8)
)
def test_compact_windows_assign_each_passage_its_min_hash_once(sequences, span):
    tokens = mix64(np.int64([token for sequence in sequences for token in sequence]))
    counts = np.int64([len(sequence) for sequence in sequences])
    windows = compact_windows(tokens, counts, span, n_hashes=1)
    hashes = mix64(tokens ^ mix64(np.arange(1)))
    ends_and_counts = zip(counts.cumsum(), counts)
    starts = [
        pos
        for end, count in ends_and_counts
        for pos in range(end - count, end - span + 1)
    ]
    covered = [
        (pos, key) for _, key, _, lo, hi in zip(*windows) for pos in range(lo, hi + 1)
    ]
    assert covered == [(pos, hashes[pos : pos + span].min()) for pos in starts]
