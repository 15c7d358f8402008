"""Test suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from poolscope.llm import queries
from poolscope.llm.suffixes import multikey_quicksort, remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_documents_df,
)
from tests.support.compare import read_table_rows

RELAY_OPTIONS = {"block_bytes": 100_000, "fan_out": 3}


def brute_force_substring_dedup(
    texts: dict[int, str | None], min_bytes: int
) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[offset : offset + min_bytes]
            for offset in range(len(data) - min_bytes + 1)
        ]
        removed_mask = np.zeros(len(data), bool)
        for offset, window in enumerate(windows):
            if window in seen:
                removed_mask[offset : offset + min_bytes] = True
        seen.update(windows)
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.item)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in removed_runs]
        results[doc_id] = spans, np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
    return results


def corpus() -> dict[int, str | None]:
    generator = TextGenerator(1)
    passages = [generator.text(count) for count in (5, 7, 8, 9, 12, 60)]
    texts = [
        " ".join(
            generator.choice([generator.text(10), *passages])
            for _ in range(generator.randint(1, 6))
        )
        for _ in range(150)
    ]
    long_text = generator.text(30_000)
    texts += [
        long_text,
        generator.altered(long_text, 900),
        *texts[:10],
        *EDGE_CASE_TEXTS,
    ]
    texts += ["".join(generator.choices("ab", k=300)) for _ in range(20)]
    return dict(zip(generator.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 50},
        {"min_bytes": 50, "suffixes_per_bucket": 40, "block_bytes": 20_000},
        {"min_bytes": 17, "suffixes_per_bucket": 500, "max_splitters": 150},
        {
            "min_bytes": 50,
            "suffixes_per_bucket": 300,
            "block_bytes": 20_000,
            "fan_out": 6,
        },
        {
            "min_bytes": 24,
            "suffixes_per_bucket": 9000,
            "max_splitters": 5,
            **RELAY_OPTIONS,
        },
    ],
)
def test_dedup_matches_brute_force_regardless_of_partitioning(spark, options):
    texts = corpus()
    actual = collect_by_id(
        remove_duplicate_substrings(
            make_documents_df(spark, texts.values(), list(texts)), **options
        )
    )
    expected = brute_force_substring_dedup(texts, options["min_bytes"])
    assert {
        i: (row["spans"], row["kept_bytes"]) for i, row in actual.items()
    } == expected


def test_shortest_match_is_exactly_min_bytes_and_never_crosses_documents(spark):
    passage = "".join(TextGenerator(2).choices("abcdefghijklmnopqrstuvwxyz", k=50))
    texts = [
        passage[:25],
        passage[25:],
        f"<{passage}>{passage}",
        f"({passage[:49]})",
        f"[{passage}]",
    ]
    actual = collect_by_id(remove_duplicate_substrings(make_documents_df(spark, texts)))
    assert [actual[i]["kept_text"] for i in range(5)] == [*texts[:4], "[]"]


def test_kept_text_drops_partial_utf8_characters(spark):
    shared = "0123456789" * 5
    row = collect_by_id(
        remove_duplicate_substrings(
            make_documents_df(spark, [f"{shared}é", f"a{shared}èb"])
        )
    )[1]
    assert (row["kept_bytes"], row["kept_text"]) == (b"a\xa8b", "ab")


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = TextGenerator(3).text(30)
    extra_columns = {
        name: list("abcde") for name in ("block", "spans", "other_0", "a.b")
    }
    actual = collect_by_id(
        remove_duplicate_substrings(
            make_documents_df(
                spark, [text] * 4 + [None], [None, 4, 4, 7, 8], **extra_columns
            )
        )
    )
    assert {i: row["kept_text"] for i, row in actual.items()} == {
        4: text,
        7: "",
        8: None,
    }
    assert (actual[7]["block"], actual[7]["a.b"], actual[8]["spans"]) == ("d", "d", [])
    assert remove_duplicate_substrings(make_documents_df(spark, [])).count() == 0


def test_suffix_dedup_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    actual = collect_by_id(queries.suffix_dedup(spark, sample_dir))
    for doc_id, (spans, kept_bytes) in brute_force_substring_dedup(texts, 50).items():
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert list(actual[doc_id].values()) == [
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            digest,
        ]


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=19, max_size=19), min_size=1
    )
)
def test_multikey_quicksort_sorts_lexicographically(rows):
    matrix = np.uint8(rows)
    assert matrix[multikey_quicksort(matrix)].tolist() == sorted(rows)
