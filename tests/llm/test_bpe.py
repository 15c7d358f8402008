"""Test that BPE encoding matches tiktoken and that decoding is its exact inverse."""

import base64
import hashlib
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from poolscope.llm import bpe, queries
from poolscope.llm.chunks import SPLIT_PATTERN, ChunkEncoder, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_documents_df,
)
from tests.support.compare import collect_dicts, read_table_rows

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*"aab  \n\t\r\x1c\x85\xa0 　é語😀'.,-19", "'s", "'ll", " the", "ing"]
    ),
    max_size=40,
).map("".join)


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@cache
def both(name: str):
    with open(vocabulary_path(name), "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    return bpe.Vocabulary(ranks), make_reference_encoder(ranks)


def encode_texts(encoder: ChunkEncoder, texts: list[str]) -> list[list[int]]:
    encoded = encoder.encode(pa.array(texts, pa.string()))
    return [encoded.ids[lo:hi].tolist() for lo, hi in pairwise(encoded.text_ids)]


@pytest.mark.parametrize("name", [queries.RANKS, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, max_examples=200)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=6))
def test_encoding_matches_tiktoken(name, texts):
    vocabulary, reference_encode = both(name)
    assert encode_texts(ChunkEncoder(vocabulary.encode_chunks), texts) == [
        *map(reference_encode, texts)
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(st.text("ab", max_size=30), max_size=6),
)
def test_encoding_matches_tiktoken_when_merge_enables_lower_rank_merge(tokens, texts):
    token_bytes = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(token_bytes)}
    encoder = ChunkEncoder(bpe.Vocabulary(ranks).encode_chunks)
    assert encode_texts(encoder, texts) == [*map(make_reference_encoder(ranks), texts)]


def test_chunk_cache_eviction_does_not_change_results():
    (vocabulary, reference_encode), generator = both(queries.RANKS), TextGenerator(16)
    encoder = ChunkEncoder(vocabulary.encode_chunks, memory_bytes=3000)
    for text in (generator.text(200) for _ in range(8)):
        assert encode_texts(encoder, [text]) == [reference_encode(text)]


def test_round_trip_handles_edge_case_rows_and_conflicting_columns(spark):
    path, (_, reference_encode) = vocabulary_path(queries.RANKS), both(queries.RANKS)
    texts = [
        *EDGE_CASE_TEXTS,
        TextGenerator(17).text(50_000),
        TextGenerator(18).text(3000).replace(" ", ""),
    ]
    docs = make_documents_df(
        spark, texts, [None] + [1] * (len(texts) - 1), original=texts, decoded=texts
    )
    rows = collect_dicts(bpe.decode(bpe.encode(docs, path), path))
    assert len(rows) == len(texts)
    for row in rows:
        text = row["original"] or ""
        assert (row["ids"], row["decoded"]) == (reference_encode(text), text.encode())
    assert bpe.encode(make_documents_df(spark, []), path).count() == 0


def test_decode_returns_empty_bytes_for_null_ids_and_raises_on_unknown_ids(spark):
    path = vocabulary_path(queries.RANKS)
    assert (
        bpe.decode(spark.sql("SELECT cast(NULL AS array<int>) AS ids"), path).first()[1]
        == b""
    )
    with pytest.raises(PythonException):
        bpe.decode(spark.sql("SELECT array(60000) AS ids"), path).collect()


def test_round_trip_query_matches_tiktoken_on_sample_documents(spark, sample_dir):
    actual, (_, reference_encode) = collect_by_id(
        queries.bpe_round_trip(spark, sample_dir)
    ), both(queries.RANKS)
    for row in read_table_rows(sample_dir, "documents"):
        ids = reference_encode(row["text"])
        serialized_ids = " ".join(map(str, ids))
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_ids, row["text"])
        ]
        assert list(actual[row["doc_id"]].values()) == [
            row["doc_id"],
            len(ids),
            *digests,
        ]
