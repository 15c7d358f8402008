"""Sharded inverted index of a corpus, built locally within each input partition.

Text is never shuffled. A term has one row per shard that contains it, so even a term that occurs in
every document stays distributed across the cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope.llm.arrays import (
    LOW_32,
    to_list_array,
    numbers,
    group_offsets,
    repeat_group_ids,
    find_runs,
)
from poolscope.llm.frames import drop_null_ids, settle, limit_arrow_batch_size
from poolscope.llm.text import Texts, slice_batches

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHARD_BYTES = 8 << 20

_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_INDEX_DDL = """shard long, term binary, n_docs int, rows array<int>, counts array<int>,
    doc_ids array<long>, lengths array<long>"""


@dataclass(frozen=True)
class TermIndex:
    """Inverted index over ``n_docs`` documents with ``n_terms`` term occurrences in total.

    ``shards`` has one row per ``shard``, with its ``doc_ids`` and their ``lengths`` in terms.
    ``postings`` has one row per ``shard`` and ``term`` (UTF-8 bytes), with the document frequency
    (``n_docs``), ascending indices into the shard's arrays (``rows``) and the corresponding term
    frequencies (``counts``).
    """

    shards: DataFrame
    postings: DataFrame
    n_docs: int
    n_terms: int


def extract_terms(text_col: str) -> Column:
    """Split ``text_col`` into terms as the index stores them, with ASCII letters lowercased."""
    lowercased = F.translate(
        F.col(text_col).cast("string"), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0).cast(
        "array<binary>"
    )


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> TermIndex:
    """Index ``docs`` in shards of about ``shard_bytes``, materialized as an intermediate table.

    Every row with a non-null ``doc_id`` is a document, including duplicates. Null text has no
    terms, and documents without terms are not counted. A text larger than a shard is indexed by a
    single task, using about 20 times its size in memory. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, shard in enumerate(
            _split_into_shards(batches, shard_bytes), first_shard_id
        ):
            yield from _build_inverted_index(shard_id, shard).to_batches(
                max_chunksize=16_384
            )

    texts_df = drop_null_ids(docs.select("doc_id", F.col("text").cast("string")))
    index_df = settle(
        texts_df.mapInArrow(index_partition, _INDEX_DDL), "term-index", bulky=True
    )
    shards_df = index_df.filter("doc_ids IS NOT NULL").select(
        "shard", "doc_ids", "lengths"
    )
    lengths_df = shards_df.select(F.explode("lengths").alias("n")).filter("n > 0")
    n_docs, n_terms = lengths_df.agg(F.count("n"), F.sum("n")).first()
    postings_df = index_df.filter("term IS NOT NULL").drop("doc_ids", "lengths")
    return TermIndex(shards_df, postings_df, n_docs, n_terms or 0)


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches, shard_bytes // 8 + 1):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= shard_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_inverted_index(shard_id: int, docs: pa.Table) -> pa.Table:
    """Return one postings row per term, plus one row with the document ids and lengths."""
    texts = Texts.of(docs["text"]).lower()
    in_term = _IS_TERM_BYTE[texts.data]
    term_spans = texts.runs_of(in_term)
    terms = Texts(
        texts.data[in_term], group_offsets(term_spans.ends - term_spans.starts)
    )
    encoded_terms = terms.to_arrow().dictionary_encode()
    term_doc_pairs = numbers(encoded_terms.indices).astype(np.uint64) << 32
    term_doc_pairs |= repeat_group_ids(term_spans.counts).view(np.uint64)
    term_doc_pairs.sort()
    starts, term_freqs = find_runs(term_doc_pairs)
    term_doc_pairs = term_doc_pairs[starts]
    _, doc_freqs = find_runs(term_doc_pairs >> 32)
    postings = {
        "shard": np.full(len(doc_freqs), shard_id),
        "term": encoded_terms.dictionary,
        "n_docs": doc_freqs.astype(np.int32),
        "rows": to_list_array(doc_freqs, (term_doc_pairs & LOW_32).astype(np.int32)),
        "counts": to_list_array(doc_freqs, term_freqs.astype(np.int32)),
    }
    metadata = {
        "shard": [shard_id],
        "doc_ids": [numbers(docs["doc_id"])],
        "lengths": [term_spans.counts],
    }
    return pa.concat_tables(
        map(pa.table, (postings, metadata)), promote_options="default"
    )
