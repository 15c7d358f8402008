"""Compare text segments with all earlier candidates that share a key, without materializing pairs.

Candidates are partitioned into size-bounded blocks (the ``bench`` column), co-locating those from
the same long posting list. A query segment is sent to each block containing one of its keys, so it
is shuffled once per block rather than once per candidate. A task processes one block and a bounded
batch of its queries (the ``turn`` column).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.llm.arrays import (
    numbers,
    group_offsets,
    order_by,
    repeat_group_ids,
    concat_ranges,
    find_runs,
)
from poolscope.llm.frames import settle
from poolscope.operators.joins import join_summary

BENCH_BYTES = 1 << 20
VISITORS_PER_TURN = 512
_COMMON_TOKEN_FRACTION = 1 / 32

# A segment is identified by its document and the position of its first word.
SEGMENT_KEY = ["doc_id", "first_word"]


def filter_probed_postings(postings: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the ``postings`` whose key is probed by a later document.

    Both inputs have the ``SEGMENT_KEY`` columns and a ``key`` column.
    """
    last_probes = probes.groupBy("key").agg(F.max("doc_id").alias("last_id"))
    probed = postings.join(settle(last_probes, "probed-keys"), "key")
    return probed.filter("doc_id < last_id").select(*SEGMENT_KEY, "key")


def compare_candidate_blocks(
    queries: DataFrame,
    probes: DataFrame,
    candidates: DataFrame,
    postings: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each batch of ``queries`` and its block of ``candidates``.

    Both are segments with a ``text`` column. A query is compared once with every candidate from an
    earlier document that is indexed under a key it probes, and with any others in the same blocks.
    """
    list_lengths = postings.groupBy("key").agg(F.count("*").alias("length"))
    groups = (
        join_summary(postings, list_lengths, ["key"])
        .groupBy(*SEGMENT_KEY)
        .agg(F.max(F.struct("length", "key"))["key"].alias("crowd"))
    )
    groups = settle(candidates.join(groups, SEGMENT_KEY), "holders", bulky=True)
    blocks_needed = F.ceil(F.sum(F.octet_length("text")) / BENCH_BYTES)
    n_blocks = groups.agg(blocks_needed).first()[0] or 1
    # Salt each group across consecutive blocks, shared with any small groups that hash to them.
    widths = groups.groupBy("crowd").agg(blocks_needed.alias("width"))
    block = F.xxhash64("crowd") % n_blocks + F.pmod(F.xxhash64(*SEGMENT_KEY), "width")
    assigned = join_summary(groups, widths, ["crowd"]).withColumn(
        "bench", F.pmod(block, n_blocks)
    )

    key_blocks = postings.join(assigned, SEGMENT_KEY).groupBy("key", "bench")
    key_blocks = key_blocks.agg(F.min("doc_id").alias("since"))
    routes = join_summary(probes, key_blocks, ["key"]).filter("since < doc_id")
    routes = settle(routes.select(*SEGMENT_KEY, "bench").distinct(), "visits")
    batch_counts = routes.groupBy("bench").agg(
        F.ceil(F.count("*") / VISITORS_PER_TURN).alias("turns")
    )
    query_batches = join_summary(routes, batch_counts, ["bench"]).join(
        queries, SEGMENT_KEY
    )
    query_batches = query_batches.withColumn(
        "turn", F.pmod(F.xxhash64(*SEGMENT_KEY), "turns")
    )
    replicas = join_summary(assigned, batch_counts, ["bench"]).selectExpr(
        *(f"{name} AS holder_{name}" for name in candidates.columns),
        "bench AS own_bench",
        "explode(sequence(0, turns - 1)) AS own_turn",
    )
    candidate_cols = candidates.columns

    def compare_sorted(batch: pa.Table, block: pa.Table) -> pa.Table:
        block = block.select(range(len(candidate_cols))).rename_columns(candidate_cols)
        return compare(
            batch, block.sort_by([(name, "ascending") for name in SEGMENT_KEY])
        )

    tiles = query_batches.groupBy("bench", "turn").cogroup(
        replicas.groupBy("own_bench", "own_turn")
    )
    return tiles.applyInArrow(compare_sorted, schema)


class TokenCountIndex:
    """Inverted index of token frequencies for concatenated sequences with lengths ``counts``.

    Rare tokens use sparse posting lists. Common tokens use a dense row with one count per
    sequence, which is much faster to read for a block of near-duplicates.
    """

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        encoded = pa.array(tokens).dictionary_encode()
        self._tokens = encoded.dictionary
        self._size = len(counts)
        order = order_by(codes := numbers(encoded.indices))
        codes = codes[order]
        seq_ids = repeat_group_ids(counts)[order]
        starts, freqs = find_runs(codes, seq_ids)
        codes, seq_ids = codes[starts], seq_ids[starts]
        freqs = freqs.astype(np.min_scalar_type(freqs.max(initial=0)))

        doc_freqs = np.bincount(codes, minlength=len(self._tokens) + 1)
        is_common = doc_freqs > max(self._size * _COMMON_TOKEN_FRACTION, 1)
        # Rare tokens map to row 0, which stays all zeros.
        self._row_of = np.cumsum(is_common) * is_common
        is_dense = is_common[codes]
        self._rows = np.zeros((is_common.sum() + 1, self._size), freqs.dtype)
        self._rows[self._row_of[codes[is_dense]], seq_ids[is_dense]] = freqs[is_dense]
        self._holders = seq_ids[~is_dense]
        self._counts = freqs[~is_dense]
        self._offsets = group_offsets(doc_freqs * ~is_common)

    def kinds_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's dictionary code; out-of-vocabulary tokens share one code."""
        return numbers(pc.index_in(tokens, self._tokens).fill_null(len(self._tokens)))

    def overlaps(self, codes: np.ndarray, freqs: np.ndarray) -> np.ndarray:
        """Return each sequence's multiset intersection size with ``codes`` and their ``freqs``."""
        freqs = np.minimum(freqs, np.iinfo(self._rows.dtype).max).astype(
            self._rows.dtype
        )
        (code_idx, posting_idx), rows = self._entries(codes), self._row_of[codes]
        rare = np.minimum(self._counts[posting_idx], freqs[code_idx])
        common = np.minimum(self._rows[rows[rows > 0]], freqs[rows > 0, None])
        return np.bincount(self._holders[posting_idx], rare, self._size) + common.sum(
            0, np.uint32
        )

    def table(self, codes: np.ndarray, seq_ids: np.ndarray) -> np.ndarray:
        """Return the count matrix for distinct ``codes``, with one row for each of ``seq_ids``."""
        seq_to_row = np.full(self._size, len(seq_ids))
        seq_to_row[seq_ids] = np.arange(len(seq_ids))
        # An extra scratch row absorbs writes for unselected sequences.
        matrix = self._rows.take(
            np.append(seq_ids, 0)[:, None] + self._size * self._row_of[codes]
        )
        code_idx, posting_idx = self._entries(codes)
        matrix[seq_to_row[self._holders[posting_idx]], code_idx] = self._counts[
            posting_idx
        ]
        return matrix[:-1]

    def _entries(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lo = self._offsets[codes]
        hi = self._offsets[codes + 1]
        return repeat_group_ids(hi - lo), concat_ranges(lo, hi - lo)
