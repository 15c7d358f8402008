"""Top-k lexical search using the Best Position Algorithm and integer BM25 scores.

Each term's postings are sorted by *impact*, the query-independent part of the score. A document
found in one list is looked up in all the others, which marks its positions in them as seen. A
list's *best position* is the end of its contiguous prefix of seen positions, and is often well
beyond what was read by sorted access. The scan resumes right after it, and the impacts there give
an upper bound on any unseen document's score (Akbarinia, Pacitti and Valduriez, "Best position
algorithms for top-k queries", VLDB 2007). The search stops once that threshold is strictly below
the k-th score, because a tied document could still have a smaller id.

A task searches one shard of a ``TermIndex`` for one block of queries, with corpus-wide statistics.
"""

from typing import NamedTuple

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
from poolscope.llm.ranking import BLOCKS_PER_WAVE, search_in_waves, merge_top_k
from poolscope.llm.term_index import TermIndex, extract_terms
from poolscope.operators.joins import join_summary

BLOCK_TERMS = 100_000
FIRST_STEP = 4
LOOKUP_BATCH_SIZE = 1 << 20

_IMPACT_SCALE = 1_000_000
_HITS_DDL = "query_id long, doc_id long, score long"


class Bm25(NamedTuple):
    """Fixed-point BM25 parameters: ``k1`` scaled by 10 and ``b`` scaled by 100."""

    k1: int = 12
    b: int = 25

    def norms(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return document length norms scaled by 100; intermediate values may exceed 64 bits."""
        relative_lengths = lengths.astype(object) * (self.b * n_docs) // n_terms
        return 100 - self.b + relative_lengths.astype(np.int64)

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, scaled by one million."""
        scaled = 1000 * counts.astype(np.int64)
        return _IMPACT_SCALE * scaled // (scaled + self.k1 * norms)


class ShardResult(NamedTuple):
    """A shard's top documents for one query, and the number of documents scored."""

    doc_ids: np.ndarray
    scores: np.ndarray
    n_scored: int


class ImpactLists:
    """Concatenated posting lists from one shard, each sorted by descending impact.

    Built from the list ``sizes`` and their postings, ordered by ascending row in ``doc_ids``.
    A *position* is an index into the concatenated lists.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        rows: np.ndarray,
        impacts: np.ndarray,
    ):
        list_ids = repeat_group_ids(sizes)
        order = order_by(list_ids, _IMPACT_SCALE - impacts)
        self.doc_ids = doc_ids
        self.offsets = group_offsets(sizes)
        self.rows = rows[order]
        # A sentinel position with zero impact represents a document missing from a list.
        self.absent = len(rows)
        self.impacts = np.append(impacts[order], 0)
        self._keys = np.append(list_ids << 32 | rows, np.iinfo(np.int64).max)
        self._places = np.full(self.absent + 1, self.absent)
        self._places[order] = np.arange(self.absent)
        # Mark seen positions with a generation counter to avoid clearing between searches.
        self._seen_by = np.zeros(self.absent + 1, np.int32)
        self._search = 0

    def top(self, list_ids: np.ndarray, weights: np.ndarray, k: int) -> ShardResult:
        """Return the top ``k`` documents by weighted sum of impacts in the given lists."""
        self._search += 1
        cursors = self.offsets[list_ids]
        ends = self.offsets[list_ids + 1]
        doc_ids = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        n_scored = 0
        step = FIRST_STEP
        batch_size = LOOKUP_BATCH_SIZE // len(list_ids) + 1
        while (is_active := cursors < ends).any():
            threshold = weights[is_active] @ self.impacts[cursors[is_active]]
            if len(scores) == k and threshold < scores[-1]:
                break
            scanned = concat_ranges(cursors, np.minimum(step, ends - cursors))
            new_rows = np.unique(
                self.rows[scanned[self._seen_by[scanned] != self._search]]
            )
            for start in range(0, len(new_rows), batch_size):
                positions = self._look_up(
                    list_ids, new_rows[start : start + batch_size]
                )
                self._seen_by[positions] = self._search
                scores = np.concatenate([scores, weights @ self.impacts[positions]])
            doc_ids = np.concatenate([doc_ids, self.doc_ids[new_rows]])
            top_k = np.lexsort((doc_ids, -scores))[:k]
            doc_ids = doc_ids[top_k]
            scores = scores[top_k]
            n_scored = n_scored + len(new_rows)
            step += step // 2
            cursors = self._after_best_positions(cursors, ends, step + 1)
        return ShardResult(doc_ids, scores, n_scored)

    def _look_up(self, list_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the position of each of ``rows`` in each of the given lists."""
        keys = list_ids[:, None] << 32 | rows
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._places[indices], self.absent)

    def _after_best_positions(
        self, cursors: np.ndarray, ends: np.ndarray, step: int
    ) -> np.ndarray:
        """Return each list's first unseen position at or after its cursor, or the list's end."""
        cursors, active = cursors.copy(), np.flatnonzero(cursors < ends)
        while len(active):
            end = ends[active, None]
            lookahead = np.minimum(cursors[active, None] + np.arange(step), end)
            stop_mask = (lookahead == end) | (self._seen_by[lookahead] != self._search)
            has_stopped = stop_mask.any(axis=1)
            cursors[active] += np.where(has_stopped, stop_mask.argmax(axis=1), step)
            active, step = active[~has_stopped], 2 * step
        return cursors


def search(
    index: TermIndex,
    queries: DataFrame,
    k: int = 20,
    scoring: Bm25 = Bm25(),
    block_terms: int = BLOCK_TERMS,
    blocks_per_wave: int = BLOCKS_PER_WAVE,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` of each query's top ``k`` documents.

    ``queries`` has an integer ``query_id`` and a ``text`` of any length; other columns are ignored.
    A term in ``df`` of ``N`` documents has IDF weight ``floor(1000 ln((2N + 2) / (2df + 1)))`` per
    occurrence in a query, and a score is the sum of weight times impact. Only positive scores are
    returned, and ties go to the smaller id. Each task handles queries totalling about
    ``block_terms`` terms, and postings are shuffled for ``blocks_per_wave`` such blocks at a time.

    Queries with a null id, or with null, empty or out-of-vocabulary text, return no rows. An empty
    index gives an empty result. Queries are deduplicated by id, keeping the lexicographically
    greatest text. A document that was indexed twice is ranked twice.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_docs, n_terms = index.n_docs, index.n_terms
    terms = _weighted_terms(index, queries)
    n_blocks = terms.count() // block_terms + 1
    terms = terms.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)))

    def search_tile(postings: pa.Table, tile: pa.Table) -> pa.Table:
        def flatten(table: pa.Table, column: str) -> np.ndarray:
            return numbers(pc.list_flatten(table[column]))

        hits = [[np.zeros(0, np.int64)] * 3]
        if len(postings):
            rows = flatten(postings, "rows")
            norms = scoring.norms(flatten(tile, "lengths"), n_docs, n_terms)
            impacts = scoring.impacts(flatten(postings, "counts"), norms[rows])
            lists = ImpactLists(
                flatten(tile, "doc_ids"), numbers(postings["n_docs"]), rows, impacts
            )
            query_ids, list_ids, weights = _lookup_shard_terms(
                tile["asked"], postings["term"]
            )
            for start, count in zip(*find_runs(query_ids)):
                query_slice = slice(start, start + count)
                doc_ids, scores, _ = lists.top(
                    list_ids[query_slice], weights[query_slice], k
                )
                hits.append([np.full(len(doc_ids), query_ids[start]), doc_ids, scores])
        return pa.table(
            [*map(np.concatenate, zip(*hits))], ["query_id", "doc_id", "score"]
        )

    def search_wave(wave: range) -> DataFrame:
        wave_terms = terms.filter(F.col("block").between(wave[0], wave[-1]))
        blocks = wave_terms.groupBy("block").agg(
            F.sort_array(F.collect_list(F.struct("query_id", "term", "weight"))).alias(
                "asked"
            )
        )
        block_expr = f"explode(sequence({wave[0]}L, {wave[-1]}L)) AS block"
        tiles = join_summary(
            index.shards.selectExpr("*", block_expr), blocks, ["block"]
        ).selectExpr(
            "shard AS tile_shard", "block AS tile_block", "doc_ids", "lengths", "asked"
        )
        postings = join_summary(
            index.postings, wave_terms.select("term", "block").distinct(), ["term"]
        )
        cogrouped = postings.groupBy("shard", "block").cogroup(
            tiles.groupBy("tile_shard", "tile_block")
        )
        return merge_top_k(cogrouped.applyInArrow(search_tile, _HITS_DDL), "doc_id", k)

    return search_in_waves(search_wave, n_blocks, blocks_per_wave)


def _weighted_terms(index: TermIndex, queries: DataFrame) -> DataFrame:
    """Return ``query_id``, ``term`` and TF-IDF ``weight`` for indexed terms with positive IDF."""
    texts = (
        queries.filter("query_id IS NOT NULL")
        .groupBy(F.col("query_id").cast("long").alias("query_id"))
        .agg(F.max("text").alias("text"))
    )
    occurrences = texts.select(
        "query_id", F.explode(extract_terms("text")).alias("term")
    )
    term_freqs = settle(occurrences.groupBy("query_id", "term").count(), "query-terms")
    idf_expr = (
        f"floor(1000 * ln({2 * index.n_docs + 2}D / (2 * sum(n_docs) + 1))) AS rarity"
    )
    idf = (
        index.postings.join(term_freqs, "term", "left_semi")
        .groupBy("term")
        .agg(F.expr(idf_expr))
    )
    weighted = join_summary(term_freqs, idf.filter("rarity > 0"), ["term"])
    return settle(
        weighted.selectExpr("query_id", "term", "count * rarity AS weight"), "weights"
    )


def _lookup_shard_terms(
    query_terms: pa.ChunkedArray, shard_terms: pa.ChunkedArray
) -> list[np.ndarray]:
    """Return the query id, posting list id and weight of each query term found in the shard."""
    query_ids, terms, weights = pc.list_flatten(query_terms).flatten()
    list_ids = pc.index_in(terms, shard_terms).cast(pa.int64())
    return [
        numbers(column.filter(list_ids.is_valid()))
        for column in (query_ids, list_ids, weights)
    ]
