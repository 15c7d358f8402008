"""Near-duplicate passage detection against earlier documents, using compact windows.

Implements the method of Peng, Wang and Deng (SIGMOD 2023), with word shingles as tokens. For each
of several hash functions, a node of the Cartesian tree over a text's token hashes is a *compact
window*: it represents all passages that have its token as their min-hash. Two passages are
candidates if their windows share a min-hash under enough hash functions, which an interval join
finds without enumerating passages. Candidates are then verified on their shingles.

Only *excerpts* are indexed: segments with enough shingles in other documents for a match to be
possible. An excerpt is first compared with the earliest document for each of its window keys, so a
passage shared by a million documents costs a linear rather than quadratic number of comparisons.
The few passages left uncovered are compared with some, and then all, of the documents containing
one of their rarest shingles, as any near duplicate must. No candidate is ever dropped by a cap.

This resolves minimum-length passages. A longer passage can match as a whole even if none of its
minimum-length parts does, so uncovered words are rechecked within their *region*: the unsplit
segment in which passages of any length have enough shared shingles. A region is compared with the
earlier regions containing one of the rare shingles that any source must have, and all passages of
each pair are searched by branch and bound.

The comparison with all candidates does not materialize pairs. It runs per candidate block (see
``benches``), where a bound on shingle counts prunes candidates that cannot cover an uncovered word.
The rest are verified, earliest first, stopping as soon as every word is covered.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope.llm.arrays import (
    LOW_32,
    run_start_mask,
    iter_groups,
    to_list_array,
    merge_spans,
    numbers,
    group_offsets,
    order_by,
    repeat_group_ids,
    concat_ranges,
    representative_indices,
    find_runs,
    mix64,
    sliding_min,
    to_struct_array,
)
from poolscope.llm.benches import (
    SEGMENT_KEY,
    TokenCountIndex,
    compare_candidate_blocks,
    filter_probed_postings,
)
from poolscope.llm.blocks import BLOCK_BYTES, Blocks, BlockKeys
from poolscope.llm.frames import find_exact_duplicates, settle
from poolscope.llm.text import Texts, Words, slice_batches
from poolscope.operators.joins import join_summary

ADDED_COLUMNS_DDL = "n_words long, spans array<struct<start: long, end: long>>, source_id long, kept_text string"
# Documents per shingle to try for an unmatched passage before falling back to all candidates.
_INITIAL_CANDIDATES = 2
_STARTS_PER_EXCERPT = 1024
_MAX_CELLS_PER_BATCH = 1 << 20
_MAX_SHINGLES_PER_BATCH = 1 << 16
# Span pairs with fewer shingles are cheaper to narrow in a batch than to search individually.
_SHORT_PAIR_LIMIT = 1500
_SOURCE_KEY = ["source_id", "source_word"]
_EXCERPTS_DDL = (
    "doc_id long, n_words long, first_word long, text string, postings array<long>,"
    " probes array<long>, commonness binary, is_region boolean"
)
_UNRESOLVED_DDL = (
    "doc_id long, first_word long, text string, commonness binary, is_open binary,"
    " probes array<long>"
)
_MATCHES_DDL = (
    "doc_id long, first_word long, start long, end long, source_id long, source_start long,"
    " source_end long, similarity double, as_whole boolean"
)
# An odd multiplier and its inverse modulo 2^32 give an invertible permutation of positions.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria for two passages of at least ``passage_words`` words.

    Their shingle multisets, after ASCII lowercasing, must have a Jaccard similarity of at least
    ``threshold``. Minimum-length passages are compared if ``min_agreeing`` of ``n_hashes``
    min-hashes agree. With the defaults, this holds for all identical passages and for 98 percent of
    those exactly at the threshold. Longer passages may differ in length and are always compared.
    Each must start and end with a shingle that the other contains; otherwise a long duplicate would
    absorb unrelated surrounding text.
    """

    passage_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 12
    min_agreeing: int = 7

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.passage_words and 0 < self.threshold <= 1
        ):
            raise ValueError(
                "shingles must fit into passages, and threshold be in (0, 1]"
            )
        if not 0 < self.min_agreeing <= self.n_hashes:
            raise ValueError("min_agreeing must be from 1 to n_hashes")

    @property
    def span(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.passage_words - self.shingle_words + 1

    @property
    def min_overlap(self) -> int:
        return math.ceil(2 * self.span * self.threshold / (1 + self.threshold) - 1e-9)


def find_repeated_passages(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find word spans that are near duplicates of text in a document with a smaller id.

    Returns ``doc_id``; the half-open word offsets ``start`` and ``end``; the source location in
    ``source_id``, ``source_start`` and ``source_end``; and ``similarity``, which is that of the two
    spans if ``as_whole``, and otherwise the lowest among their minimum-length passages.
    The spans cover every passage that also occurs in an earlier document, every candidate that
    aligns with an earlier near duplicate at a shared min-hash, and every longer near duplicate.

    Null, empty and short texts have no passages. Rows with a null id are dropped, duplicate ids
    count once (see ``Blocks``), other columns are ignored, and empty input gives empty output. A
    very long text is processed by a single task, which needs about 70 times its size in memory.
    """
    docs = docs.select("doc_id", "text")
    duplicates = find_exact_duplicates(docs)

    def extract_shingles(block: pa.Table) -> BlockKeys:
        words = Texts.of(block["text"]).lower().words()
        rows = repeat_group_ids(words.shingle_counts(likeness.shingle_words))
        return BlockKeys(
            words.shingle_hashes(likeness.shingle_words), rows, context=words
        )

    indexed = Blocks(docs, block_bytes, skip=duplicates).census(
        extract_shingles,
        lambda _, *block: _build_excerpts(likeness, *block),
        _EXCERPTS_DDL,
        keys_per_byte=0.16,
    )
    indexed = settle(indexed, "excerpts", bulky=True)
    eligible_docs = indexed.filter(F.col("n_words") >= likeness.passage_words)
    exact_matches = duplicates.join(
        eligible_docs.selectExpr("doc_id AS first_id", "n_words"), "first_id"
    )
    earliest_agg = _earliest_segment(indexed)
    matches = _match_excerpts(indexed.filter("NOT is_region"), earliest_agg, likeness)
    matches = _match_longer_passages(
        indexed.filter("is_region"), earliest_agg, matches, likeness
    )
    return exact_matches.selectExpr(
        "doc_id",
        "0L AS start",
        "n_words AS end",
        "first_id AS source_id",
        "0L AS source_start",
        "n_words AS source_end",
        "1D AS similarity",
        "false AS as_whole",
    ).unionByName(matches.drop("first_word").distinct())


def remove_passages(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove repeated passages, keeping each only in the earliest document that contains it.

    Adds or replaces these columns in ``docs``: ``n_words``; ``spans``, the maximal runs of removed
    words; ``source_id``, the smallest source document id, or null; and ``kept_text``, which is null
    for a null text. Edge cases are handled as in ``find_repeated_passages``.
    """
    blocks = Blocks(docs, block_bytes)
    repeated_spans = (
        find_repeated_passages(docs, likeness, block_bytes)
        .groupBy(blocks.address(), "doc_id", "start", "end")
        .agg(F.min("source_id").alias("source_id"))
    )
    return blocks.extend(docs, _remove_passages, ADDED_COLUMNS_DDL, repeated_spans)


class Shingles(NamedTuple):
    """Concatenated shingle hashes for a batch of texts, with the shingle count per text."""

    tokens: np.ndarray
    counts: np.ndarray

    def take(self, texts: np.ndarray) -> "Shingles":
        counts = self.counts[texts]
        return Shingles(
            self.tokens[concat_ranges(group_offsets(self.counts)[texts], counts)],
            counts,
        )


class CompactWindows(NamedTuple):
    """Compact windows: passages starting from ``lo`` to ``hi`` have their min-hash at ``centre``.
    ``key`` identifies that token together with the hash function ``function``."""

    function: np.ndarray
    key: np.ndarray
    centre: np.ndarray
    lo: np.ndarray
    hi: np.ndarray


def compact_windows(
    tokens: np.ndarray, counts: np.ndarray, span: int, n_hashes: int
) -> CompactWindows:
    """Compute the windows of sequences of ``counts`` tokens, ordered by hash function and position.

    The Cartesian trees are built top-down, one level at a time, stopping at nodes shorter than a
    passage. Hash ties are broken by permuted position, which keeps the trees shallow on repetitive
    text. Adjacent windows for the same token are merged and centred on its first occurrence.
    """
    offsets = group_offsets(counts)
    tie_break = (
        concat_ranges(0, counts).astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)
        & LOW_32
    )
    previous = _previous_occurrences(tokens)
    windows = []
    for function, seed in enumerate(mix64(np.arange(n_hashes))):
        hashes = mix64(tokens ^ seed)
        ranked = np.append(hashes & ~LOW_32 | tie_break, np.uint64(0))
        origin = offsets[:-1]
        left = offsets[:-1]
        right = offsets[1:]
        nodes = [np.zeros((3, 0), np.int64)]
        while (fits_passage := right - left >= span).any():
            origin = origin[fits_passage]
            left = left[fits_passage]
            right = right[fits_passage]
            min_rank = np.minimum.reduceat(
                ranked, np.column_stack([left, right]).ravel()
            )[::2]
            centre = origin + (
                min_rank * np.uint64(_HASH_MULTIPLIER_INVERSE) & LOW_32
            ).astype(np.int64)
            lo = np.maximum(left, centre - span + 1)
            hi = np.minimum(centre, right - span)
            nodes.append(np.stack([centre, lo, hi]))
            origin = np.repeat(origin, 2)
            left = np.column_stack([left, centre + 1]).ravel()
            right = np.column_stack([centre, right]).ravel()
        nodes = np.hstack(nodes)
        centre, lo, hi = nodes[:, order_by(nodes[1])]
        first, size = find_runs(hashes[centre], np.searchsorted(offsets, lo, "right"))
        centre = centre[first]
        lo = lo[first]
        hi = hi[first + size - 1]
        while len(to_recentre := np.flatnonzero(previous[centre] >= lo)):
            centre[to_recentre] = previous[centre[to_recentre]]
        windows.append((np.full(len(first), function), hashes[centre], centre, lo, hi))
    return CompactWindows(*map(np.concatenate, zip(*windows)))


def _previous_occurrences(tokens: np.ndarray) -> np.ndarray:
    """Return the index of each token's previous occurrence, or -1 if there is none."""
    by_token = order_by(tokens >> 32)
    previous = np.full(len(tokens), -1)
    # Sorting on the high bits leaves the tokens nearly sorted, so merge sort finishes in one pass.
    by_token = by_token[np.argsort(tokens[by_token], kind="stable")]
    repeats = np.flatnonzero(np.diff(tokens[by_token]) == 0)
    previous[by_token[repeats + 1]] = by_token[repeats]
    return previous


def _candidate_starts(
    likeness: SimilarityConfig, counts: np.ndarray, is_shared: np.ndarray
) -> np.ndarray:
    """Return the starts of minimum-length passages with enough shared shingles to match."""
    span = likeness.span
    shared_before = group_offsets(is_shared)
    starts = np.flatnonzero(
        shared_before[span:] - shared_before[:-span] >= likeness.min_overlap
    )
    ends = np.cumsum(counts)
    return starts[starts + span <= ends[np.searchsorted(ends, starts, "right")]]


def _candidate_passages(
    likeness: SimilarityConfig,
    counts: np.ndarray,
    is_shared: np.ndarray,
    gaps: np.ndarray | int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal passages that start and end on a shared shingle and share enough to match.

    The results are half-open shingle spans with increasing starts and ends. ``gaps`` optionally
    gives the known number of unshared shingles before each shared one in the other passage.
    """
    positions = np.flatnonzero(is_shared)
    lo, hi = _candidate_shared_spans(likeness, group_offsets(counts), positions, gaps)
    return positions[lo], positions[hi - 1] + 1


def _candidate_shared_spans(
    likeness: SimilarityConfig,
    offsets: np.ndarray,
    positions: np.ndarray,
    gaps: np.ndarray | int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate passages as half-open ranges into the shared shingles' ``positions``."""
    # A passage qualifies if the surplus has no net decrease over it. It drops at text boundaries.
    surplus = np.arange(len(positions)) - likeness.threshold * (
        positions + np.cumsum(gaps)
    )
    surplus -= np.repeat(
        offsets[:-1] + offsets[1:], np.diff(positions.searchsorted(offsets))
    )
    # A maximal passage starts at a strict prefix minimum and ends at a strict suffix maximum.
    first = np.flatnonzero(run_start_mask(np.fmin.accumulate(surplus)))
    peaks = (
        len(positions)
        - 1
        - np.flatnonzero(run_start_mask(np.fmax.accumulate(surplus[::-1])))[::-1]
    )
    bound = 1e-6 + 1 - likeness.threshold - surplus[first]
    last = peaks[np.searchsorted(-surplus[peaks], bound, "right") - 1]
    is_valid = (positions[last] + 1 - positions[first] >= likeness.span) & (
        last + 1 - first >= likeness.min_overlap
    )
    first, last = first[is_valid], last[is_valid]
    is_maximal = run_start_mask(last)
    return first[is_maximal], last[is_maximal] + 1


def _build_excerpts(
    likeness: SimilarityConfig, docs: pa.Table, keys: BlockKeys, doc_freqs: np.ndarray
) -> pa.Table:
    """Build ``_EXCERPTS_DDL`` rows: one per document (with its length), excerpt and region.

    An excerpt is indexed under all its windows. Since several min-hashes must agree, a passage only
    needs to probe with its rarest few, which keeps boilerplate out of the join. ``commonness``
    stores each shingle's log-scaled document frequency in one byte, with 0 for a single document.
    """
    span, words, doc_freqs = likeness.span, keys.context, doc_freqs[:, 0]
    counts = words.shingle_counts(likeness.shingle_words)
    token_offsets = group_offsets(counts)
    starts = _candidate_starts(likeness, counts, doc_freqs > 1)

    begin, end = merge_spans(starts, starts + span, token_offsets)
    n_chunks = (end - span - begin) // _STARTS_PER_EXCERPT + 1
    first = np.repeat(begin, n_chunks) + _STARTS_PER_EXCERPT * concat_ranges(
        0, n_chunks
    )
    n_tokens = np.minimum(
        np.repeat(end, n_chunks) - first, _STARTS_PER_EXCERPT + span - 1
    )
    token_idx = concat_ranges(first, n_tokens)
    row = keys.rows[first]
    windows = compact_windows(keys.hashes[token_idx], n_tokens, span, likeness.n_hashes)

    # Each hash function's windows cover every start once, giving a (function, start) matrix.
    window_freqs = doc_freqs[token_idx[windows.centre]]
    widths = windows.hi - windows.lo + 1
    freq_rank = np.minimum(window_freqs, 1 << 20) * likeness.n_hashes + windows.function
    freq_rank = np.repeat(freq_rank.astype(np.uint32), widths).reshape(
        likeness.n_hashes, -1
    )
    is_probed = (
        freq_rank
        <= np.sort(freq_rank, axis=0)[likeness.n_hashes - likeness.min_agreeing]
    )
    is_probed &= np.isin(
        concat_ranges(first, n_tokens - span + 1), starts, kind="table"
    )
    probes = np.logical_or.reduceat(is_probed.ravel(), group_offsets(widths)[:-1])

    excerpt = repeat_group_ids(n_tokens)[windows.lo]
    posting_idx = np.flatnonzero(window_freqs > 1)
    posting_idx = posting_idx[order_by(excerpt[posting_idx])]
    probe_idx = posting_idx[probes[posting_idx]]
    key = windows.key.view(np.int64)

    def build_segment_columns(
        first: np.ndarray, n_tokens: np.ndarray, is_region: bool
    ) -> dict:
        row = keys.rows[first]
        first_word = first - token_offsets[row]
        word = group_offsets(words.counts)[row] + first_word
        last_word = word + n_tokens + likeness.shingle_words - 2
        text = words.texts.cut_out(words.starts[word], words.ends[last_word])
        commonness = np.uint8(4 * np.log2(doc_freqs[concat_ranges(first, n_tokens)]))
        return {
            "doc_id": numbers(docs["doc_id"])[row],
            "first_word": first_word,
            "text": text.to_arrow().view(pa.string()),
            "commonness": Texts(commonness, group_offsets(n_tokens)).to_arrow(),
            "is_region": np.full(len(row), is_region),
        }

    excerpts = build_segment_columns(first, n_tokens, is_region=False) | {
        "postings": to_list_array(
            np.bincount(excerpt[posting_idx], minlength=len(row)), key[posting_idx]
        ),
        "probes": to_list_array(
            np.bincount(excerpt[probe_idx], minlength=len(row)), key[probe_idx]
        ),
    }
    begin, end = merge_spans(
        *_candidate_passages(likeness, counts, doc_freqs > 1), token_offsets
    )
    regions = build_segment_columns(begin, end - begin, is_region=True)
    lengths = {"doc_id": numbers(docs["doc_id"]), "n_words": words.counts}
    rows = pa.concat_tables(
        map(pa.table, [lengths, excerpts, regions]), promote_options="default"
    )
    return rows.select([field.split()[0] for field in _EXCERPTS_DDL.split(",")])


def _earliest_segment(stretches: DataFrame) -> Column:
    """Build an aggregate expression that returns a group's earliest segment key as a struct.

    Spark uses sort aggregation for the minimum of a struct, but hash aggregation for a number, so
    both fields are packed into one long whenever the values in ``stretches`` fit.
    """
    bounds = stretches.agg(
        F.min("doc_id"), F.max("doc_id"), F.max("first_word")
    ).first()
    *id_bits, word_bits = ((bound or 0).bit_length() for bound in bounds)
    if max(id_bits) + word_bits > 63:
        return F.min(F.struct(*SEGMENT_KEY))
    min_packed = F.min(F.shiftleft("doc_id", word_bits) + F.col("first_word"))
    fields = F.shiftright(min_packed, word_bits), min_packed.bitwiseAND(
        (1 << word_bits) - 1
    )
    return F.struct(*(field.alias(name) for field, name in zip(fields, SEGMENT_KEY)))


def _match_excerpts(
    excerpts: DataFrame, earliest_agg: Column, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``_MATCHES_DDL`` rows, widening the candidate set in stages for uncovered passages."""
    texts = excerpts.select(*SEGMENT_KEY, "text")
    exact_config = replace(likeness, min_agreeing=1)

    def verify(
        pairs: DataFrame, queries: DataFrame, likeness: SimilarityConfig
    ) -> DataFrame:
        with_texts = pairs.join(queries, SEGMENT_KEY).join(
            texts.toDF(*_SOURCE_KEY, "source_text"), _SOURCE_KEY
        )
        return _shuffle_and_materialize(
            _mapped(with_texts, partial(_verify_pairs, likeness), _MATCHES_DDL),
            "matches",
        )

    def select_probes(segments: DataFrame, known_matches: DataFrame) -> DataFrame:
        spans_agg = F.collect_set(F.struct("start", "end")).alias("stretches")
        rows = segments.select(*texts.columns, "commonness")
        rows = rows.join(
            known_matches.groupBy(*SEGMENT_KEY).agg(spans_agg), SEGMENT_KEY, "left"
        )
        return _mapped(
            rows, partial(_select_rarest_shingles, likeness), _UNRESOLVED_DDL, 1 << 17
        )

    windows = (_keys(excerpts, column) for column in ("probes", "postings"))
    pairs = settle(_pairs(*windows, earliest_agg, per_key=1), "pairs")
    matches = verify(pairs, texts, likeness)
    unresolved = _shuffle_and_materialize(
        select_probes(excerpts.join(pairs, SEGMENT_KEY, "left_semi"), matches),
        "unsettled",
    )
    if unresolved.isEmpty():
        return matches
    postings = filter_probed_postings(
        _keys(select_probes(excerpts, matches.limit(0))), _keys(unresolved)
    )
    postings = _shuffle_and_materialize(postings, "postings")
    pairs = settle(
        _pairs(_keys(unresolved), postings, earliest_agg, _INITIAL_CANDIDATES), "pairs"
    )
    matches = matches.union(
        verify(pairs, unresolved.select(*texts.columns, "is_open"), exact_config)
    )
    unresolved = select_probes(
        unresolved.join(pairs, SEGMENT_KEY, "left_semi"), matches
    )
    return _match_remaining(
        matches,
        unresolved,
        texts,
        postings,
        partial(_match_candidate_block, exact_config, False),
    )


def _match_longer_passages(
    regions: DataFrame,
    earliest_agg: Column,
    matches: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Extend ``matches`` with passages of any length that cover additional words."""
    regions = regions.select(*SEGMENT_KEY, "text", "commonness")
    texts = regions.drop("commonness")
    spans_agg = F.collect_set(F.struct("start", "end"))

    def find_unresolved(segments: DataFrame, known_matches: DataFrame) -> DataFrame:
        covered = known_matches.groupBy("doc_id").agg(spans_agg.alias("stretches"))
        rows = segments.select(regions.columns).join(covered, "doc_id", "left")
        return _mapped(
            rows, partial(_find_unresolved_regions, likeness), _UNRESOLVED_DDL
        )

    unresolved = _shuffle_and_materialize(
        find_unresolved(regions, matches), "unsettled"
    )
    if unresolved.isEmpty():
        return matches
    keys_schema = "doc_id long, first_word long, keys array<long>"
    postings = _keys(
        _mapped(regions, partial(_shared_shingles, likeness), keys_schema), "keys"
    )
    probes = _keys(unresolved)
    probed_postings = filter_probed_postings(postings, probes)
    pairs = settle(
        _pairs(probes, probed_postings, earliest_agg, _INITIAL_CANDIDATES), "pairs"
    )
    with_texts = pairs.join(
        unresolved.select(*SEGMENT_KEY, "text", "is_open"), SEGMENT_KEY
    ).join(texts.toDF(*_SOURCE_KEY, "source_text"), _SOURCE_KEY)
    new_matches = _mapped(
        with_texts, partial(_verify_region_pairs, likeness), _MATCHES_DDL
    )
    matches = matches.union(_shuffle_and_materialize(new_matches, "matches"))
    unresolved = find_unresolved(
        unresolved.join(pairs, SEGMENT_KEY, "left_semi"), matches
    )
    return _match_remaining(
        matches,
        unresolved,
        texts,
        postings,
        partial(_match_candidate_block, likeness, True),
    )


def _match_remaining(
    matches: DataFrame,
    unresolved: DataFrame,
    texts: DataFrame,
    postings: DataFrame,
    match_block: Callable,
) -> DataFrame:
    """Extend ``matches`` by comparing ``unresolved`` rows with all candidates for their probes."""
    unresolved = _shuffle_and_materialize(unresolved, "unsettled")
    if unresolved.isEmpty():
        return matches
    queries = unresolved.select(*SEGMENT_KEY, "text", "is_open")
    probes = _keys(unresolved)
    postings = _shuffle_and_materialize(
        filter_probed_postings(postings, probes), "postings"
    )
    new_matches = compare_candidate_blocks(
        queries, probes, texts, postings, match_block, _MATCHES_DDL
    )
    return matches.union(_shuffle_and_materialize(new_matches, "matches"))


def _mapped(
    rows: DataFrame, batch_fn: Callable, schema: str, slice_bytes: int = 1 << 19
) -> DataFrame:
    """Apply ``batch_fn`` to ``rows`` in Arrow batches of about ``slice_bytes`` of text each."""
    text_columns = [name for name in rows.columns if name.endswith("text")]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # After freeing a large block, glibc reuses smaller ones instead of paging them in again.
        np.empty(24 << 20, np.uint8)
        for batch in slice_batches(batches, slice_bytes, text_columns):
            yield from batch_fn(batch)

    return rows.mapInArrow(map_partition, schema)


def _shuffle_and_materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize after a shuffle, so that a small output file count does not limit parallelism."""
    return settle(rows.hint("rebalance", "doc_id"), label)


def _keys(rows: DataFrame, column: str = "probes") -> DataFrame:
    return rows.select(*SEGMENT_KEY, F.explode(F.array_distinct(column)).alias("key"))


def _pairs(
    probes: DataFrame, postings: DataFrame, earliest_agg: Column, per_key: int
) -> DataFrame:
    """Pair each probing segment with a few segments of earlier documents that share a key.

    Each key's documents are hashed into ``per_key`` buckets, and the earliest per bucket is used.
    """
    buckets = postings.groupBy("key", F.pmod(F.xxhash64("doc_id"), F.lit(per_key)))
    sources = buckets.agg(earliest_agg.alias("source")).select("key", "source")
    candidates = join_summary(probes, sources, ["key"]).filter("source.doc_id < doc_id")
    return (
        candidates.select(*SEGMENT_KEY, "source.*")
        .toDF(*SEGMENT_KEY, *_SOURCE_KEY)
        .distinct()
    )


def _uncovered_word_mask(words: Words, rows: pa.RecordBatch) -> Texts:
    """Return one byte per word of ``rows``: 0 if the row's ``stretches`` cover it, otherwise 1."""
    offsets = group_offsets(words.counts)
    row = repeat_group_ids(numbers(rows["stretches"].value_lengths().fill_null(0)))
    covered_spans = rows["stretches"].flatten()
    first_word = numbers(rows["first_word"])[row]
    bounds = (
        numbers(covered_spans.field(name)) - first_word for name in ("start", "end")
    )
    begin, end = merge_spans(
        *(offsets[row] + bound.clip(0, words.counts[row]) for bound in bounds)
    )
    is_open = np.ones(offsets[-1], np.uint8)
    is_open[concat_ranges(begin, end - begin)] = 0
    return Texts(is_open, offsets)


def _build_probe_rows(
    rows: pa.RecordBatch,
    is_open: Texts,
    tokens: np.ndarray,
    counts: np.ndarray,
    is_probe: np.ndarray,
) -> pa.RecordBatch:
    """Build ``_UNRESOLVED_DDL`` rows for the ``rows`` that have at least one probe token."""
    probe_idx = np.flatnonzero(is_probe)
    n_probes = np.diff(np.searchsorted(probe_idx, group_offsets(counts)))
    return (
        rows.select([*SEGMENT_KEY, "text", "commonness"])
        .append_column("is_open", is_open.to_arrow())
        .append_column(
            "probes", to_list_array(n_probes, tokens[probe_idx].view(np.int64))
        )
        .filter(n_probes > 0)
    )


def _select_rarest_shingles(
    likeness: SimilarityConfig, excerpts: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield ``_UNRESOLVED_DDL`` rows with the rarest shingles of each candidate passage that is not
    fully covered by ``stretches``.

    This is prefix filtering: selecting one more shingle than a near duplicate can lack guarantees
    that two near duplicates have one in common.
    """
    span = likeness.span
    words = Texts.of(excerpts["text"]).words()
    counts = words.shingle_counts(likeness.shingle_words)
    tokens = words.shingle_hashes(likeness.shingle_words)
    commonness = Texts.of(excerpts["commonness"]).data
    is_open = _uncovered_word_mask(words, excerpts)

    starts = _candidate_starts(likeness, counts, commonness > 0)
    open_before = group_offsets(is_open.data)
    word = starts + (likeness.shingle_words - 1) * repeat_group_ids(counts)[starts]
    starts = starts[open_before[word + likeness.passage_words] > open_before[word]]

    rank = np.uint64(commonness) << 56 | tokens >> 8
    sorted_ranks = np.sort(sliding_window_view(rank, span)[starts], axis=1)
    cutoff = np.zeros(len(rank) + span - 1, np.uint64)
    cutoff[starts + span - 1] = sorted_ranks[:, span - likeness.min_overlap]
    is_rare = (rank <= ~sliding_min(~cutoff, span)) & (commonness > 0)
    yield _build_probe_rows(excerpts, is_open, tokens, counts, is_rare)


def _match_candidate_block(
    likeness: SimilarityConfig, whole: bool, visitors: pa.Table, bench: pa.Table
) -> pa.Table:
    """Match query segments (``visitors``) against a block of candidate sources (``bench``).

    Returns ``_MATCHES_DDL`` rows for every uncovered word that the block can cover, using passages
    of any length if ``whole`` is set, and minimum-length passages otherwise.
    """
    verify, may_cover = (
        (_verify_region_pairs, _may_cover_any_length)
        if whole
        else (_compare_exhaustively, _may_cover)
    )
    query_shingles, source_shingles = (
        _shingles(likeness, side["text"]) for side in (visitors, bench)
    )
    index = TokenCountIndex(*source_shingles)
    source_ids = numbers(bench["doc_id"])
    (tokens, counts), masks = query_shingles, Texts.of(visitors["is_open"])
    query_keys = list(zip(*(visitors[name].to_pylist() for name in SEGMENT_KEY)))
    uncovered = dict(zip(query_keys, np.split(masks.data > 0, masks.offsets[1:-1])))

    def iter_candidates(
        key: tuple[int, int], query: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield growing batches of earlier sources that may still cover an uncovered word."""
        vocab, codes, frequencies = np.unique(
            query, return_inverse=True, return_counts=True
        )
        has_min_overlap = index.overlaps(vocab, frequencies) >= likeness.min_overlap
        remaining = np.flatnonzero(has_min_overlap & (source_ids < key[0]))
        batch_size = 1
        while len(remaining):
            chunks = np.array_split(
                remaining,
                min(
                    len(remaining) * len(query) // _MAX_CELLS_PER_BATCH + 1,
                    len(remaining),
                ),
            )
            count_tables = (
                index.table(vocab, chunk).take(codes, axis=1) for chunk in chunks
            )
            remaining = remaining[
                np.concatenate(
                    [
                        may_cover(likeness, codes, table, uncovered[key])
                        for table in count_tables
                    ]
                )
            ]
            yield remaining[:batch_size]
            remaining = remaining[batch_size:]
            batch_size = 4 * batch_size

    candidate_iters = [
        *map(
            iter_candidates,
            query_keys,
            np.split(index.kinds_of(tokens), np.cumsum(counts)[:-1]),
        )
    ]
    sides = visitors.select([*SEGMENT_KEY, "is_open"]), bench.select(
        SEGMENT_KEY
    ).rename_columns(_SOURCE_KEY)
    shingles = Shingles(*map(np.concatenate, zip(query_shingles, source_shingles)))
    results = []
    while round_pairs := [
        (row, source)
        for row, it in enumerate(candidate_iters)
        for source in next(it, ())
    ]:
        matches = [
            match
            for pairs in _iter_pair_batches(*sides, shingles, *np.array(round_pairs).T)
            for batch in verify(likeness, *pairs)
            for match in zip(*batch.to_pydict().values())
        ]
        for match in matches:
            doc_id, first_word, start, end, *_ = match
            word_mask = uncovered[doc_id, first_word][
                start - first_word : end - first_word
            ]
            if word_mask.any():
                results.append(match)
                word_mask[:] = False
    columns = [
        field.split() for field in _MATCHES_DDL.replace("long", "int64").split(",")
    ]
    values = zip(*results) if results else [[]] * len(columns)
    return pa.table(
        {name: pa.array(data, dtype) for (name, dtype), data in zip(columns, values)}
    )


def _iter_pair_batches(
    visitors: pa.Table,
    sources: pa.Table,
    shingles: Shingles,
    rows: np.ndarray,
    source_rows: np.ndarray,
) -> Iterator[tuple[pa.RecordBatch, Shingles]]:
    """Pair ``rows`` of ``visitors`` with ``source_rows`` of ``sources`` in size-bounded batches.

    ``shingles`` holds all queries followed by all sources. Each batch is yielded with its subset.
    """
    text_idx = np.stack([rows, len(visitors) + source_rows])
    sizes = shingles.counts[text_idx].sum(axis=0)
    for start, count in zip(
        *find_runs(group_offsets(sizes)[:-1] // _MAX_SHINGLES_PER_BATCH)
    ):
        chunk = slice(start, start + count)
        columns = [
            *visitors.take(rows[chunk]).columns,
            *sources.take(source_rows[chunk]).columns,
        ]
        names = [*visitors.column_names, *sources.column_names]
        pairs = pa.record_batch([column.combine_chunks() for column in columns], names)
        yield pairs, shingles.take(text_idx[:, chunk].ravel())


def _may_cover(
    likeness: SimilarityConfig, codes: np.ndarray, held: np.ndarray, is_open: np.ndarray
) -> np.ndarray:
    """Flag sources sharing enough shingles with a minimum-length passage over an uncovered word.

    ``held`` has one row per source, with its count of each shingle in ``codes``.
    """
    open_before = group_offsets(is_open)
    has_uncovered = (
        open_before[likeness.passage_words :] > open_before[: -likeness.passage_words]
    )
    return (
        (_sliding_overlaps(likeness, codes, held) >= likeness.min_overlap)
        & has_uncovered
    ).any(axis=1)


def _sliding_overlaps(
    likeness: SimilarityConfig, codes: np.ndarray, held: np.ndarray
) -> np.ndarray:
    """Compute the overlap between a multiset and the minimum-length passage at each start.

    As the window slides, a shingle increments the overlap on entry and decrements it on exit,
    provided its count in the multiset (``held``) is at least its current count in the passage.
    """
    span, order = likeness.span, order_by(codes)
    keys = codes[order].astype(np.int64) << 32 | order
    rank = np.arange(len(codes))
    entry_counts, exit_counts = np.empty((2, len(codes)), np.int32)
    entry_counts[order] = rank + 1 - keys.searchsorted(keys - span, "right")
    exit_counts[order] = keys.searchsorted(keys + span) - rank
    deltas = (held >= entry_counts).astype(np.int8)
    deltas[..., span:] -= (held >= exit_counts)[..., :-span]
    return deltas.cumsum(axis=-1, dtype=np.int32)[..., span - 1 :]


def _may_cover_any_length(
    likeness: SimilarityConfig, codes: np.ndarray, held: np.ndarray, is_open: np.ndarray
) -> np.ndarray:
    """Like ``_may_cover``, but for any passage length, using the ``_candidate_passages`` test."""
    ends, is_shared = np.arange(len(codes)), held > 0
    last_uncovered = np.maximum.accumulate(
        np.where(is_open, np.arange(len(is_open)), -1)
    )
    last_start = np.minimum(
        ends + 1 - likeness.span, last_uncovered[likeness.shingle_words - 1 :]
    )
    surplus = is_shared.cumsum(axis=1, dtype=np.int32) - likeness.threshold * ends
    min_surplus = np.fmin.accumulate(np.where(is_shared, surplus, np.inf), axis=1)
    meets_threshold = surplus + (1 - likeness.threshold + 1e-6) >= min_surplus.take(
        last_start.clip(0), axis=1
    )
    return (meets_threshold & is_shared & (last_start >= 0)).any(axis=1)


def _shingles(likeness: SimilarityConfig, texts: pa.Array) -> Shingles:
    words = Texts.of(texts).words()
    width = likeness.shingle_words
    return Shingles(words.shingle_hashes(width), words.shingle_counts(width))


def _pair_shingles(likeness: SimilarityConfig, pairs: pa.RecordBatch) -> Shingles:
    """Return the shingles of all queries, then all sources, hashing each distinct text once."""
    texts = pa.concat_arrays([pairs["text"], pairs["source_text"]]).dictionary_encode()
    return _shingles(likeness, texts.dictionary).take(numbers(texts.indices))


def _encode_pair_tokens(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Encode the tokens of all queries, followed by their paired sources, as small integers.

    Within a pair, a token gets an even code in the query and the next odd code in the source.
    """
    n_pairs = len(counts) // 2
    pair = np.repeat(np.tile(np.arange(n_pairs, dtype=np.uint64), 2), counts)
    codes = 2 * representative_indices(tokens + pair)
    codes[counts[:n_pairs].sum() :] += 1
    return codes


def _shared_token_mask(
    likeness: SimilarityConfig, codes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Flag tokens present on both sides of a pair, for pairs with enough overlap to match."""
    frequencies = np.bincount(codes, minlength=2 * len(codes))
    shared = np.minimum(frequencies[::2], frequencies[1::2])
    # code // 2 is a position within the token's own pair, so each token counts once for that pair.
    overlaps = (
        np.diff(group_offsets(shared)[group_offsets(counts)]).reshape(2, -1).sum(axis=0)
    )
    return (shared > 0)[codes >> 1] & np.tile(
        overlaps >= likeness.min_overlap, 2
    ).repeat(counts)


def _pair_candidate_starts(
    likeness: SimilarityConfig,
    codes: np.ndarray,
    counts: np.ndarray,
    is_open: np.ndarray | None,
) -> np.ndarray:
    """Return the starts of minimum-length candidate passages on both sides of each pair.

    If ``is_open`` is given, a match must include an uncovered query word. This prunes some source
    passages, which in turn prunes more query passages.
    """
    starts = _candidate_starts(
        likeness, counts, _shared_token_mask(likeness, codes, counts)
    )
    if is_open is None:
        return starts
    is_query = codes[starts] % 2 == 0
    open_before = group_offsets(is_open)
    word = (
        starts[is_query]
        + (likeness.shingle_words - 1) * repeat_group_ids(counts)[starts[is_query]]
    )
    has_uncovered = open_before[word + likeness.passage_words] > open_before[word]
    starts = np.concatenate([starts[is_query][has_uncovered], starts[~is_query]])
    for _ in range(2):
        begin, end = merge_spans(starts, starts + likeness.span)
        positions = concat_ranges(begin, end - begin)
        opposite_counts = np.bincount(
            codes[positions], minlength=(codes.max() | 1) + 1
        )[codes[positions] ^ 1]
        overlaps = _sliding_overlaps(likeness, codes[positions], opposite_counts)[
            positions.searchsorted(starts)
        ]
        starts = starts[overlaps >= likeness.min_overlap]
    return starts


def _verify_pairs(
    likeness: SimilarityConfig, pairs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield each excerpt pair's matches; given ``is_open``, only those over an uncovered word."""
    span = likeness.span
    tokens, counts = _pair_shingles(likeness, pairs)
    is_open = (
        Texts.of(pairs["is_open"]).data if "is_open" in pairs.column_names else None
    )
    starts = _pair_candidate_starts(
        likeness, _encode_pair_tokens(tokens, counts), counts, is_open
    )

    # Trim each side to the range from its first to its last candidate passage.
    bounds = starts.searchsorted(group_offsets(counts))
    if not (has_candidates := (np.diff(bounds) > 0).reshape(2, -1).all(axis=0)).any():
        return
    pairs = pairs.filter(has_candidates)
    side_mask = np.tile(has_candidates, 2)
    begins = starts[bounds[:-1][side_mask]]
    skipped = begins - group_offsets(counts)[:-1][side_mask]
    counts = starts[bounds[1:][side_mask] - 1] + span - begins
    token_idx = concat_ranges(begins, counts)
    tokens = tokens[token_idx]
    is_candidate = np.isin(token_idx, starts, kind="table")
    offsets = group_offsets(counts)
    excerpt_at = repeat_group_ids(counts)
    windows = compact_windows(tokens, counts, span, likeness.n_hashes)

    # Two windows with the same key define a rectangle of passage pairs whose min-hashes agree.
    side, pair = np.divmod(excerpt_at[windows.lo], len(pairs))
    keys = windows.key + mix64(pair)
    query_idx, source_idx = (np.flatnonzero(side == side_id) for side_id in (0, 1))
    source_idx = source_idx[np.argsort(keys[source_idx])]
    lower, upper = (
        np.searchsorted(keys[source_idx], keys[query_idx], end)
        for end in ("left", "right")
    )
    query_idx, source_idx = (
        np.repeat(query_idx, upper - lower),
        source_idx[concat_ranges(lower, upper - lower)],
    )

    # For each pair, try the shifts that align a shared min-hash, most frequent first.
    shifts = windows.centre[source_idx] - windows.centre[query_idx]
    alignments, votes = np.unique(pair[query_idx] << 32 | shifts, return_counts=True)
    alignments = alignments[np.lexsort([-votes, alignments >> 32])]
    # A passage may extend slightly past either end of the source and is then clamped to that end.
    first_start = offsets[:-1]
    last_start = offsets[1:] - span
    slack = span - likeness.min_overlap
    window_excerpt = excerpt_at[windows.lo]
    padded_lo = windows.lo - slack * (windows.lo == first_start[window_excerpt])
    padded_hi = windows.hi + slack * (windows.hi == last_start[window_excerpt])
    shift_at = np.zeros(len(tokens), np.int64)
    similarity_at = np.zeros(len(tokens))
    for _, attempt in iter_groups(concat_ranges(0, find_runs(alignments >> 32)[1])):
        pair_shifts = np.zeros(len(pairs), np.int64)
        pair_shifts[alignments[attempt] >> 32] = alignments[attempt] & int(LOW_32)
        is_active = pair_shifts[pair[query_idx]] > 0
        query_idx, source_idx = query_idx[is_active], source_idx[is_active]
        shift = pair_shifts[pair[query_idx]]
        starts = _points_with_min_coverage(
            np.maximum(windows.lo[query_idx], padded_lo[source_idx] - shift),
            np.minimum(windows.hi[query_idx], padded_hi[source_idx] - shift),
            likeness.min_agreeing,
        )
        starts = starts[
            is_candidate[starts] & (similarity_at[starts] < likeness.threshold)
        ]
        row = excerpt_at[starts]
        source = row + len(pairs)
        source_starts = np.clip(
            starts + pair_shifts[row], first_start[source], last_start[source]
        )
        shift_at[starts] = source_starts - starts
        similarity_at[starts] = _passage_similarities(
            tokens, starts, source_starts, span
        )

    # A min-hash position is ambiguous in repetitive text, so also look up exact matches by hash.
    starts = concat_ranges(first_start, counts - span + 1)
    prefix_sums = np.insert(np.cumsum(tokens), 0, 0)
    hashes = (
        prefix_sums[starts + span]
        - prefix_sums[starts]
        + mix64(excerpt_at[starts] % len(pairs))
    )
    is_source = excerpt_at[starts] >= len(pairs)
    is_unmatched = (
        ~is_source & is_candidate[starts] & (similarity_at[starts] < likeness.threshold)
    )
    match_idx = numbers(
        pc.index_in(hashes[is_unmatched], pa.array(hashes[is_source])).fill_null(-1)
    )
    starts, source_starts = (
        starts[is_unmatched][match_idx >= 0],
        starts[is_source][match_idx[match_idx >= 0]],
    )
    shift_at[starts] = source_starts - starts
    similarity_at[starts] = _passage_similarities(tokens, starts, source_starts, span)

    matched = np.flatnonzero(similarity_at >= likeness.threshold)
    source_starts = matched + shift_at[matched]
    origins = offsets[:-1] - skipped
    row = excerpt_at[matched]
    relative_starts = matched - origins[row], source_starts - origins[row + len(pairs)]
    yield _build_match_rows(
        likeness, pairs, row, *relative_starts, similarity_at[matched]
    )


def _compare_exhaustively(
    likeness: SimilarityConfig, pairs: pa.RecordBatch, shingles: Shingles | None = None
) -> Iterator[pa.RecordBatch]:
    """Compare all candidate passages of each pair, including those not aligned at any min-hash.
    Yields the best match for each passage that contains an uncovered word."""
    span, n_pairs = likeness.span, len(pairs)
    tokens, counts = shingles or _pair_shingles(likeness, pairs)
    codes = _encode_pair_tokens(tokens, counts)
    offsets = group_offsets(counts)
    results = []
    starts = _pair_candidate_starts(
        likeness, codes, counts, Texts.of(pairs["is_open"]).data
    )
    bounds = starts.searchsorted(offsets)
    for row in np.flatnonzero((np.diff(bounds) > 0).reshape(2, -1).all(axis=0)):
        query_starts, source_starts = (
            starts[bounds[side] : bounds[side + 1]] for side in (row, row + n_pairs)
        )
        query = codes[query_starts[0] : query_starts[-1] + span]
        source = codes[source_starts[0] : source_starts[-1] + span]
        prefix = np.zeros((len(query) + 1, len(source)), np.int16)
        np.cumsum(query[:, None] == source - 1, axis=0, dtype=np.int16, out=prefix[1:])
        overlaps = _sliding_overlaps(
            likeness,
            source,
            prefix[query_starts - query_starts[0] + span]
            - prefix[query_starts - query_starts[0]],
        )
        best_starts = (
            source_starts[0] + overlaps.argmax(axis=1) - offsets[row + n_pairs]
        )
        results.append(
            [
                np.full(len(query_starts), row),
                query_starts - offsets[row],
                best_starts,
                overlaps.max(axis=1),
            ]
        )
    if results:
        results = np.hstack(results)
        row, start, best_starts, shared = results[
            :, results[-1] >= likeness.min_overlap
        ]
        yield _build_match_rows(
            likeness, pairs, row, start, best_starts, shared / (2 * span - shared)
        )


def _build_match_rows(
    likeness: SimilarityConfig,
    pairs: pa.RecordBatch,
    row: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    similarities: np.ndarray,
) -> pa.RecordBatch:
    """Build one ``_MATCHES_DDL`` row per run of consecutive matches with the same pair and shift."""
    first, size = find_runs(
        starts - np.arange(len(starts)), source_starts - starts, row
    )
    doc_id, first_word, source_id, source_word = (
        numbers(pairs[name])[row[first]] for name in (*SEGMENT_KEY, *_SOURCE_KEY)
    )
    start = first_word + starts[first]
    source_start = source_word + source_starts[first]
    n_words = size - 1 + likeness.passage_words
    return pa.record_batch(
        {
            "doc_id": doc_id,
            "first_word": first_word,
            "start": start,
            "end": start + n_words,
            "source_id": source_id,
            "source_start": source_start,
            "source_end": source_start + n_words,
            "similarity": np.minimum.reduceat(similarities, first),
            "as_whole": np.zeros(len(first), bool),
        }
    )


def _points_with_min_coverage(
    lo: np.ndarray, hi: np.ndarray, min_coverage: int
) -> np.ndarray:
    """Return the integers in at least ``min_coverage`` closed intervals, using a sweep line."""
    is_valid = lo <= hi
    events = np.sort(np.concatenate([2 * lo[is_valid] + 1, 2 * (hi[is_valid] + 1)]))
    covered = np.flatnonzero(np.cumsum(2 * (events & 1) - 1) >= min_coverage)
    return concat_ranges(
        events[covered] >> 1, (events[covered + 1] >> 1) - (events[covered] >> 1)
    )


def _passage_similarities(
    tokens: np.ndarray, left: np.ndarray, right: np.ndarray, span: int
) -> np.ndarray:
    """Compute the multiset Jaccard similarity of the passages at each pair of starts."""
    passages = sliding_window_view(tokens, span)
    positions = np.arange(span, dtype=np.uint64)

    def number_repeats(sorted_tokens: np.ndarray) -> np.ndarray:
        """Make repeated tokens distinct by adding each one's occurrence index."""
        is_first = np.diff(sorted_tokens, prepend=sorted_tokens[:, :1]) != 0
        return (
            sorted_tokens
            + positions
            - np.maximum.accumulate(is_first * positions, axis=1)
        )

    similarities = np.ones(len(left))
    for offset in range(0, len(left), 8192):
        queries = passages[left[offset : offset + 8192]]
        sources = passages[right[offset : offset + 8192]]
        unequal = np.flatnonzero((queries != sources).any(axis=1))
        queries = np.sort(queries[unequal], axis=1)
        sources = np.sort(sources[unequal], axis=1)
        merged = np.sort(
            np.hstack([number_repeats(queries), number_repeats(sources)]), axis=1
        )
        overlap = (merged[:, 1:] == merged[:, :-1]).sum(axis=1)
        similarities[offset + unequal] = overlap / (2 * span - overlap)
    return similarities


def _shared_shingles(
    likeness: SimilarityConfig, regions: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield each region's ``keys``: the hashes of its shingles that occur in another document."""
    words = Texts.of(regions["text"]).words()
    is_shared = Texts.of(regions["commonness"]).data > 0
    row = repeat_group_ids(words.shingle_counts(likeness.shingle_words))[is_shared]
    keys = words.shingle_hashes(likeness.shingle_words)[is_shared].view(np.int64)
    keys = to_list_array(np.bincount(row, minlength=len(regions)), keys)
    yield regions.select(SEGMENT_KEY).append_column("keys", keys)


def _find_unresolved_regions(
    likeness: SimilarityConfig, regions: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield ``_UNRESOLVED_DDL`` rows for regions with uncovered words, flagged in ``is_open``."""
    words = Texts.of(regions["text"]).words()
    commonness = Texts.of(regions["commonness"]).data
    counts = words.shingle_counts(likeness.shingle_words)
    tail = likeness.shingle_words - 1
    offsets = group_offsets(counts)
    is_open = _uncovered_word_mask(words, regions)
    word = np.flatnonzero(is_open.data)
    row = is_open.owner_at(word)
    positions = word - tail * row
    first = np.maximum(positions - tail, offsets[row])
    last = np.minimum(positions, offsets[row + 1] - 1)
    tokens = words.shingle_hashes(likeness.shingle_words)
    is_probe = _select_probe_shingles(likeness, tokens, counts, commonness, first, last)
    yield _build_probe_rows(regions, is_open, tokens, counts, is_probe)


def _select_probe_shingles(
    likeness: SimilarityConfig,
    tokens: np.ndarray,
    counts: np.ndarray,
    commonness: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> np.ndarray:
    """Flag probe shingles such that any source covering a target word contains at least one.

    Each target word occurs in the shingles from ``first`` to ``last``. The rarest shingles around
    it are selected until too few remain for a match. A source must also contain both ends of the
    passage, so all shingles on one side of the word are selected instead when that is cheaper.
    """
    level = 4 * commonness.astype(np.int16) + (tokens >> 62).astype(np.int16)
    # Rare shingles mostly yield the same few candidates, so many cost less than one common shingle.
    cost = (np.int64(2 ** (np.minimum(np.arange(256), 80) / 4) - 2) ** 2)[commonness]
    is_probe = np.zeros(len(tokens), bool)
    offsets = group_offsets(counts)

    def union_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the indices in the union of spans with non-decreasing starts and ends."""
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = starts[1:] > ends[:-1]
        begin = starts[is_boundary[:-1]]
        return concat_ranges(begin, ends[is_boundary[1:]] - begin)

    # Reindex words against the remaining shingles, so more of them collapse to the same range.
    positions, is_remaining, word_lo, word_hi = (
        np.arange(len(tokens)),
        commonness > 0,
        first,
        last + 1,
    )
    while True:
        new_index = group_offsets(is_remaining)
        positions, word_lo, word_hi = (
            positions[is_remaining],
            new_index[word_lo],
            new_index[word_hi],
        )
        starts, ends = _candidate_shared_spans(likeness, offsets, positions)
        first_span = _count_at_or_before(ends, word_lo)
        last_span = _count_at_or_before(starts + 1, word_hi) - 1
        if not len(
            active := np.flatnonzero(
                (first_span <= last_span) & run_start_mask(word_lo, word_hi)
            )
        ):
            return is_probe
        word_lo, word_hi = word_lo[active], word_hi[active]
        lo, hi = starts[first_span[active]], ends[last_span[active]]
        levels, costs = level[positions], cost[positions]
        is_rarest = levels == levels.min()
        cum_cost = group_offsets(costs)
        cum_rarest_cost = group_offsets(costs * is_rarest)
        left_cost = cum_cost[word_hi] - cum_cost[lo]
        right_cost = cum_cost[hi] - cum_cost[word_lo]
        use_side = (
            np.minimum(left_cost, right_cost)
            <= cum_rarest_cost[hi] - cum_rarest_cost[lo]
        )
        if len(done := np.flatnonzero(use_side)):
            is_left_cheaper = left_cost[done] <= right_cost[done]
            left = done[is_left_cheaper]
            right = done[~is_left_cheaper]
            is_probe[positions[union_ranges(lo[left], word_hi[left])]] = True
            is_probe[positions[union_ranges(word_lo[right], hi[right])]] = True
            word_lo, word_hi, lo, hi = (
                column[~use_side] for column in (word_lo, word_hi, lo, hi)
            )
        in_candidate = np.zeros(len(positions), bool)
        in_candidate[union_ranges(lo, hi)] = True
        is_probe[positions[in_candidate & is_rarest]] = True
        is_remaining = in_candidate & ~is_rarest


def _count_at_or_before(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Count the ``values`` at or before each of ``positions``.

    Both arrays must be sorted. Optimized for few values and many positions.
    """
    bounds = np.concatenate([[0], positions.searchsorted(values), [len(positions)]])
    return repeat_group_ids(bounds[1:] - bounds[:-1])


def _verify_region_pairs(
    likeness: SimilarityConfig, pairs: pa.RecordBatch, shingles: Shingles | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield each region pair's matches of any length that include an uncovered word."""
    tokens, counts = shingles or _pair_shingles(likeness, pairs)
    offsets = group_offsets(counts)
    tail = likeness.shingle_words - 1
    is_open = Texts.of(pairs["is_open"]).data > 0
    narrow_spans = partial(
        _narrow_candidate_spans, likeness, tokens, group_offsets(is_open)
    )
    (begin, lo), (end, hi) = offsets[:-1].reshape(2, -1), offsets[1:].reshape(2, -1)
    spans = narrow_spans(np.column_stack([np.arange(len(pairs)), begin, end, lo, hi]))
    for _ in range(2):
        is_short = spans @ [0, -1, 1, -1, 1] < _SHORT_PAIR_LIMIT
        chunks = np.array_split(
            spans[is_short], len(spans) * _SHORT_PAIR_LIMIT // _MAX_CELLS_PER_BATCH + 1
        )
        spans = np.concatenate([spans[~is_short], *map(narrow_spans, chunks)])

    pair_keys, results = (
        np.column_stack(
            [numbers(pairs[name]) for name in (*SEGMENT_KEY, *_SOURCE_KEY)]
        ),
        [],
    )
    for row, begin, end, lo, hi in spans.tolist():
        doc_id, first_word, source_id, source_word = pair_keys[row]
        word_mask = is_open[begin + tail * row : end + tail * (row + 1)]
        query_base = first_word + begin - offsets[row] + np.array([0, tail])
        source_base = source_word + lo - offsets[row + len(pairs)] + np.array([0, tail])
        matches = _find_similar_spans(
            likeness, tokens[begin:end], tokens[lo:hi], word_mask
        )
        results += (
            (
                doc_id,
                first_word,
                *(query_base + query_span),
                source_id,
                *(source_base + source_span),
                similarity,
                True,
            )
            for query_span, source_span, similarity in matches
        )
    if results:
        fields = [field.split()[0] for field in _MATCHES_DDL.split(",")]
        yield pa.record_batch([np.array(column) for column in zip(*results)], fields)


def _narrow_candidate_spans(
    likeness: SimilarityConfig,
    tokens: np.ndarray,
    open_before: np.ndarray,
    spans: np.ndarray,
) -> np.ndarray:
    """Narrow ``spans`` to the parts with enough shared shingles to match over an uncovered word.

    Each row holds a pair index, then the start and end in ``tokens`` of the query and its source.
    """
    if not len(spans):
        return spans
    row = spans[:, 0]
    begins = spans[:, [1, 3]].T.ravel()
    n_spans = len(spans)
    counts = spans[:, [2, 4]].T.ravel() - begins
    pos = concat_ranges(begins, counts)
    offsets = group_offsets(counts)
    is_shared = _shared_token_mask(
        likeness, codes := _encode_pair_tokens(tokens[pos], counts), counts
    )
    gaps = _opposite_side_gaps(codes, offsets, np.flatnonzero(is_shared))
    starts, ends = _candidate_passages(likeness, counts, is_shared, gaps)
    queries = np.flatnonzero(starts < offsets[n_spans])
    tail = likeness.shingle_words - 1
    lo, hi = merge_spans(starts[len(queries) :], ends[len(queries) :], offsets)
    shift = tail * row[offsets.searchsorted(starts[queries], "right") - 1]
    first_word = pos[starts[queries]] + shift
    last_word = pos[ends[queries] - 1] + shift + tail
    queries = queries[open_before[last_word + 1] > open_before[first_word]]
    begin, end = merge_spans(starts[queries], ends[queries], offsets)

    span = offsets.searchsorted(begin, "right") - 1
    sources = lo.searchsorted(offsets[n_spans:])
    n_sources = np.diff(sources)[span]
    query_idx = repeat_group_ids(n_sources)
    source_idx = concat_ranges(sources[span], n_sources)
    bounds = (
        pos[begin[query_idx]],
        pos[end[query_idx] - 1] + 1,
        pos[lo[source_idx]],
        pos[hi[source_idx] - 1] + 1,
    )
    return np.column_stack([row[span[query_idx]], *bounds])


def _opposite_side_gaps(
    codes: np.ndarray, offsets: np.ndarray, shared_idx: np.ndarray
) -> np.ndarray:
    """Count the unshared tokens directly before each shared token on the other side of its pair.

    This is only known when the shared tokens occur once per side and in the same order, so that a
    passage has exactly one counterpart. Otherwise the gap defaults to 0.
    """
    n_pairs = len(offsets) // 2
    text = offsets.searchsorted(shared_idx, "right") - 1
    shared_codes = codes[shared_idx]
    rank = np.arange(len(shared_idx))
    rank_by_code = np.zeros((codes.max() | 1) + 1, np.int64)
    rank_by_code[shared_codes] = rank
    opposite = rank_by_code[shared_codes ^ 1]
    is_first = run_start_mask(text)
    is_in_order = (rank_by_code[shared_codes] == rank) & (
        is_first | (np.diff(opposite, prepend=0) == 1)
    )
    is_aligned = np.bincount(text[~is_in_order] % n_pairs, minlength=n_pairs) == 0
    gaps = np.diff(shared_idx, prepend=0) - 1
    return np.where(is_aligned[text % n_pairs] & ~is_first, gaps[opposite], 0)


def _find_similar_spans(
    likeness: SimilarityConfig,
    query: np.ndarray,
    source: np.ndarray,
    is_open: np.ndarray,
) -> Iterator[tuple[tuple, tuple, float]]:
    """Yield near-duplicate spans of two shingle sequences, with their similarity.

    The spans cover every coverable ``query`` word flagged in ``is_open``, and those flags are
    cleared in place. The search is branch and bound over *boxes*, which hold the minimum and
    maximum start and end for each side. Every passage in a box contains the narrowest one and lies
    within the widest, which bounds the similarity. A box is bisected until its widest passages
    match, or it is pruned by the bound or for having no uncovered words.
    """
    vocab, codes = np.unique(np.concatenate([query, source]), return_inverse=True)
    sides = codes[: len(query)], codes[len(query) :]
    span = likeness.span
    tail = likeness.shingle_words - 1
    threshold = likeness.threshold
    min_overlap = likeness.min_overlap
    shared_score = (1 + threshold) / 2 * np.arange(len(codes))

    # Cached because each half of a box shares all but one bound with its parent.
    @lru_cache(maxsize=8)
    def count_tokens(side: int, start: int, end: int) -> np.ndarray:
        return np.bincount(sides[side][start:end], minlength=len(vocab))

    def score_endpoints(
        side: int, bounds: tuple, is_shared: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the starts and ends at shared shingles, each with its best possible passage score.

        The overlap is at most the mean of the two sides' shared shingle counts, so the scores of
        two near duplicates sum to at least 0.
        """
        first, last_start, first_end, end = bounds
        positions = is_shared.take(sides[side][first:end]).nonzero()[0]
        positions += first
        score = shared_score[: len(positions)] - threshold * positions
        count = len(positions) - min_overlap + 1
        starts = positions[:count]
        ends = positions[-count:] + 1
        low = score[:count]
        high = score[-count:] + ((1 - threshold) / 2 + 1e-6)
        low[starts.searchsorted(min(last_start, end - span), "right") :] = np.inf
        high[: ends.searchsorted(max(first_end, first + span))] = -np.inf
        start_scores = np.maximum.accumulate(high[::-1])[::-1] - low
        return starts, start_scores, ends, high - np.minimum.accumulate(low)

    boxes = [[(0, len(side), 0, len(side)) for side in sides]]
    while boxes:
        box = boxes.pop()
        first, last_start, first_end, end = box[0]
        word_mask = is_open[first : end + tail]
        if not len(uncovered := word_mask.nonzero()[0]):
            continue
        first_uncovered = first + uncovered.item(0)
        last_uncovered = first + uncovered.item(-1)
        box[0] = (
            first,
            min(last_start, last_uncovered),
            max(first_end, first_uncovered + 1 - tail),
            end,
        )
        max_counts = [count_tokens(side, box[side][0], box[side][3]) for side in (0, 1)]
        shared = np.minimum(*max_counts)
        if (overlap := shared.sum()) < min_overlap:
            continue
        min_union = np.maximum(
            *(count_tokens(side, box[side][1], box[side][2]) for side in (0, 1))
        )
        if overlap / np.maximum(min_union, shared).sum() < threshold:
            continue
        is_shared = shared.astype(bool)
        endpoints = [score_endpoints(side, box[side], is_shared) for side in (0, 1)]
        best_scores, tightened = [
            start_scores.item(start_scores.argmax())
            for _, start_scores, _, _ in endpoints
        ], []
        if sum(best_scores) < 0:
            continue
        for (starts, start_scores, ends, end_scores), other_best in zip(
            endpoints, reversed(best_scores)
        ):
            starts, ends = (
                starts[start_scores >= -other_best],
                ends[end_scores >= -other_best],
            )
            tightened.append(
                (starts.item(0), starts.item(-1), ends.item(0), ends.item(-1))
            )
        if any(new[::3] != old[::3] for new, old in zip(tightened, box)):
            boxes.append(tightened)
        elif (similarity := overlap / np.maximum(*max_counts).sum()) >= threshold:
            word_mask[:] = False
            yield box[0][::3], box[1][::3], similarity
        else:
            bounds = [*tightened[0], *tightened[1]]
            split_idx = max(range(0, 8, 2), key=lambda i: bounds[i + 1] - bounds[i])
            middle = (bounds[split_idx] + bounds[split_idx + 1]) // 2
            halves = [(bounds[split_idx], middle), (middle + 1, bounds[split_idx + 1])]
            # Search the half with the wider passages first.
            for half in halves if split_idx % 4 else reversed(halves):
                bounds[split_idx : split_idx + 2] = half
                boxes.append([tuple(bounds[:4]), tuple(bounds[4:])])


def _remove_passages(docs: pa.Table, stretches: pa.Table) -> dict:
    """Remove the matched spans from one block and return the ``ADDED_COLUMNS_DDL`` columns."""
    texts = Texts.of(docs["text"])
    words = texts.words()
    offsets = group_offsets(words.counts)
    row = np.searchsorted(numbers(docs["doc_id"]), numbers(stretches["doc_id"]))
    sources = np.full(len(docs), np.iinfo(np.int64).max)
    np.minimum.at(sources, row, numbers(stretches["source_id"]))
    starts, ends = merge_spans(
        *(offsets[row] + numbers(stretches[name]) for name in ("start", "end")), offsets
    )
    row = np.searchsorted(offsets, starts, "right") - 1
    n_spans = np.bincount(row, minlength=len(docs))
    deduplicated = texts.without(words.starts[starts], words.ends[ends - 1])
    return {
        "n_words": words.counts,
        "spans": to_list_array(
            n_spans,
            to_struct_array(start=starts - offsets[row], end=ends - offsets[row]),
        ),
        "source_id": pa.array(sources, mask=n_spans == 0),
        "kept_text": deduplicated.to_strings(nulls_as_in=docs["text"]),
    }
