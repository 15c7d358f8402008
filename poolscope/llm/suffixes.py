"""Exact substring deduplication across documents, using a distributed sparse suffix sort.

1. Each *window* of ``min_bytes`` bytes selects an *anchor* (its minimizer): the position whose
   prefix has the lowest hash. Equal windows select the same offset, so sorting only the suffixes
   at anchors, each with its preceding bytes, finds every match with about 14 times less work.
2. Suffixes whose prefix occurs in no other document cannot match and are filtered out.
3. The rest are range-partitioned by prefix using sampled splitters. A prefix that fills several
   ranges is salted across them, so a passage present in every document does not cause skew.
4. Each bucket sorts its suffixes with multikey quicksort and finds equal windows from the longest
   common prefix (LCP) of adjacent suffixes. All comparisons use the raw bytes.
5. When a prefix spans several buckets, each bucket's first occurrences are compared globally.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    merge_spans,
    numbers,
    group_offsets,
    order_by,
    repeat_group_ids,
    concat_ranges,
    find_runs,
    mix64,
    sliding_min,
    to_struct_array,
)
from poolscope.llm.blocks import BLOCK_BYTES, Blocks, BlockKeys
from poolscope.llm.frames import drop_null_ids, settle, limit_arrow_batch_size
from poolscope.llm.parcels import FAN_OUT, PARCELS_DDL, Route
from poolscope.llm.text import Texts, sliding_uint64, slice_batches
from poolscope.operators.joins import join_summary
from poolscope.operators.running import global_rank
from poolscope.runtime import union_all

SUFFIXES_PER_BUCKET = 200_000
SAMPLES_PER_BUCKET = 32
MAX_SPLITTERS = 1 << 21
OUTPUT_COLUMNS_DDL = (
    "spans array<struct<start: long, end: long>>, kept_bytes binary, kept_text string"
)
_MATCHES_DDL = f"{PARCELS_DDL}, content binary, doc_id long, start long"
_SPAN = np.uint32, np.uint32
_TILE_SIZE = 1 << 15
_POSITION_BITS = np.uint64((1 << 20) - 1)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    suffixes_per_bucket: int = SUFFIXES_PER_BUCKET,
    max_splitters: int = MAX_SPLITTERS,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur under a smaller ``doc_id``.

    Adds or replaces three columns: ``spans``, the maximal removed ranges as half-open UTF-8 byte
    offsets; ``kept_bytes``, the remaining bytes; and ``kept_text``, which also drops any character
    split by a span. Matches never cross document boundaries, and duplicates within a single
    document are kept.

    Null text is treated as empty and stays null in ``kept_text``. Rows with a null id are dropped,
    rows with the same id count once (see ``Blocks``), and empty input gives empty output.
    Even a very long text is processed by a single task, using up to 70 times its size in memory.

    At most about ``max_splitters`` splitters are broadcast. A corpus that needs more is sorted in
    multiple passes, each covering a subset of the prefixes.
    """
    if not 8 <= min_bytes < _TILE_SIZE:
        raise ValueError(f"min_bytes must be from 8 to {_TILE_SIZE - 1}")
    texts_df = drop_null_ids(docs.select("doc_id", F.col("text").cast("string")))
    blocks = Blocks(texts_df, block_bytes)
    expected_suffixes = blocks.n_bytes * _SuffixSampling(min_bytes).density
    n_passes = int(expected_suffixes / suffixes_per_bucket / max_splitters) + 1
    span_dfs = []
    for pass_number in range(n_passes):
        sampling = _SuffixSampling(min_bytes, pass_number, n_passes)
        splitters = _sample_splitters(texts_df, sampling, suffixes_per_bucket)
        route = Route(blocks.count, len(splitters) + 1, sampling.layout, fan_out)
        splitters_bc = docs.sparkSession.sparkContext.broadcast(splitters)
        span_dfs.append(_find_duplicate_spans(blocks, sampling, splitters_bc, route))
    # Every pass replies to the same receivers, so one route can decode the replies of all passes.
    remove_spans = partial(_remove_spans, window=min_bytes, replies=route.back(_SPAN))
    return blocks.extend(docs, remove_spans, OUTPUT_COLUMNS_DDL, union_all(span_dfs))


class _Anchors(NamedTuple):
    """Anchor positions in a block, and how many bytes their windows cover on either side."""

    texts: Texts
    at: np.ndarray
    before: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class _SuffixSampling:
    """Minimizer sampling scheme that selects the suffixes to sort in one pass."""

    window: int
    pass_number: int = 0
    passes: int = 1

    @property
    def lead(self) -> int:
        """Length in bytes of the prefix used to select anchors and assign buckets."""
        return 8 * max(1, self.window // 16)

    @property
    def choices(self) -> int:
        return self.window - self.lead + 1

    @property
    def density(self) -> float:
        return 2 / (self.choices + 1) / self.passes

    @property
    def layout(self) -> list:
        """Dtypes of a shuffled suffix: doc id, position, left/right lengths, left/right bytes."""
        return ["i8", "u4", "u2", "u2", ("u1", (self.choices,)), ("u1", (self.window,))]

    def anchors(self, docs: pa.Table | pa.RecordBatch) -> BlockKeys:
        texts = Texts.of(docs["text"])
        uint64_view = sliding_uint64(texts.data)
        is_valid_start = np.ones(len(uint64_view), bool)
        tail_sizes = np.minimum(texts.sizes, self.window - 1)
        is_valid_start[concat_ranges(texts.offsets[1:] - tail_sizes, tail_sizes)] = (
            False
        )

        tile_anchors = [(np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64))]
        # Process in tiles so the dozen passes over each byte stay within the CPU cache.
        for base in range(0, len(uint64_view) - self.window + 1, _TILE_SIZE):
            words = (
                uint64_view[base : base + _TILE_SIZE + self.window - 1] * GOLDEN_GAMMA
            )
            words ^= words >> 29
            hashes = np.zeros(len(words) - self.lead + 1, np.uint64)
            for offset in range(0, self.lead, 8):
                hashes += words[offset : offset + len(hashes)]
                hashes *= GOLDEN_GAMMA
            sort_keys = hashes & ~_POSITION_BITS | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = (sliding_min(sort_keys, self.choices) & _POSITION_BITS).view(
                np.int64
            )
            minimizers[~is_valid_start[base : base + len(minimizers)]] = -1
            first, count = find_runs(minimizers)
            is_valid = minimizers[first] >= 0
            first, count, pos = (
                first[is_valid],
                count[is_valid],
                minimizers[first[is_valid]],
            )
            tile_anchors.append(
                (
                    hashes[pos],
                    base + pos,
                    pos - first,
                    first + count - 1 + self.window - pos,
                )
            )

        hashes, pos, left_len, right_len = map(np.concatenate, zip(*tile_anchors))
        hashes = mix64(hashes)
        in_pass = hashes % self.passes == self.pass_number
        anchors = _Anchors(texts, pos[in_pass], left_len[in_pass], right_len[in_pass])
        return BlockKeys(hashes[in_pass], texts.owner_at(anchors.at), context=anchors)


def _gather_padded_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Gather ``sizes[i]`` bytes from each ``starts[i]`` into rows zero-padded to ``width``."""
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows *= np.arange(width, dtype=np.uint16) < sizes.astype(np.uint16)[:, None]
    return rows


def _prefix_keys(rows: np.ndarray, prefix_len: int) -> np.ndarray:
    return np.ascontiguousarray(rows[:, :prefix_len]).view(f"S{prefix_len}").ravel()


def _sample_splitters(
    docs: DataFrame, sampling: _SuffixSampling, suffixes_per_bucket: int
) -> np.ndarray:
    """Rank a sample of suffixes in Spark and return evenly spaced prefixes as range boundaries."""
    limit_arrow_batch_size(docs.sparkSession)
    sample_interval = max(1, suffixes_per_bucket // SAMPLES_PER_BUCKET)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            keys = sampling.anchors(batch)
            texts, pos, _, right_len = keys.context
            pos_in_doc = (pos - texts.offsets[keys.rows]).astype(np.uint64)
            in_sample = (
                mix64(mix64(numbers(batch["doc_id"]))[keys.rows] + pos_in_doc)
                % sample_interval
                == 0
            )
            rows = _gather_padded_bytes(
                texts.data, pos[in_sample], right_len[in_sample], sampling.lead
            )
            yield pa.record_batch({"lead": pa.array(map(bytes, rows), pa.binary())})

    prefixes_df = settle(
        docs.mapInArrow(sample_prefixes, "lead binary").hint("rebalance"), "sample"
    )
    ranked_df = global_rank(prefixes_df, ["lead"], "rank")
    splitters_df = ranked_df.filter(
        F.col("rank") % (suffixes_per_bucket // sample_interval) == 0
    ).select("lead")
    return np.sort(
        Texts.of(splitters_df.toArrow()["lead"]).data.view(f"S{sampling.lead}")
    )


def _find_duplicate_spans(
    blocks: Blocks, sampling: _SuffixSampling, splitters: Broadcast, route: Route
) -> DataFrame:
    """Return the duplicates to remove from each block, as packed spans and single window starts."""
    window = sampling.window
    prefix_len = sampling.lead
    n_candidates = sampling.choices
    replies = route.back(_SPAN)

    def get_bucket_ranges(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the last eligible bucket and the number of eligible buckets for each suffix."""
        prefixes = _prefix_keys(suffixes, prefix_len)
        last_bucket = np.searchsorted(splitters.value, prefixes, "right")
        return last_bucket, np.maximum(
            last_bucket - np.searchsorted(splitters.value, prefixes), 1
        )

    def partition_suffixes(block_id, docs, keys, key_stats):
        is_shared = key_stats[:, 0] > 1
        data = keys.context.texts.data
        pos, left_len, right_len = (column[is_shared] for column in keys.context[1:])
        left_bytes = _gather_padded_bytes(
            data[::-1], len(data) - pos, left_len, n_candidates
        )
        right_bytes = _gather_padded_bytes(data, pos, right_len, window)
        last_bucket, n_buckets = get_bucket_ranges(right_bytes)
        salt = (mix64(pos + (block_id << 32)) >> 1).astype(np.int64)
        columns = [
            numbers(docs["doc_id"])[keys.rows[is_shared]],
            pos,
            left_len,
            right_len,
        ]
        columns = [column.astype(dtype) for column, dtype in zip(columns, route.layout)]
        return route.pack(
            block_id,
            last_bucket - salt % n_buckets,
            [*columns, left_bytes, right_bytes],
        )

    def find_bucket_duplicates(key, messages):
        senders, doc_ids, pos, left_len, right_len, left_bytes, right_bytes = (
            route.unpack(messages)
        )
        is_salted = get_bucket_ranges(right_bytes)[1] > 1
        min_shift, max_shift = np.full((2, len(pos)), -1)
        unresolved = []
        for shift, rows, is_duplicate in _find_duplicate_windows(
            doc_ids, left_len, right_len, left_bytes, right_bytes, prefix_len
        ):
            duplicate_rows = rows[is_duplicate]
            min_shift[duplicate_rows[min_shift[duplicate_rows] < 0]] = shift
            max_shift[duplicate_rows] = shift
            if len(rows := rows[~is_duplicate & is_salted[rows]]):
                content = np.hstack(
                    [
                        left_bytes[rows, :shift][:, ::-1],
                        right_bytes[rows, : window - shift],
                    ]
                )
                columns = {
                    "receiver": senders[rows].astype(np.int64),
                    "content": Texts(
                        content.ravel(), window * np.arange(len(rows) + 1)
                    ).to_arrow(),
                    "doc_id": doc_ids[rows],
                    "start": pos[rows].astype(np.int64) - shift,
                }
                unresolved.append(pa.table(columns))
        # All windows of a suffix overlap at its anchor, so the duplicates merge into one span.
        has_match = max_shift >= 0
        spans = np.uint32(
            [(pos - max_shift)[has_match], (max_shift - min_shift + window)[has_match]]
        )
        resolved = replies.pack(key[0].as_py(), senders[has_match], spans)
        for name, dtype in (
            ("content", pa.binary()),
            ("doc_id", pa.int64()),
            ("start", pa.int64()),
        ):
            resolved = resolved.append_column(name, pa.nulls(len(resolved), dtype))
        return pa.concat_tables([resolved, *unresolved], promote_options="default")

    suffixes_df = blocks.census(
        sampling.anchors,
        partition_suffixes,
        PARCELS_DDL,
        sampling.density,
        fan_out=route.fan_out,
    )
    matches_df = (
        route.deliver(suffixes_df)
        .groupBy("receiver")
        .applyInArrow(find_bucket_duplicates, _MATCHES_DDL)
    )
    matches_df = settle(matches_df, "repeats", bulky=True)
    unresolved_df = matches_df.filter("content IS NOT NULL")
    first_ids_df = unresolved_df.groupBy("content").agg(
        F.min("doc_id").alias("first_id")
    )
    cross_bucket_df = join_summary(unresolved_df, first_ids_df, ["content"]).filter(
        "doc_id > first_id"
    )
    resolved_df = matches_df.filter("parcel IS NOT NULL").select(
        "receiver", "sender", "parcel"
    )
    return union_all(
        [replies.deliver(resolved_df), cross_bucket_df.select("receiver", "start")]
    )


def _find_duplicate_windows(
    doc_ids: np.ndarray,
    left_len: np.ndarray,
    right_len: np.ndarray,
    left_bytes: np.ndarray,
    right_bytes: np.ndarray,
    prefix_len: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each offset from window start to anchor, the suffixes with a window at that offset,
    and a mask of the windows that also occur under a smaller ``doc_id``.

    Two windows are equal if their suffixes fall in the same run of sufficiently long common
    prefixes both when sorted by ``right_bytes`` and when sorted by ``left_bytes``.
    """
    n_suffixes, window = right_bytes.shape
    right_order = multikey_quicksort(right_bytes)
    right_lcp = _common_prefix_lengths(right_bytes[right_order])
    doc_ids, left_len, right_len, left_bytes = (
        a[right_order] for a in (doc_ids, left_len, right_len, left_bytes)
    )
    left_order = multikey_quicksort(left_bytes, np.flatnonzero(right_lcp < prefix_len))
    left_lcp = _common_prefix_lengths(left_bytes[left_order])
    left_rank = np.empty(n_suffixes, np.int64)
    left_rank[left_order] = np.arange(n_suffixes)

    for shift in range(window - prefix_len + 1):
        rows = np.flatnonzero((left_len >= shift) & (right_len >= window - shift))
        right_run_ids = np.cumsum(right_lcp < window - shift)[rows]
        window_keys = right_run_ids << 32 | np.cumsum(left_lcp < shift)[left_rank[rows]]
        order = np.argsort(window_keys, kind="stable")
        rows = rows[order]
        starts, sizes = find_runs(window_keys[order])
        row_doc_ids = doc_ids[rows]
        yield shift, right_order[rows], row_doc_ids > np.repeat(
            np.minimum.reduceat(row_doc_ids, starts), sizes
        )


def multikey_quicksort(
    rows: np.ndarray, starts: np.ndarray | None = None
) -> np.ndarray:
    """Return the indices that sort byte rows, optionally within groups beginning at ``starts``.

    Implements the three-way radix quicksort of Bentley and Sedgewick (SODA 1997) with eight-byte
    characters. All unsorted partitions are split at once, and only rows equal to the pivot advance
    to the next character, so a long common prefix is read once.
    """
    characters = (
        np.pad(rows, [(0, 0), (0, -rows.shape[1] % 8)]).view(">u8").astype(np.uint64)
    )
    n_rows, n_chars = characters.shape
    order = np.arange(n_rows)
    rng = np.random.default_rng(0)
    starts = np.zeros(1, np.int64) if starts is None else starts
    sizes = np.diff(starts, append=n_rows)
    depths = np.zeros_like(starts)
    while (is_active := (sizes > 1) & (depths < n_chars)).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        slots = concat_ranges(starts, sizes)
        partition_ids = repeat_group_ids(sizes)
        row_indices = order[slots]
        values = characters.ravel()[row_indices * n_chars + depths[partition_ids]]
        pivot = values[
            group_offsets(sizes)[:-1] + (rng.random() * sizes).astype(np.int64)
        ][partition_ids]
        subpartition_ids = 3 * partition_ids + (values >= pivot) + (values > pivot)
        order[slots] = row_indices[order_by(subpartition_ids)]
        sizes = np.bincount(subpartition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = starts[:, None] + np.cumsum(sizes, axis=1) - sizes
        depths = depths[:, None] + [0, 1, 0]
    return order


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return each row's common prefix length with the previous row, or -1 for the first row."""
    differs = np.ones((len(rows) - 1, rows.shape[1] + 1), bool)
    differs[:, :-1] = rows[1:] != rows[:-1]
    return np.concatenate([[-1], differs.argmax(axis=1)]).astype(np.int16)


def _remove_spans(
    docs: pa.Table, mail: pa.Table, window: int, replies: Route
) -> dict[str, pa.Array]:
    """Remove the duplicate spans from one block and return the ``OUTPUT_COLUMNS_DDL`` columns."""
    texts = Texts.of(docs["text"])
    _, starts, sizes = replies.unpack(mail.filter(mail["parcel"].is_valid()))
    window_starts = numbers(mail["start"].drop_null())
    starts, ends = merge_spans(
        np.append(starts, window_starts),
        np.append(starts + sizes, window_starts + window),
        texts.offsets,
    )
    doc_indices = texts.owner_at(starts)
    spans = to_struct_array(
        start=starts - texts.offsets[doc_indices], end=ends - texts.offsets[doc_indices]
    )

    is_continuation_byte = np.append(texts.data >> 6 == 2, False)
    is_continuation_byte[texts.offsets] = False
    aligned_starts = starts.copy()
    aligned_ends = ends.copy()
    for _ in range(3):
        aligned_starts -= is_continuation_byte[aligned_starts]
        aligned_ends += is_continuation_byte[aligned_ends]
    valid_utf8 = texts.without(
        *merge_spans(aligned_starts, aligned_ends, texts.offsets)
    )
    return {
        "spans": to_list_array(np.bincount(doc_indices, minlength=len(texts)), spans),
        "kept_bytes": texts.without(starts, ends).to_arrow(),
        "kept_text": valid_utf8.to_strings(nulls_as_in=docs["text"]),
    }
