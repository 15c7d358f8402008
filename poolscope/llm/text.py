"""Vectorized word splitting and shingling for texts stored in one contiguous byte array."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from poolscope.llm.arrays import (
    GOLDEN_GAMMA,
    numbers,
    group_offsets,
    concat_ranges,
    find_runs,
    mix64,
)

# Words are delimited by ASCII whitespace: space, and tab through carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of about ``max_bytes`` of ``columns`` to limit memory."""
    for batch in batches:
        sizes = sum(
            numbers(pc.binary_length(batch[name]).fill_null(0)) for name in columns
        )
        for start, count in zip(*find_runs(group_offsets(sizes)[:-1] // max_bytes)):
            yield batch.slice(start, count)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is the UTF-8 bytes ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a batch from an Arrow column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_strings(self, nulls_as_in: pa.Array | pa.ChunkedArray) -> pa.Array:
        return pc.if_else(
            nulls_as_in.is_valid(), self.to_arrow().view(pa.string()), None
        )

    def cut_out(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract each byte span as a separate text."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            group_offsets(ends - starts),
        )

    def owner_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return Texts(
            self.data | (self.data - ord("A") < 26).view(np.uint8) << 5, self.offsets
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Remove the given byte spans, which must be disjoint and not cross text boundaries."""
        removed_sizes = np.bincount(
            self.owner_at(starts), ends - starts, len(self)
        ).astype(np.int64)
        remaining_data = np.delete(self.data, concat_ranges(starts, ends - starts))
        return Texts(remaining_data, group_offsets(self.sizes - removed_sizes))

    def words(self) -> "Words":
        """Split the texts into words matching ``WORD_PATTERN``."""
        return self.runs_of((self.data != 0x20) & (self.data - 0x09 > 4))

    def runs_of(self, byte_classes: np.ndarray) -> "Words":
        """Split the texts into runs of bytes of the same class, treating class 0 as a delimiter."""
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.offsets] = True
        in_word = byte_classes.astype(bool, copy=False)
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return Words(self, starts, ends, np.diff(np.searchsorted(starts, self.offsets)))


@dataclass(frozen=True)
class Words:
    """Ordered byte spans of the words in a batch of texts, with the word count of each text."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = sliding_uint64(self.texts.data)
        sizes = self.ends - self.starts

        def hash_chunk(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.astype(np.uint64)
            return mix64(
                (uint64_view[pos] << (8 - np.minimum(remaining, 8)) * 8)
                + remaining * GOLDEN_GAMMA
            )

        hashes = hash_chunk(self.starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        offset = 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            mix64(hash_chunk(self.starts[word_idx] + offset, sizes[word_idx] - offset)),
        )
        return hashes

    def shingle_counts(self, width: int) -> np.ndarray:
        """Count the shingles per text. A text with 1 to ``width`` words has a single shingle."""
        return np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))

    def shingle_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of each shingle in text order, including duplicates."""
        padded, starts = self._padded(self.hashes(), width)
        rolling_hashes = padded[: len(padded) - width + 1].copy()
        for step in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[step : step + len(rolling_hashes)]
        return mix64(rolling_hashes[starts])

    def shingle_codes(self, width: int) -> np.ndarray:
        """Like ``shingle_hashes``, but collision-free and comparable only within this batch."""
        words = self.texts.cut_out(self.starts, self.ends).to_arrow()
        padded, starts = self._padded(
            numbers(words.dictionary_encode().indices) + 1, width
        )
        buffer = pa.py_buffer(padded[starts[:, None] + np.arange(width)].ravel())
        shingles = pa.Array.from_buffers(
            pa.binary(padded.itemsize * width), len(starts), [None, buffer]
        )
        return numbers(shingles.dictionary_encode().indices)

    def _padded(self, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word values zero-padded after each text, and the shingle start indices."""
        offsets = group_offsets(self.counts + width - 1)
        padded = np.zeros(offsets[-1] + width, values.dtype)
        padded[concat_ranges(offsets[:-1], self.counts)] = values
        return padded, concat_ranges(offsets[:-1], self.shingle_counts(width))
