"""NumPy helpers for ragged arrays, shared by code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOW_32 = np.uint64(0xFFFFFFFF)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_bucket(hashes: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Assign each hash to one of ``n_buckets`` equal-width buckets of the 64-bit range."""
    return ((hashes >> 32) * np.asarray(n_buckets, np.uint64) >> 32).astype(np.int64)


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    offsets[1:] = counts
    return offsets.cumsum(out=offsets)


def repeat_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's group id, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = group_offsets(counts)
    indices = np.repeat(starts - offsets[:-1], counts)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def order_by(*columns: np.ndarray) -> np.ndarray:
    """Return stable sort indices for uint32 columns, with the first as the primary sort key.

    Sorting values bit-packed with their index is several times faster than ``lexsort``. Each pass
    sorts as many columns as fit in 64 bits alongside the index.
    """
    size = len(columns[0])
    keys = [column.astype(np.uint32) for column in columns]
    order = None
    bit_widths = [int(column.max(initial=0)).bit_length() for column in keys]
    if len(keys) == 1 and bit_widths[0] <= 16:
        # NumPy uses radix sort for integers of up to 16 bits.
        return np.argsort(keys[0].astype(np.uint16), kind="stable")
    while keys:
        packed = np.arange(size, dtype=np.uint64)
        used_bits = size.bit_length()
        while keys and used_bits + bit_widths[-1] <= 64:
            digits = (keys.pop() if order is None else keys.pop()[order]).astype(
                np.uint64
            )
            digits <<= used_bits
            packed |= digits
            used_bits += bit_widths.pop()
        packed.sort()
        packed &= np.uint64((1 << size.bit_length()) - 1)
        order = packed.view(np.int64) if order is None else order[packed.view(np.int64)]
    return order


def representative_indices(values: np.ndarray) -> np.ndarray:
    """Map each uint64 value to a representative index shared by all of its duplicates.

    Values are inserted into a hash table, and those that collide are rehashed. This avoids a
    sort, and is several times faster than ``unique`` or Arrow's dictionary encoding.
    """
    result = pending = np.arange(len(values))
    while len(pending):
        values = values * GOLDEN_GAMMA
        bits = len(pending).bit_length() + 1
        slots = (values >> 64 - bits).view(np.int64)
        hash_table = np.empty(1 << bits, np.uint32)
        hash_table[slots] = np.arange(len(pending), dtype=np.uint32)
        candidates = hash_table.take(slots).astype(np.int64)
        collisions = np.flatnonzero(values.take(candidates) != values)
        if pending is result:
            result = candidates
        else:
            result[pending] = pending[candidates]
        pending = pending[collisions]
        values = values[collisions]
    return result


def iter_groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct uint32 label with its indices in ascending order."""
    order = order_by(labels)
    starts, counts = find_runs(labels[order])
    distinct = labels[order[starts]].tolist()
    for label, start, count in zip(distinct, starts.tolist(), counts.tolist()):
        yield label, order[start : start + count]


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans, unless they only touch at a boundary."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.concatenate([[True], starts[1:] > max_ends[:-1]])
    if boundaries is not None:
        is_start[1:] |= (starts[1:] == max_ends[:-1]) & np.isin(starts[1:], boundaries)
    return starts[is_start], max_ends[np.append(is_start[1:], True)]


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component.

    ``adjacency`` is a symmetric adjacency matrix, or a batch of them.
    """
    size = adjacency.shape[-1]
    roots = np.broadcast_to(np.arange(size, dtype=np.int32), adjacency.shape[:-1])
    while True:
        min_roots = np.minimum(
            roots, np.where(adjacency, roots[..., None, :], size).min(axis=-1)
        )
        if (min_roots == roots).all():
            return min_roots
        roots = np.take_along_axis(min_roots, min_roots, axis=-1)


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(group_offsets(counts), pa.int32()), values)


def to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)
