"""Incremental token counts, updated after edits without re-encoding entire documents.

Each document is split at pre-token boundaries into segments of about ``SEGMENT_BYTES``. Two segment
trees, stored as array columns alongside the text, sum the code point and token counts: node 1 is
the root, node ``i`` has children ``2i`` and ``2i + 1``, and the second half of the array holds the
leaves. An edit locates its segments by descending the code point tree. A boundary depends on the
characters on both sides of it, so the segments containing the two characters adjacent to the edit
are included too. Only that region is re-encoded, and only its leaves and their ancestors change.
"""

from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.llm.arrays import (
    run_start_mask,
    iter_groups,
    to_list_array,
    numbers,
    group_offsets,
    concat_ranges,
)
from poolscope.llm.chunks import ChunkEncoder, LibraryTokenizer
from poolscope.llm.frames import with_computed_columns

SEGMENT_BYTES = 128
ENCODE_BYTES = 4 << 20
TREES_DDL = "n_tokens long, char_tree array<int>, token_tree array<int>"
EDITS_DDL = "array<struct<start: long, length: long, text: string>>"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``n_tokens`` and the two segment trees required by ``apply_edits``.

    Special token strings are encoded as ordinary text, and null text has no tokens. All rows are
    kept regardless of id, empty input gives empty output, and no shuffle is needed.
    Even a very long text is processed by a single task, using up to 70 times its size in memory.
    """
    tokenizer = _open(tokenizer_path)

    def make_counter():
        encoder = tokenizer.encoder()

        def count_batch(texts: pa.Array) -> dict:
            n_segments, char_counts, token_counts = _segment_texts(encoder, texts)
            token_tree = _build_segment_trees(n_segments, token_counts)
            roots = numbers(token_tree.values)[numbers(token_tree.offsets)[:-1] + 1]
            return {
                "n_tokens": roots.astype(np.int64),
                "char_tree": _build_segment_trees(n_segments, char_counts),
                "token_tree": token_tree,
            }

        return count_batch

    return with_computed_columns(
        docs, ["text"], make_counter, TREES_DDL, slice_bytes=ENCODE_BYTES
    )


def apply_edits(counted_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply each row's ``edits`` to the output of ``count_tokens`` or a previous ``apply_edits``.

    Edits (see ``EDITS_DDL``) are applied in order. Each replaces ``length`` code points with
    ``text``, at the zero-based offset ``start`` in the result of the previous edits. Spans are
    clipped to the text. A null ``length`` is treated as 0 and a null ``text`` as empty. Null edits
    and edits with a null ``start`` are skipped.

    Updates ``text``, ``n_tokens`` and both trees; null text stays null until it is edited. The
    ``edits`` column is replaced by ``reencoded_chars``, the number of code points re-encoded.
    """
    tokenizer = _open(tokenizer_path)
    edits = F.transform(
        F.filter("edits", lambda edit: edit["start"].isNotNull()),
        lambda edit: F.struct(edit["start"], edit["length"], edit["text"]),
    )
    return with_computed_columns(
        counted_df.withColumn("edits", edits.cast(EDITS_DDL)),
        ["edits", "text", "char_tree", "token_tree"],
        lambda: partial(_apply_batch_edits, tokenizer.encoder()),
        f"text string, {TREES_DDL}, reencoded_chars long",
        dropped=["edits"],
        slice_bytes=ENCODE_BYTES,
    )


def _open(tokenizer_path: str) -> LibraryTokenizer:
    tokenizer = LibraryTokenizer(tokenizer_path, special_as_text=True)
    if tokenizer.whole_tokens:
        raise ValueError(
            "an added token could span segments, so they could not be counted apart"
        )
    return tokenizer


def _segment_texts(
    encoder: ChunkEncoder, column: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment count per text, and the code point and token counts per segment."""
    texts, byte_offsets, _, token_offsets = encoder.encode(column)
    n_chunks = np.diff(np.searchsorted(byte_offsets, texts.offsets))
    text_starts = np.repeat(texts.offsets[:-1], n_chunks)
    is_boundary = np.append(
        run_start_mask(text_starts, (byte_offsets[:-1] - text_starts) // SEGMENT_BYTES),
        True,
    )
    boundaries = byte_offsets[is_boundary]
    char_counts = np.add.reduceat(texts.data >> 6 != 2, boundaries[:-1], dtype=np.int32)
    return (
        np.diff(np.searchsorted(boundaries, texts.offsets)),
        char_counts,
        np.diff(token_offsets[is_boundary]),
    )


def _build_segment_trees(n_leaves: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build a segment tree for each consecutive group of values, batching trees of equal size."""
    widths = 1 << np.frexp(np.maximum(n_leaves - 1, 0))[1]
    offsets = group_offsets(2 * widths)
    nodes = np.zeros(offsets[-1], np.int32)
    nodes[concat_ranges(offsets[:-1] + widths, n_leaves)] = values
    for width, tree_indices in iter_groups(widths):
        while width := width // 2:
            level = np.arange(width, 2 * width)
            base = offsets[tree_indices, None]
            nodes[base + level] = nodes[base + 2 * level] + nodes[base + 2 * level + 1]
    return to_list_array(2 * widths, nodes)


def _apply_batch_edits(
    encoder: ChunkEncoder, edits: pa.Array, *state: pa.Array
) -> dict[str, pa.Array]:
    """Apply edits and return the updated columns, encoding every document's n-th edit together."""
    documents = [_EditableDocument(*row) for row in zip(*map(numbers, state))]
    pending = list(zip(documents, edits.to_pylist()))
    for edit_idx in count():
        pending = [
            (document, doc_edits)
            for document, doc_edits in pending
            if len(doc_edits or ()) > edit_idx
        ]
        if not pending:
            break
        regions = [
            document.splice(**doc_edits[edit_idx]) for document, doc_edits in pending
        ]
        n_segments, char_counts, token_counts = _segment_texts(
            encoder, pa.array(text for _, text in regions)
        )
        char_counts = char_counts.tolist()
        token_counts = token_counts.tolist()
        offsets = group_offsets(n_segments).tolist()
        for (document, _), (leaves, _), (lo, hi) in zip(
            pending, regions, pairwise(offsets)
        ):
            document.replace(leaves, char_counts[lo:hi], token_counts[lo:hi])
    tree_type = pa.list_(pa.int32())
    return {
        "text": pa.array([document.text for document in documents], pa.string()),
        "n_tokens": pa.array(
            [document.tokens[1] for document in documents], pa.int64()
        ),
        "char_tree": pa.array([document.chars for document in documents], tree_type),
        "token_tree": pa.array([document.tokens for document in documents], tree_type),
        "reencoded_chars": pa.array(
            [document.reencoded for document in documents], pa.int64()
        ),
    }


class _EditableDocument:
    """Mutable state of a document during editing: its text and two segment trees."""

    def __init__(self, text: str | None, char_tree: np.ndarray, token_tree: np.ndarray):
        self.text = text
        self.chars = char_tree.tolist()
        self.tokens = token_tree.tolist()
        self.reencoded = 0

    def splice(
        self, start: int, length: int | None, text: str | None
    ) -> tuple[range, str]:
        """Apply one edit and return the range of stale leaves and the text to re-encode."""
        old_text, text = self.text or "", text or ""
        end = min(max(start + max(length or 0, 0), 0), len(old_text))
        start = min(max(start, 0), len(old_text))
        first_leaf, first_offset = self._leaf_at(start - 1)
        last_leaf, last_offset = self._leaf_at(end)
        self.text = old_text[:start] + text + old_text[end:]
        region = (
            old_text[first_offset:start]
            + text
            + old_text[end : last_offset + self.chars[last_leaf]]
        )
        self.reencoded += len(region)
        return range(first_leaf, last_leaf + 1), region

    def replace(
        self, leaves: range, char_counts: list[int], token_counts: list[int]
    ) -> None:
        """Replace ``leaves`` in both trees with the counts of the new segments."""
        self.chars = _replace_leaves(self.chars, leaves, char_counts)
        self.tokens = _replace_leaves(self.tokens, leaves, token_counts)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` (clamped to the text) and its start offset."""
        char_tree, node, offset = self.chars, 1, 0
        position = max(min(position, char_tree[1] - 1), 0)
        while 2 * node < len(char_tree):
            node *= 2
            if position >= offset + char_tree[node]:
                offset += char_tree[node]
                node += 1
        return node, offset


def _replace_leaves(tree: list[int], leaves: range, values: list[int]) -> list[int]:
    """Replace ``leaves`` with ``values`` and return the updated tree.

    Unused leaves are zeroed, and a single extra value is merged into its neighbour. With more
    extra values, the tree is rebuilt, reusing the counts of the other leaves.
    """
    if len(values) == len(leaves) + 1:
        values = [*values[:-2], values[-2] + values[-1]]
    lo, hi = leaves.start, leaves.stop - 1
    if len(values) > len(leaves):
        values = list(
            filter(None, [*tree[len(tree) // 2 : lo], *values, *tree[hi + 1 :]])
        )
        lo = 1 << (len(values) - 1).bit_length()
        tree, hi = [0] * (2 * lo), lo + len(values) - 1
    tree[lo : hi + 1] = values + [0] * (hi + 1 - lo - len(values))
    while lo > 1:
        lo, hi = lo // 2, hi // 2
        for node in range(lo, hi + 1):
            tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree
