"""Tokenize a corpus by encoding each distinct *chunk* once and caching the result.

Byte-level BPE first splits a text by ``SPLIT_PATTERN``. Some split points depend only on the two
adjacent characters, regardless of context. Chunks are the spans between them, roughly words. A
text's token ids are the concatenation of its chunks' ids, and most chunks are cache hits.
"""

import json
import os
from codecs import charmap_decode
from collections.abc import Callable
from string import punctuation, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from poolscope.llm.arrays import numbers, group_offsets, concat_ranges
from poolscope.llm.text import Texts

# The pre-tokenization pattern of GPT-2 style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CACHE_BYTES = 12 << 20

_VISIBLE, _ALPHANUMERIC = 1, 2
# Lookup tables: each byte's class, and the class its preceding byte must have to split there.
_BYTE_CLASS_FLAGS = np.uint8(
    [
        _VISIBLE * (byte > 32) | _ALPHANUMERIC * bytes([byte]).isalnum()
        for byte in range(256)
    ]
)
_SPLIT_AFTER_FLAGS = np.uint8(
    [
        _VISIBLE * (chr(byte) in whitespace)
        | _ALPHANUMERIC * (chr(byte) in punctuation)
        for byte in range(256)
    ]
)
# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def chunk_offsets(texts: Texts, no_split_mask: np.ndarray | None = None) -> np.ndarray:
    """Return the start offset of each chunk, followed by the end offset.

    It is always safe to split before ASCII whitespace that follows non-whitespace, and before
    ASCII punctuation that follows an ASCII letter or digit. Texts flagged in ``no_split_mask``
    are one chunk each.
    """
    data = texts.data
    is_boundary = np.zeros(len(data) + 3, bool)
    is_boundary[1 : len(data)] = (
        _BYTE_CLASS_FLAGS[data[:-1]] & _SPLIT_AFTER_FLAGS[data[1:]]
    )
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    is_boundary[np.flatnonzero(data == 0xC2) + 2] = False
    is_boundary[np.flatnonzero(data - 0xE1 < 3) + 3] = False
    if no_split_mask is not None:
        is_boundary[
            concat_ranges(texts.offsets[:-1][no_split_mask], texts.sizes[no_split_mask])
        ] = False
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class EncodedBatch(NamedTuple):
    """Concatenated token ids for a batch of texts, with the offsets of each chunk and text."""

    texts: Texts
    chunk_bytes: np.ndarray
    ids: np.ndarray
    chunk_ids: np.ndarray

    @property
    def text_ids(self) -> np.ndarray:
        return self.chunk_ids[np.searchsorted(self.chunk_bytes, self.texts.offsets)]


class ChunkEncoder:
    """Encodes batches of texts, caching about ``memory_bytes`` of chunks across batches.

    ``encode_chunks`` takes uncached chunks and returns their concatenated token ids and per-chunk
    token counts. Texts that contain any of ``atomic_tokens`` are passed to it unsplit.
    """

    def __init__(
        self,
        encode_chunks: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        atomic_tokens: tuple[str, ...] = (),
        memory_bytes: int = CACHE_BYTES,
    ):
        self._encode_chunks = encode_chunks
        self._unbreakable = atomic_tokens
        self._memory_bytes = memory_bytes
        self._chunks = self._ids = pa.array([], pa.binary())

    def encode(self, column: pa.Array) -> EncodedBatch:
        if self._chunks.nbytes > self._memory_bytes:
            # Frequent chunks tend to be cached early, so evict the newest entries.
            n_retained = (
                np.searchsorted(Texts.of(self._chunks).offsets, self._memory_bytes // 3)
                - 1
            )
            self._chunks, self._ids = self._chunks[:n_retained], self._ids[:n_retained]

        texts = Texts.of(column)
        no_split_mask = np.zeros(len(column), bool)
        for token in self._unbreakable:
            no_split_mask |= numbers(pc.match_substring(column, token).fill_null(False))
        offsets = chunk_offsets(texts, no_split_mask)
        n_cached = len(self._chunks)
        # Cached chunks come first, so they keep their dictionary indices and new ones are appended.
        all_chunks = pa.concat_arrays(
            [self._chunks, Texts(texts.data, offsets).to_arrow()]
        )
        all_chunks = all_chunks.dictionary_encode()
        if len(new_chunks := all_chunks.dictionary[n_cached:]):
            ids, counts = self._encode_chunks(new_chunks)
            packed_ids = Texts(
                ids.astype("<i4").view(np.uint8), 4 * group_offsets(counts)
            ).to_arrow()
            self._chunks, self._ids = all_chunks.dictionary, pa.concat_arrays(
                [self._ids, packed_ids]
            )
        encoded = Texts.of(self._ids.take(all_chunks.indices[n_cached:]))
        return EncodedBatch(
            texts, offsets, encoded.data.view("<i4"), encoded.offsets // 4
        )


class LibraryTokenizer:
    """A byte-level tokenizer loaded from a file and backed by the ``tokenizers`` library.

    If ``special_as_text`` is set, special token strings in a text are encoded as ordinary text.
    Otherwise they map to their special tokens, which is the library's default.
    """

    def __init__(self, path: str, special_as_text: bool):
        with open(path, encoding="utf-8") as file:
            self.definition = file.read()
        self.special_as_text = special_as_text
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        added_tokens = config["added_tokens"]
        self.max_id = max(
            *config["model"]["vocab"].values(), *(token["id"] for token in added_tokens)
        )
        self.whole_tokens = tuple(
            token["content"]
            for token in added_tokens
            if not (special_as_text and token["special"])
        )

    def encoder(self) -> ChunkEncoder:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = self.special_as_text
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenize = tokenizer.model.tokenize

        def encode_chunks(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            # Plain words can skip pre-tokenization, which takes twice as long as the BPE merges.
            word_mask = numbers(
                pc.match_substring_regex(chunks.view(pa.string()), r"^ ?\pL+$")
            )
            for token in self.whole_tokens:
                word_mask = word_mask & ~numbers(pc.match_substring(chunks, token))
            ids, offsets = [], [0]
            for chunk, is_word in zip(numbers(chunks), word_mask.tolist()):
                if is_word:
                    byte_level_text, _ = charmap_decode(
                        chunk, "strict", _BYTE_TO_UNICODE
                    )
                    ids += [token.id for token in tokenize(byte_level_text)]
                else:
                    text = chunk.decode(errors="replace")
                    ids += tokenizer.encode(text, add_special_tokens=False).ids
                offsets.append(len(ids))
            return np.int32(ids), np.diff(offsets)

        return ChunkEncoder(encode_chunks, self.whole_tokens)
