"""Vectorized byte-level BPE encoding and decoding.

Instead of merging word by word, each task concatenates the distinct words of its partition as
linked lists of bytes. An inverted index maps each merged token to the positions of all adjacent
pairs that would produce it. Merges are replayed in rank order, each on all its positions at once,
and only the two neighbours of a merged pair are looked up again. The output matches ``tiktoken``,
and no text is shuffled.
"""

import base64
import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from poolscope.llm.arrays import (
    run_start_mask,
    iter_groups,
    to_list_array,
    numbers,
    group_offsets,
    concat_ranges,
    find_runs,
)
from poolscope.llm.chunks import SPLIT_PATTERN, ChunkEncoder
from poolscope.llm.frames import with_computed_columns
from poolscope.llm.text import Texts

REPLAY_BYTES = 3 << 20
_NO_MERGE_RANK = np.iinfo(np.int32).max


def encode(docs: DataFrame, ranks_path: str, round_trip: bool = False) -> DataFrame:
    """Replace ``text`` with token ``ids``, using the ranks in a ``.tiktoken`` file.

    Each match of ``SPLIT_PATTERN`` is encoded separately, with no special tokens. If
    ``round_trip`` is set, the ids are decoded into a binary ``decoded`` column in the same pass.

    All rows are kept, regardless of id. Null and empty texts both produce no ids. Other columns
    pass through, unless an output column of the same name replaces them. Empty input yields empty
    output. A very long text is processed by a single task, using up to 70 times its size in memory.
    """
    vocabulary = Vocabulary.read(ranks_path)

    def init_task():
        encoder = ChunkEncoder(vocabulary.encode_chunks)

        def encode_batch(texts: pa.Array) -> dict:
            encoded = encoder.encode(texts)
            ids = to_list_array(np.diff(encoded.text_ids), encoded.ids)
            return {
                "ids": ids,
                "decoded": vocabulary.decode(ids) if round_trip else None,
            }

        return encode_batch

    added_ddl = "ids array<int>" + ", decoded binary" * round_trip
    return with_computed_columns(
        docs, ["text"], init_task, added_ddl, ["text"], REPLAY_BYTES
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add or replace ``decoded``, the bytes decoded from ``ids`` (empty if ``ids`` is null).

    A null or out-of-vocabulary id within the array fails the job.
    """
    vocabulary = Vocabulary.read(ranks_path)

    def decode_batch(ids: pa.ListArray) -> dict:
        return {"decoded": vocabulary.decode(ids)}

    return with_computed_columns(
        encoded, ["ids"], lambda: decode_batch, "decoded binary"
    )


class Vocabulary:
    """BPE tokens indexed by rank, with a lookup table from token pairs to their merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.size = max(tokens_by_rank) + 1
        self.tokens = pa.array(map(tokens_by_rank.get, range(self.size)), pa.binary())
        self.byte_ids = np.int32([ranks[bytes([byte])] for byte in range(256)])
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_MERGE_RANK)]
        ).T.copy()
        self.byte_merges = self.merged(self.byte_ids[:, None], self.byte_ids)

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            lines = filter(None, map(bytes.split, file))
            return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NO_MERGE_RANK`` if it cannot merge."""
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE_RANK
        ).astype(np.int32)

    def encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``chunks`` and the token count per chunk."""
        split_words = regex.compile(SPLIT_PATTERN).findall
        words = []
        word_offsets = [0]
        for chunk in numbers(chunks):
            words += split_words(chunk.decode(errors="replace"))
            word_offsets.append(len(words))
        ids, id_offsets = _MergeReplay(
            self, pa.array(words, pa.string()).view(pa.binary())
        ).run()
        return ids, np.diff(id_offsets[word_offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        token_bytes = self.tokens.take(ids.flatten())
        if token_bytes.null_count:
            raise ValueError("an id is null or has no token")
        token_bytes = Texts.of(token_bytes)
        lengths = numbers(ids.value_lengths().fill_null(0))
        return Texts(
            token_bytes.data, token_bytes.offsets[group_offsets(lengths)]
        ).to_arrow()


class _MergeReplay:
    """BPE merge state: words as linked lists of byte positions, sharing one boundary sentinel.

    ``pending`` holds the rank of merging the token at each position with the next. The index uses
    lazy deletion: an entry is stale if it no longer matches ``pending``.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self.vocabulary = vocabulary
        self.words = Texts.of(words)
        data = self.words.data
        offsets = self.words.offsets
        sentinel = len(data)
        self.token = np.append(vocabulary.byte_ids[data], np.int32(vocabulary.size))
        self.after = np.arange(1, sentinel + 2, dtype=np.int32)
        self.before = np.arange(-1, sentinel, dtype=np.int32)
        self.after[offsets[1:] - 1] = self.before[offsets[:-1]] = sentinel
        self.pending = np.full(sentinel + 1, _NO_MERGE_RANK, np.int32)
        self.pending[: sentinel - 1] = vocabulary.byte_merges[data[:-1], data[1:]]
        self.pending[offsets[1:] - 1] = _NO_MERGE_RANK

        # A word in the vocabulary maps directly to its token, even if merges would not produce it.
        word_token_ids = numbers(pc.index_in(words, vocabulary.tokens).fill_null(-1))
        starts = offsets[:-1][word_token_ids >= 0]
        matched_positions = concat_ranges(starts, self.words.sizes[word_token_ids >= 0])
        self.token[matched_positions], self.pending[matched_positions] = (
            -1,
            _NO_MERGE_RANK,
        )
        self.token[starts] = word_token_ids[word_token_ids >= 0]

        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        self._post(np.arange(sentinel, dtype=np.int32))

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the concatenated token ids and the per-word offsets."""
        while self.due:
            rank = heapq.heappop(self.due)
            positions = np.concatenate(self.index.pop(rank))
            positions = positions[self.pending[positions] == rank]
            if len(positions):
                positions.sort()
                self._merge(rank, positions)
        token_positions = np.flatnonzero(self.token[:-1] >= 0)
        return self.token[token_positions], np.searchsorted(
            token_positions, self.words.offsets
        )

    def _post(self, positions: np.ndarray) -> None:
        positions = positions[self.pending[positions] != _NO_MERGE_RANK]
        for rank, indices in iter_groups(self.pending[positions]):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.due, rank)
            self.index[rank].append(positions[indices])

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        """Merge the pairs at the sorted ``positions``, as if sequentially from left to right."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if overlaps.any():
            positions = positions[
                concat_ranges(0, find_runs(group_offsets(~overlaps))[1]) % 2 == 0
            ]
        right = self.after[positions]
        successors = self.after[right]
        adjacent_to_next = np.append(successors[:-1] == positions[1:], False)
        left_token = self.token[self.before[positions]]
        left_token[1:][adjacent_to_next[:-1]] = rank
        left_ranks = self.vocabulary.merged(left_token, rank)
        right_ranks = self.vocabulary.merged(rank, self.token[successors])

        # A merge can enable a lower-rank merge, which must run before the word's remaining merges.
        enables_lower_rank = np.minimum(left_ranks, right_ranks) < rank
        if enables_lower_rank.any():
            prefix_counts = group_offsets(enables_lower_rank)[:-1]
            is_deferred = prefix_counts > np.maximum.accumulate(
                prefix_counts * run_start_mask(self.words.owner_at(positions))
            )
            if is_deferred.any():
                self._post(positions[is_deferred])
                self._merge(rank, positions[~is_deferred])
                return

        self.token[positions], self.token[right] = rank, -1
        self.after[positions], self.before[successors] = successors, positions
        left = self.before[positions]
        self.pending[right] = _NO_MERGE_RANK
        self.pending[positions] = right_ranks
        self.pending[left] = left_ranks
        self._post(np.concatenate([positions[~adjacent_to_next], left]))
