"""Hash-partition a corpus into small blocks that exchange ``parcels`` through Spark's shuffle."""

import hashlib
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poolscope.llm.arrays import (
    LOW_32,
    run_start_mask,
    numbers,
    order_by,
    find_runs,
    hash_bucket,
)
from poolscope.llm.frames import drop_null_ids, safe_column_names
from poolscope.llm.parcels import FAN_OUT, PARCELS_DDL, Route
from poolscope.runtime import union_all

BLOCK_BYTES = 2 << 20
ROW_BYTES = 64
KEYS_PER_COUNTER = 1_500_000


class BlockKeys(NamedTuple):
    """A block's keys for ``Blocks.census``: 64-bit hashes and their ascending row indices.

    ``kinds`` assigns each key to a category that is counted separately. ``context`` is passed
    through to the caller.
    """

    hashes: np.ndarray
    rows: np.ndarray
    kinds: np.ndarray | None = None
    context: object = None


class Blocks:
    """Documents hash-partitioned by id into blocks of about ``block_bytes`` of text.

    Blocks are deterministic: recomputing one yields the same Arrow table, sorted by ``doc_id``.
    Rows with a null id or an id in ``skip`` are dropped. Rows are deduplicated by id, keeping the
    one whose text has the greatest SHA-256; ties are broken by the other columns' values.
    """

    def __init__(
        self,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        skip: DataFrame | None = None,
    ):
        self._texts = drop_null_ids(docs.select("doc_id", F.col("text").cast("string")))
        n_rows, n_bytes = self._texts.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        self.n_bytes = n_bytes or 0
        self.count = (self.n_bytes + ROW_BYTES * n_rows) // block_bytes + 1
        self._skips = []
        if skip is not None:
            self._skips.append(
                skip.select(self.address(), F.col("doc_id").alias("skipped"))
            )

    def address(self) -> Column:
        """Return the block id for ``doc_id`` as a column named ``receiver``."""
        return F.pmod(F.xxhash64("doc_id"), F.lit(self.count)).alias("receiver")

    def extend(
        self,
        docs: DataFrame,
        compute: Callable[[pa.Table, pa.Table], Mapping],
        added: str,
        messages: DataFrame,
    ) -> DataFrame:
        """Add or replace the columns declared in ``added`` on ``docs``, ignoring ``skip``.

        ``compute`` derives them from a block and the ``messages`` routed to it by ``receiver``.
        """
        added_schema = StructType.fromDDL(added)
        docs = drop_null_ids(docs.drop(*added_schema.names)).withColumn(
            "text", F.col("text").cast("string")
        )
        safe_names = safe_column_names(docs)
        renamed = docs.toDF(*safe_names)

        def append_columns(_, block, block_messages):
            columns = compute(block, block_messages)
            return pa.table(
                [*block.columns, *map(columns.get, added_schema.names)],
                [*safe_names, *added_schema.names],
            )

        extended = self._apply(
            renamed,
            append_columns,
            StructType([*renamed.schema, *added_schema]),
            [messages],
        )
        return extended.toDF(*docs.columns, *added_schema.names)

    def census(
        self,
        extract_keys: Callable[[pa.Table], BlockKeys],
        process_block: Callable[[int, pa.Table, BlockKeys, np.ndarray], pa.Table],
        schema: str,
        keys_per_byte: float,
        n_kinds: int = 1,
        fan_out: int = FAN_OUT,
    ) -> DataFrame:
        """Call ``process_block`` with each block's id, documents, keys and corpus-wide key counts.

        The counts are document frequencies, with one row per key and one column per kind. They
        never undercount, but overcount about one key in 3,000, because only 32 bits of a hash are
        shuffled besides those that select its counter partition. A block sends each hash once, so
        a hot key costs one record per block. Responses arrive in request order and need no keys.
        """
        n_counters = int(self.n_bytes * keys_per_byte) // KEYS_PER_COUNTER + 1
        counts_dtype = np.dtype((np.uint32, (n_kinds,)))
        request_route = Route(
            self.count, n_counters, [np.uint32, counts_dtype], fan_out
        )
        response_route = request_route.back([counts_dtype])

        def build_requests(block_id, docs, _):
            counter_ids, low_bits, counts, _ = _count_distinct_keys(
                extract_keys(docs), n_counters, n_kinds
            )
            return request_route.pack(block_id, counter_ids, [low_bits, counts])

        def build_responses(key, parcels):
            senders, low_bits, counts = request_route.unpack(parcels)
            order = order_by(low_bits)
            starts, sizes = find_runs(low_bits[order])
            for column in counts.T:
                local_counts = column[order]
                totals = np.repeat(
                    np.add.reduceat(local_counts, starts, dtype=np.int64), sizes
                )
                column[order] = np.minimum(totals - local_counts, 1 << 30)
            return response_route.pack(key[0].as_py(), senders, [counts])

        def process_with_counts(block_id, docs, block_responses):
            keys = extract_keys(docs)
            _, _, local_counts, inverse = _count_distinct_keys(
                keys, n_counters, n_kinds
            )
            _, remote_counts = response_route.unpack(block_responses)
            return process_block(
                block_id,
                docs,
                keys,
                (local_counts + remote_counts).take(inverse, axis=0),
            )

        requests = request_route.deliver(
            self._apply(self._texts, build_requests, PARCELS_DDL, self._skips)
        )
        responses = response_route.deliver(
            requests.groupBy("receiver").applyInArrow(build_responses, PARCELS_DDL)
        )
        return self._apply(
            self._texts, process_with_counts, schema, [responses, *self._skips]
        )

    def _apply(
        self,
        docs: DataFrame,
        process_block: Callable,
        schema: StructType | str,
        messages: list[DataFrame],
    ) -> DataFrame:
        """Call ``process_block`` with each block's id, documents and rows of ``messages``."""
        blocks = docs.withColumn("block", self.address()).groupBy("block")
        if not messages:
            return blocks.applyInArrow(
                lambda key, block: process_block(
                    key[0].as_py(), _deduplicate_by_id(block), None
                ),
                schema,
            )

        def process_cogroup(key, block, block_messages):
            if "skipped" in block_messages.column_names:
                skipped_ids = numbers(block_messages["skipped"].drop_null())
                block = block.filter(~np.isin(numbers(block["doc_id"]), skipped_ids))
                block_messages = block_messages.filter(
                    block_messages["skipped"].is_null()
                )
            return process_block(
                key[0].as_py(), _deduplicate_by_id(block), block_messages
            )

        return blocks.cogroup(union_all(messages).groupBy("receiver")).applyInArrow(
            process_cogroup, schema
        )


def _count_distinct_keys(
    keys: BlockKeys, n_counters: int, n_kinds: int
) -> tuple[np.ndarray, ...]:
    """Return the counter id, low hash bits and document counts of a block's distinct keys, plus
    the inverse index that maps each input key to its distinct key."""
    counter_ids = hash_bucket(keys.hashes, n_counters).astype(np.uint32)
    low_bits = (keys.hashes & LOW_32).astype(np.uint32)
    order = order_by(counter_ids, low_bits)
    counter_ids = counter_ids[order]
    low_bits = low_bits[order]
    kinds = np.zeros(len(order), np.uint8) if keys.kinds is None else keys.kinds[order]
    is_new_key = run_start_mask(counter_ids, low_bits)
    key_indices = np.cumsum(is_new_key) - 1
    should_count = is_new_key | run_start_mask(keys.rows[order], kinds)
    counts = np.bincount(
        (key_indices * n_kinds + kinds)[should_count],
        minlength=is_new_key.sum() * n_kinds,
    )
    inverse = np.empty_like(key_indices)
    inverse[order] = key_indices
    return (
        counter_ids[is_new_key],
        low_bits[is_new_key],
        counts.astype(np.uint32).reshape(-1, n_kinds),
        inverse,
    )


def _deduplicate_by_id(docs: pa.Table) -> pa.Table:
    ids = numbers(docs["doc_id"])
    order = np.argsort(ids)
    starts, counts = find_runs(ids[order])
    selected_rows = order[starts]

    def tiebreak_key(row: int) -> tuple[bytes, str]:
        digest = hashlib.sha256(docs["text"][row].as_buffer() or b"").digest()
        return digest, repr(docs.drop_columns("text").slice(row, 1).to_pylist())

    for run in np.flatnonzero(counts > 1):
        selected_rows[run] = max(
            order[starts[run] : starts[run] + counts[run]], key=tiebreak_key
        )
    return docs.drop_columns("block").take(selected_rows)
