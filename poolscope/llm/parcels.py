"""Multi-stage shuffle of packed records between any number of senders and receivers.

Deduplication emits a record for nearly every word. As Spark rows these would be many times the
size of the text, so records with the same destination are packed into one compressed *parcel*.

The numbers of senders and receivers both grow with the corpus, so one parcel per pair would
eventually hold a single record. Records are instead routed in *hops*, as in a butterfly network.
Each hop is a shuffle that resolves one more digit of the receiver ID. Between hops, a *relay*
merges the parcels from adjacent senders that share a receiver ID prefix and repartitions their
records by the next digit. A relay therefore holds about as much data as a sender or a receiver,
and parcels stay large at any corpus size.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.llm.arrays import iter_groups

FAN_OUT = 1024
PARCELS_DDL = "receiver long, sender long, parcel binary"


@dataclass(frozen=True)
class Route:
    """Routing plan for shuffling records between senders and receivers with integer IDs.

    ``layout`` lists the NumPy dtypes of the record columns. Each sender or relay emits at most
    ``fan_out`` parcels.
    """

    n_senders: int
    n_receivers: int
    layout: Sequence
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.fan_out < 2 or max(self.n_senders, self.n_receivers) >= 1 << 32:
            raise ValueError(
                "fan_out must be at least 2, and the parties' numbers fit 32 bits"
            )

    @property
    def hops(self) -> int:
        return next(hops for hops in count(1) if self.fan_out**hops >= self.n_receivers)

    @property
    def fan_in(self) -> int:
        """The number of senders, or relays from the previous hop, that feed each relay."""
        return _min_radix(self.n_senders, self.hops)

    def back(self, layout: Sequence) -> "Route":
        """Return the reverse route, for replies from receivers to senders."""
        return Route(self.n_receivers, self.n_senders, layout, self.fan_out)

    def pack(
        self, sender: int, receivers: np.ndarray, columns: Sequence[np.ndarray]
    ) -> pa.Table:
        """Pack records into ``PARCELS_DDL`` rows for ``deliver``. Call at most once per sender."""
        return self._seal(1, sender, receivers, columns)

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Shuffle parcels through the relays until ``receiver`` holds the final receiver ID."""

        def make_relay_udf(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda table: self.forward(hop, table)

        for hop in range(1, self.hops):
            with_relay = parcels.withColumn(
                "relay", F.expr(f"sender div {self.fan_in}")
            )
            parcels = with_relay.groupBy("receiver", "relay").applyInArrow(
                make_relay_udf(hop), PARCELS_DDL
            )
        return parcels

    def forward(self, hop: int, parcels: pa.Table) -> pa.Table:
        """Merge all parcels that one relay received in ``hop`` and repack them for the next hop."""
        *columns, receivers = self._open(hop, parcels)
        return self._seal(
            hop + 1, parcels["sender"][0].as_py() // self.fan_in, receivers, columns
        )

    def unpack(self, parcels: pa.Table) -> list[np.ndarray]:
        """Return a receiver's sender IDs and record columns, ordered by sender, then as packed."""
        return self._open(self.hops, parcels)

    def _seal(
        self,
        hop: int,
        sender: int,
        receivers: np.ndarray,
        columns: Sequence[np.ndarray],
    ) -> pa.Table:
        if hop < self.hops:
            columns = [*columns, receivers.astype(np.uint32)]
            receivers = receivers // _min_radix(self.n_receivers, self.hops) ** (
                self.hops - hop
            )
        compressor = zstandard.ZstdCompressor(level=1)
        parcels = {
            receiver: compressor.compress(
                b"".join(column[rows].tobytes() for column in columns)
            )
            for receiver, rows in iter_groups(receivers)
        }
        return pa.table(
            {
                "receiver": pa.array(parcels.keys(), pa.int64()),
                "sender": np.full(len(parcels), sender, np.int64),
                "parcel": pa.array(parcels.values(), pa.binary()),
            }
        )

    def _open(self, hop: int, parcels: pa.Table) -> list[np.ndarray]:
        """Decompress and deserialize parcels into column arrays.

        Serialized records include the sender ID after the first hop, and the receiver ID before
        the last hop.
        """
        layout = [
            *[np.uint32] * (hop > 1),
            *self.layout,
            *[np.uint32] * (hop < self.hops),
        ]
        dtypes = [np.dtype(dtype) for dtype in layout]
        parcels = parcels.sort_by("sender")
        column_chunks = [[np.zeros(0, dtype)] for dtype in dtypes]
        record_counts = []
        decompressor = zstandard.ZstdDecompressor()
        record_bytes = sum(t.itemsize for t in dtypes)
        for parcel in parcels["parcel"].to_pylist():
            payload = decompressor.decompress(parcel)
            offset = 0
            record_counts.append(n_records := len(payload) // record_bytes)
            for dtype, chunks in zip(dtypes, column_chunks):
                chunks.append(np.frombuffer(payload, dtype, n_records, offset))
                offset += n_records * dtype.itemsize
        columns = [np.concatenate(chunks) for chunks in column_chunks]
        if hop > 1:
            return columns
        return [
            np.repeat(np.uint32(parcels["sender"].to_pylist()), record_counts),
            *columns,
        ]


def _min_radix(n_values: int, n_digits: int) -> int:
    """Return the smallest base that can represent ``n_values`` values in ``n_digits`` digits."""
    return bisect_left(range(n_values), n_values, key=lambda base: base**n_digits)
