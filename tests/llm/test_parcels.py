"""Tests for routing parcels (packed record batches): delivery, parcel counts and memory usage."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from poolscope.llm.blocks import BLOCK_BYTES
from poolscope.llm.parcels import FAN_OUT, PARCELS_DDL, Route

LAYOUT = [np.int64, ("u1", (3,))]


def make_sender_records(
    sender: int, route: Route, count: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    rng = np.random.default_rng(sender)
    columns = [
        rng.integers(1 << 62, size=count),
        rng.integers(0, 256, (count, 3), np.uint8),
    ]
    return rng.integers(route.n_receivers, size=count), columns


def pack_all_senders(route: Route, count: int) -> pa.Table:
    senders = range(route.n_senders)
    return pa.concat_tables(
        route.pack(sender, *make_sender_records(sender, route, count))
        for sender in senders
    )


def group_parcels(parcels: pa.Table, fan_in: int) -> list[pa.Table]:
    groups = defaultdict(list)
    for i, row in enumerate(parcels.drop_columns("parcel").to_pylist()):
        groups[row["receiver"], row["sender"] // fan_in].append(i)
    return [parcels.take(row_indices[::-1]) for row_indices in groups.values()]


def unpack_by_receiver(route: Route, parcels: pa.Table) -> dict[int, list[tuple]]:
    return {
        group["receiver"][0].as_py(): list(
            zip(*(column.tolist() for column in route.unpack(group)))
        )
        for group in group_parcels(parcels, route.n_senders)
    }


def expected_by_receiver(route: Route, count: int) -> dict[int, list[tuple]]:
    expected = defaultdict(list)
    for sender in range(route.n_senders):
        receivers, columns = make_sender_records(sender, route, count)
        for receiver, *values in zip(
            *(column.tolist() for column in (receivers, *columns))
        ):
            expected[receiver].append((sender, *values))
    return expected


@settings(deadline=None, max_examples=40)
@given(st.integers(1, 30), st.integers(1, 70), st.integers(2, 9), st.integers(1, 20))
def test_records_are_delivered_exactly_once_in_sender_order(
    n_senders, n_receivers, fan_out, count
):
    route = Route(n_senders, n_receivers, LAYOUT, fan_out)
    parcels = pack_all_senders(route, count)
    for hop in range(1, route.hops):
        forwarded = [
            route.forward(hop, group) for group in group_parcels(parcels, route.fan_in)
        ]
        assert max(map(len, forwarded)) <= fan_out
        parcels = pa.concat_tables(forwarded)
    assert unpack_by_receiver(route, parcels) == expected_by_receiver(route, count)


@pytest.mark.parametrize("count", [0, 200])
def test_multi_hop_spark_shuffle_delivers_all_records(spark, count):
    route = Route(23, 50, LAYOUT, fan_out=4)
    delivered_df = route.deliver(
        spark.createDataFrame(pack_all_senders(route, count), PARCELS_DDL)
    )
    assert route.hops == 3 and unpack_by_receiver(
        route, delivered_df.toArrow()
    ) == expected_by_receiver(route, count)


@pytest.mark.parametrize(("terabytes", "hops"), [(0.001, 1), (1, 2), (100, 3)])
def test_parcel_count_and_overhead_are_bounded_at_any_corpus_size(terabytes, hops):
    n_blocks = int(terabytes * 1e12) // BLOCK_BYTES
    count = 500_000
    route = Route(n_blocks, n_blocks, LAYOUT)
    parcels = route.pack(n_blocks - 1, *make_sender_records(0, route, count))
    assert route.hops == hops and max(len(parcels), route.fan_in) <= FAN_OUT
    assert parcels.nbytes < 15 * count


def test_relay_input_size_is_close_to_sender_output_size():
    route = Route(64, 64, LAYOUT, fan_out=4)
    count = 2000
    parcels = pack_all_senders(route, count)
    sender_bytes = route.pack(0, *make_sender_records(0, route, count)).nbytes
    for hop in range(1, route.hops):
        relays = group_parcels(parcels, route.fan_in)
        assert (
            len(relays) == 64
            and max(relay.nbytes for relay in relays) < 1.3 * sender_bytes
        )
        parcels = pa.concat_tables(route.forward(hop, relay) for relay in relays)


@pytest.mark.parametrize("fan_out", [2, FAN_OUT])
def test_unpack_returns_empty_columns_for_empty_input(fan_out):
    route = Route(1, 9, LAYOUT, fan_out)
    assert [column.shape for column in route.unpack(pack_all_senders(route, 0))] == [
        (0,),
        (0,),
        (0, 3),
    ]


def test_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="fan_out"):
        Route(2, 2, LAYOUT, fan_out=1)
