"""Tests for streaming jobs with late-arriving data, duplicate deliveries and restarts."""

import json
from datetime import datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from poolscope.sources.schemas import FEED_TABLE_SCHEMAS, RAW_TABLES
from poolscope.sources.store import Store, Transaction
from poolscope.sources.tables import ParquetTableSource
from poolscope.streaming.alerts import RangeExitAlerts, ReserveDropAlerts
from poolscope.streaming.current import DepthCurves, HourlyPositionTotals, PoolStates
from poolscope.streaming.refresh import MartRefresher
from poolscope.venues import TIMESTAMP_COL
from tests.support.compare import collect_sorted_tuples
from tests.support.records import (
    T1,
    T2,
    T3,
    T4,
    InMemoryRawTables,
    orca_pool,
    orca_position,
    orca_slot,
    orca_ticks,
    raydium_pool,
    raydium_slot,
    raydium_ticks,
)
from tests.support.rough_tables import write_table

TIMESTAMP_STRING_SQL = f"string({TIMESTAMP_COL})"


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes rows by table, runs a job to catch up and returns its result."""
    feed_dir = tmp_path / "feed"
    part_ids = map(str, count())
    for name in [*RAW_TABLES, *FEED_TABLE_SCHEMAS]:
        (feed_dir / f"{name}.parquet").mkdir(parents=True)

    def write_and_run(job, **tables: list[dict]):
        for name, rows in tables.items():
            write_table(feed_dir, name, rows, next(part_ids))
        job.catch_up(ParquetTableSource(spark, feed_dir, streaming=True))
        return job.result()

    return write_and_run


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "job")


def crash_after_commit(patch, should_crash=lambda txn: True) -> None:
    """Make the job fail right after a commit, before the stream checkpoints its progress."""
    original_commit = Transaction.commit

    def commit_and_crash(txn: Transaction) -> None:
        original_commit(txn)
        if should_crash(txn):
            raise InterruptedError

    patch.setattr(Transaction, "commit", commit_and_crash)


def test_keeps_latest_state_per_pool(spark, deliver, target):
    job = PoolStates(spark, target)
    first_batch = [
        orca_pool("p", T2, liquidity="2"),
        orca_pool("gone", T1, liquidity="7"),
    ]
    deliver(
        job,
        orca_pools_raw=first_batch,
        raydium_pools_raw=[raydium_pool("p", T1, liquidity="1")],
    )
    late_row = orca_pool("p", T1, liquidity="1")
    newer_row = raydium_pool("p", T3, liquidity="abc")
    states_df = deliver(job, orca_pools_raw=[late_row], raydium_pools_raw=[newer_row])
    expected = [("orca", "gone", 7), ("orca", "p", 2), ("raydium", "p", None)]
    assert collect_sorted_tuples(states_df, "venue", "pool", "liquidity") == expected


def test_existing_target_loses_no_rows_and_checkpoint_reset_raises(
    spark, deliver, target, tmp_path
):
    job = PoolStates(spark, target)
    with job.store.writing() as txn:
        txn.write("something_else", spark.range(1))
    assert collect_sorted_tuples(
        deliver(job, orca_pools_raw=[orca_pool("p", T1)]), "pool"
    ) == [("p",)]
    job.progress = str(tmp_path / "progress begun anew")
    with pytest.raises(StreamingQueryException, match="does not follow"):
        deliver(job)


def test_reads_feed_partitioned_by_snapshot(spark, deliver, tmp_path, target):
    pools_df = InMemoryRawTables(
        spark, orca_pools_raw=[orca_pool("p", T1), orca_pool("p", T2)]
    )["orca_pools_raw"]
    pools_df.write.parquet(
        f"{tmp_path}/feed/orca_pools_raw.parquet",
        mode="append",
        partitionBy=TIMESTAMP_COL,
    )
    assert collect_sorted_tuples(
        deliver(PoolStates(spark, target)).selectExpr("pool", TIMESTAMP_STRING_SQL)
    ) == [("p", T2)]


def test_curves_are_deferred_until_pool_arrives_and_fully_replaced(
    spark, deliver, target
):
    job = DepthCurves(spark, target)
    columns = ("pool", "tick_index", "active_liquidity")
    early_orca_row = orca_ticks(
        "o", T2, (0, [orca_slot(5), orca_slot(), orca_slot(-5)])
    )
    raydium_row = raydium_ticks("r", T1, (0, [raydium_slot(3, 1)]))
    assert collect_sorted_tuples(
        deliver(job, orca_ticks_raw=[early_orca_row], raydium_ticks_raw=[raydium_row]),
        *columns,
    ) == [("r", 3, 1)]

    curves_df = deliver(
        job,
        orca_pools_raw=[orca_pool("o", T1)],
        orca_ticks_raw=[
            early_orca_row,
            orca_ticks("o", T1, (80, [orca_slot(9)])),
            orca_ticks("o", T3),
        ],
        raydium_ticks_raw=[raydium_ticks("r", T2, (0, [raydium_slot()]))],
    )
    assert collect_sorted_tuples(curves_df, *columns) == [("o", 0, 5), ("o", 16, 0)]


def test_late_rows_update_their_event_time_hour(spark, deliver, target):
    job = HourlyPositionTotals(spark, target)
    mid_hour_ts = "2025-05-01 10:30:00"
    first_batch = [
        orca_position("a", "p", mid_hour_ts, liquidity=5),
        orca_position("a", "p", T2, liquidity=6),
    ]
    deliver(job, orca_positions_raw=first_batch)
    late_batch = [
        first_batch[0],
        orca_position("b", "p", mid_hour_ts, liquidity=0),
        orca_position("c", "p", T1),
    ]
    totals_df = deliver(job, orca_positions_raw=late_batch).withColumn(
        "hour_start", F.hour("hour_start")
    )
    assert collect_sorted_tuples(totals_df.drop("venue", "pool")) == [
        (10, 2, 2, 1, 5),
        (11, 1, 1, 1, 6),
    ]


def test_late_state_retracts_and_emits_reserve_drop_alerts(spark, deliver, target):
    job = ReserveDropAlerts(spark, target)

    def deliver_and_collect(*states: tuple) -> list[tuple]:
        rows = [orca_pool("p", time, reserves) for time, *reserves in states]
        return collect_sorted_tuples(
            deliver(job, orca_pools_raw=rows).selectExpr(
                TIMESTAMP_STRING_SQL, "reserve_a_before"
            )
        )

    assert deliver_and_collect((T2, 100, 100), (T4, 50, 50)) == [(T4, 100)]
    assert deliver_and_collect((T3, 99, 100), (T4, 50, 50)) == []
    assert deliver_and_collect((T1, 10**38 - 1, 200), (f"{T3}.5", "abc", 9000)) == [
        (T2, 10**38 - 1)
    ]


def test_late_state_reads_only_nearby_hourly_partitions(
    spark, deliver, target, monkeypatch
):
    def make_state(pool: str, hours: float, reserve: int = 100) -> dict:
        return orca_pool(
            pool, str(datetime(2025, 5, 1) + timedelta(hours=hours)), [reserve] * 2
        )

    def spy_partitions(store, table, schema, hours=None):
        if table == "observations":
            partition_counts.append(len(hours))
        return original_partitions(store, table, schema, hours)

    job = ReserveDropAlerts(spark, target)
    partition_counts = []
    original_partitions = Store.partitions
    hourly_states = [make_state("p", hour) for hour in range(60)]
    deliver(
        job,
        orca_pools_raw=[
            *hourly_states,
            make_state("gappy", 20),
            make_state("gappy", 40),
        ],
    )
    monkeypatch.setattr(Store, "partitions", spy_partitions)
    assert collect_sorted_tuples(
        deliver(job, orca_pools_raw=[make_state("p", 30.5, 1)]), "pool"
    ) == [("p",)]
    assert partition_counts == [5]
    alerts_df = deliver(job, orca_pools_raw=[make_state("gappy", 30, 900)])
    assert collect_sorted_tuples(alerts_df, "pool", "reserve_a_before") == [
        ("gappy", 900),
        ("p", 100),
    ]
    assert partition_counts == [5, 5, 33]


def test_range_exit_alerts_require_position_and_pool_in_any_order(
    spark, deliver, target
):
    job = RangeExitAlerts(spark, target)

    def deliver_and_collect(
        position_times: list[str], ticks_by_time: dict[str, int]
    ) -> list[tuple]:
        alerts_df = deliver(
            job,
            orca_positions_raw=[
                orca_position("x", "p", time) for time in position_times
            ],
            orca_pools_raw=[
                orca_pool("p", t, tick_current_index=tick)
                for t, tick in ticks_by_time.items()
            ],
        )
        return collect_sorted_tuples(alerts_df.selectExpr(TIMESTAMP_STRING_SQL, "side"))

    assert deliver_and_collect([T1, T3], {T1: 0, T2: -9}) == []
    assert deliver_and_collect([T1], {T3: 8}) == [(T3, "above")]
    assert deliver_and_collect([T2], {T3: 8}) == [(T2, "below")]


def test_marts_refresh_only_when_both_venues_have_new_snapshots(
    spark, deliver, target, monkeypatch
):
    raw_tables = InMemoryRawTables(
        spark,
        orca_pools_raw=[
            orca_pool(pool, time)
            for time, pools in {T1: "a", T2: "abb", T4: "c"}.items()
            for pool in pools
        ],
        raydium_pools_raw=[raydium_pool("r", T2)],
    )
    arrival_order = [
        ("orca", T1),
        ("orca", T2),
        ("raydium", T1),
        ("orca", T2),
        ("raydium", T2),
        ("orca", T3),
    ]
    events = [
        {"event_id": event_id, "venue": venue, TIMESTAMP_COL: time, "arrived_at": 0}
        for event_id, (venue, time) in enumerate(arrival_order, start=1)
    ]
    job = MartRefresher(spark, target, raw_tables)
    assert deliver(job, snapshot_arrivals=events[:2]).isEmpty()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_commit(patch, lambda txn: txn.store is job.marts)
        deliver(job, snapshot_arrivals=events[2:])
    assert collect_sorted_tuples(job.cursors(), "venue", TIMESTAMP_COL) == [
        ("orca", T2),
        ("raydium", T1),
    ]

    refresh_log_df = deliver(job).selectExpr(
        "refresh_no",
        "event_id",
        "hour(orca_snapshot)",
        "orca_pools",
        "hour(raydium_snapshot)",
        "raydium_pools",
    )
    assert collect_sorted_tuples(refresh_log_df) == [
        (1, 3, 11, 2, None, 0),
        (2, 6, 11, 2, 11, 1),
    ]
    assert collect_sorted_tuples(job.cursors(), "venue", TIMESTAMP_COL) == [
        ("orca", T3),
        ("raydium", T2),
    ]
    assert collect_sorted_tuples(
        job.marts.current("orca_pools_metadata"), "pool_address"
    ) == [("a",), ("b",), ("b",)]
    status_counts_df = job.marts.current("check_report").groupBy("status").count()
    assert collect_sorted_tuples(status_counts_df) == [("failed", 2), ("passed", 76)]
