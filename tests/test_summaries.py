"""Tests for per-snapshot profiles and tick spacings, and counts collected during writes."""

import pytest

from poolscope.models import refresh, summaries
from poolscope.models.catalog import ModelTables
from poolscope.models.rules import UNIQUE
from poolscope.operators.checks import profile_tables
from poolscope.runtime import literal_frame
from poolscope.sources.schemas import FEED_TABLE_SCHEMAS, ORCA_POOLS, RAW_TABLES
from poolscope.sources.store import Store, Transaction
from poolscope.sources.tables import ParquetTableSource
from poolscope.venues import TIMESTAMP_COL
from tests.support.compare import collect_sorted_tuples
from tests.support.records import (
    T4,
    orca_pool,
    orca_slot,
    orca_ticks,
    raydium_pool,
    raydium_position,
    raydium_ticks,
)


def arrivals(spark, *snapshots: tuple[str, str], first_id: int = 1):
    events = [
        {"event_id": event_id, "venue": venue, TIMESTAMP_COL: time, "arrived_at": T4}
        for event_id, (venue, time) in enumerate(snapshots, first_id)
    ]
    return literal_frame(spark, events, FEED_TABLE_SCHEMAS["snapshot_arrivals"])


def test_refresh_parses_ticks_once_and_rereads_only_unique_keys(
    spark, rough_dir, tmp_path, monkeypatch
):
    plans = {}
    profile_calls = []
    original_write = Transaction.write

    def spy_write(txn, table, df):
        plans[table] = df._jdf.queryExecution().optimizedPlan().toString()
        return original_write(txn, table, df)

    def spy_profile_tables(tables, not_null, unique):
        profile_calls.append((set(tables), not_null))
        return profile_tables(tables, not_null, unique)

    monkeypatch.setattr(Transaction, "write", spy_write)
    monkeypatch.setattr(refresh, "profile_tables", spy_profile_tables)
    raw_tables = ParquetTableSource(spark, rough_dir)
    report_df = refresh.refresh_marts(raw_tables, Store(spark, tmp_path))
    assert profile_calls == [(set(UNIQUE), {})]
    cache_scans = {
        name: plan.count("InMemoryRelation [row_pool") for name, plan in plans.items()
    }
    assert {name: count for name, count in cache_scans.items() if count} == {
        "int_orca_active_liquidity": 1,
        "int_raydium_active_liquidity": 1,
        refresh.OVERSIZE_REPORT: 2,
    }
    # The sort's sampling pass must not double-count the rows of the sorted mart.
    sorted_mart = "orca_pools_liquidity_distribution"
    reported_count = dict(collect_sorted_tuples(report_df, "model", "row_count"))[
        sorted_mart
    ]
    assert reported_count == ModelTables(raw_tables)[sorted_mart].count()
