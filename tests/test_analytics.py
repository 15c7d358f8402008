"""Tests for reports that have no SQL definition or that persist tables."""

import math
import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from poolscope.analytics import markets, positions, queries, tokens
from poolscope.analytics.position_versions import merge_position_snapshots
from poolscope.definitions import definition
from poolscope.operators.running import global_rank
from poolscope.sources.store import Store
from poolscope.venues import TRACKED_MINT, TIMESTAMP_COL
from tests.support import brute_force
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    run_sql,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.support.records import (
    T1,
    T2,
    InMemoryRawTables,
    orca_pool,
    orca_position,
    orca_slot,
    orca_ticks,
    raydium_pool,
    raydium_slot,
    raydium_ticks,
)

POOLS_DDL = (
    "pool string, mint_a string, mint_b string, liquidity string, sqrt_price string"
)


def test_uncollected_fees_match_python_integer_arithmetic(spark, tables_dir):
    fees = collect_dicts(queries.position_uncollected_fees(spark, tables_dir))
    assert_same_rows(fees, brute_force.uncollected_fees(tables_dir))


@pytest.mark.parametrize(("tick", "units"), [(-9, 2), (-8, 12), (7, 12), (8, -2)])
def test_fee_growth_inside_range_wraps_around(spark, tick, units):
    q64 = 2**64
    slots = [
        orca_slot(3, 3, outside=(5 * q64, 0)),
        orca_slot(),
        orca_slot(-3, 3, outside=(3 * q64, 0)),
    ]
    state = {"tick_current_index": tick, "fee_growth_global_a": str(20 * q64)}
    checkpoints = (2**128 - 4 * q64, 0)
    raw_tables = InMemoryRawTables(
        spark,
        orca_pools_raw=[orca_pool("p", T1, **state)],
        orca_ticks_raw=[orca_ticks("p", T1, (-8, slots))],
        orca_positions_raw=[
            orca_position("x", "p", T1, (-8, 8), 3, checkpoints, owed=(1, 1))
        ],
    )
    fees = collect_sorted_tuples(
        positions.position_uncollected_fees(raw_tables), "fees_a", "fees_b"
    )
    assert fees == [(1 + 3 * (units + 4), None)]


def test_nearest_quote_join_prefers_earlier_quote_on_tie(spark):
    raw_tables = InMemoryRawTables(
        spark,
        orca_pools_raw=[
            orca_pool("o", time, liquidity="1") for time in (T1, f"{T2}.000001")
        ],
        raydium_pools_raw=[
            raydium_pool(pool, f"2025-05-01 {time_of_day}", liquidity=liquidity)
            for pool, time_of_day, liquidity in [
                ("b", "09:30:00", "10"),
                ("c", "09:30:00", "10"),
                ("a", "09:30:00", "9"),
                ("d", "10:30:00", "99"),
            ]
        ],
    )
    matched = collect_sorted_tuples(
        markets.cross_venue_price_spread(raw_tables), "orca_timestamp", "raydium_pool"
    )
    assert matched == [(datetime.fromisoformat(T1), "b")]


@pytest.mark.parametrize("grouping", ["by snapshot", "by row"])
def test_position_merge_is_idempotent_and_order_independent(
    spark, rough_dir, tmp_path, grouping
):
    table_names = ("orca_positions_raw", "raydium_personal_position_raw")
    batches = [defaultdict(list) for _ in range(3)]
    for name in table_names:
        rows = read_table_rows(rough_dir, name)
        times = sorted({row[TIMESTAMP_COL] for row in rows})
        for i, row in enumerate(rows):
            batches[
                (i if grouping == "by row" else times.index(row[TIMESTAMP_COL])) % 3
            ][name].append(row)
    for batch in (batches[0], batches[2], batches[1], batches[2]):
        merged_df = merge_position_snapshots(
            InMemoryRawTables(spark, **batch), Store(spark, tmp_path)
        )
    assert_matches_sql(merged_df, definition("position_validity"), rough_dir)


def test_token_graph_matches_brute_force(spark, tables_dir):
    pools = brute_force.graph_pools(tables_dir)
    components = collect_dicts(queries.token_graph_components(spark, tables_dir))
    assert_same_rows(components, brute_force.connected_components(pools))
    prices = collect_dicts(queries.token_prices_by_route(spark, tables_dir))
    assert_same_rows(prices, brute_force.routed_prices(pools, TRACKED_MINT))


def test_connected_components_handle_long_chains_and_hubs(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    mints = [f"m{n}" for n in random.Random(3).sample(range(900), 900)]
    edges = [
        *zip(mints[:500], mints[1:500]),
        *((mints[500], mint) for mint in mints[500:880]),
    ]
    pools = [(f"p{i}", a, b, "1", str(2**64)) for i, (a, b) in enumerate(edges)]
    pools.append(("empty", mints[0], mints[500], "0", "1"))
    components_df = tokens.token_graph_components(
        spark.createDataFrame(pools, POOLS_DDL)
    )
    assert_same_rows(
        collect_dicts(components_df), brute_force.connected_components(pools)
    )


def test_price_routing_traverses_long_cycle_in_both_directions(spark):
    sqrt_prices = [str(2**64 * (10 + i % 3) // 11) for i in range(24)]
    pools = [
        (f"p{n}", f"m{n}", f"m{(n + 1) % 24}", str(9 + n % 2), sqrt_prices[n])
        for n in range(24)
    ]
    prices = collect_dicts(
        tokens.token_prices_by_route(spark.createDataFrame(pools, POOLS_DDL), "m0")
    )
    assert max(row["hops"] for row in prices) == 12
    assert_same_rows(prices, brute_force.routed_prices(pools, "m0"))


def test_ranks_are_global_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 0, id * 37 % 101) AS value")
    ranked = collect_sorted_tuples(
        global_rank(df, [F.desc("value"), F.asc("id")], "rank"), "rank", "value", "id"
    )
    assert [row[0] for row in ranked] == list(range(1, 5001))
    assert ranked == sorted(ranked, key=lambda row: (-row[1], row[2]))


def test_approx_distinct_counts_stay_within_tolerance_after_merge(
    spark, large_sample_dir, tmp_path
):
    ids_by_group = defaultdict(set)
    for row in run_sql(definition("all_positions"), large_sample_dir).to_pylist():
        for pool in (row["pool"], "all"):
            for day in (str(row["ts"].date()), "all"):
                ids_by_group[row["venue"], pool, day].add(row["position_id"])
    for _ in range(2):
        estimates = collect_sorted_tuples(
            queries.approx_distinct_positions(spark, large_sample_dir, str(tmp_path))
        )
        assert [row[:3] for row in estimates] == sorted(ids_by_group)
        assert all(
            n == pytest.approx(len(ids_by_group[tuple(key)]), rel=0.05, abs=2)
            for *key, n in estimates
        )


@pytest.mark.parametrize("folder", ["large_sample_dir", "rough_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, folder):
    folder = request.getfixturevalue(folder)
    values = defaultdict(list)
    for row in run_sql(
        f"{definition('all_positions')} WHERE liquidity > 0", folder
    ).to_pylist():
        for pool in (row["pool"], "all"):
            values[row["venue"], pool, "liquidity"].append(float(row["liquidity"]))
            values[row["venue"], pool, "width"].append(
                row["tick_upper"] - row["tick_lower"]
            )
    result = collect_sorted_tuples(queries.approx_position_quantiles(spark, folder))
    assert [row[:4] for row in result] == sorted(
        (*key, len(v)) for key, v in values.items()
    )
    for venue, pool, metric, n, *estimates in result:
        sorted_values = sorted(values[venue, pool, metric])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * n)
            max_rank = math.ceil((quantile + 0.005) * n)
            assert estimate in sorted_values[max(min_rank - 1, 0) : max_rank]
