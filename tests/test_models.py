"""Tests for the staging, intermediate and mart models against hand-calculated results."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from poolscope.functions.json_text import parse_json_columns
from poolscope.models import orca, raydium
from poolscope.models.catalog import MODELS, ModelTables
from poolscope.sources.schemas import RAW_TABLES, RAYDIUM_TICK_ARRAYS_DDL
from poolscope.sources.tables import ParquetTableSource
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.records import (
    T1,
    T2,
    T3,
    InMemoryRawTables,
    orca_pool,
    orca_slot,
    orca_ticks,
    raydium_pool,
    raydium_slot,
    raydium_ticks,
)

# (tick, liquidity_net, liquidity_gross, initialized) per slot of an array with tick spacing 8.
SLOTS = [
    (-16, 100, 100, True),
    (-8, 0, 0, False),
    (0, 50, 50, False),
    (8, 0, 100, True),
    (16, 0, 20, False),
    (24, -150, 150, True),
]
ORCA_ARRAY = (-16, [orca_slot(*slot[1:]) for slot in SLOTS])
RAYDIUM_ARRAY = (-16, [raydium_slot(*slot[:3]) for slot in SLOTS])
EXPECTED_CURVE = [(-16, 100), (0, 150), (8, 150), (24, 0)]


def orca_curve(
    spark, ticks: list[dict], pools: list[dict], compat: bool = False
) -> list[tuple]:
    raw = InMemoryRawTables(spark, orca_ticks_raw=ticks, orca_pools_raw=pools)
    liquidity_df = orca.active_liquidity(
        raw["orca_ticks_raw"], raw["orca_pools_raw"], compat
    )
    return collect_sorted_tuples(
        orca.liquidity_distribution(liquidity_df), "tick_index", "active_liquidity"
    )


def raydium_curve(spark, ticks: list[dict]) -> list[tuple]:
    models = ModelTables(InMemoryRawTables(spark, raydium_ticks_raw=ticks))
    return collect_sorted_tuples(
        models["raydium_pools_liquidity_distribution"], "tick_index", "active_liquidity"
    )


def test_pool_history_and_duplicate_rows_do_not_fan_out_ticks(spark):
    ticks = [orca_ticks("p", T2, ORCA_ARRAY)]
    pools = [orca_pool("p", T1), orca_pool("p", T2)]
    assert orca_curve(spark, ticks * 3, pools) == EXPECTED_CURVE
    duplicated_curve = zip(
        [-16, -16, 0, 0, 8, 8, 24, 24], [100, 200, 250, 300, 300, 300, 0, 150]
    )
    assert orca_curve(spark, ticks, pools, compat=True) == list(duplicated_curve)


def test_raydium_keeps_ticks_with_only_gross_liquidity(spark):
    assert raydium_curve(spark, [raydium_ticks("p", T1, RAYDIUM_ARRAY)]) == sorted(
        [*EXPECTED_CURVE, (16, 150)]
    )


def test_ticks_without_matching_pool_are_preserved(spark):
    ticks = [orca_ticks("p", T1, ORCA_ARRAY)]
    assert orca_curve(spark, ticks, []) == [(None, None)] * 4
    assert {tick for tick, _ in orca_curve(spark, ticks, [], compat=True)} == {-16}


def test_snapshots_without_tick_arrays_are_skipped(spark):
    older_row = orca_ticks("gone", "2025-04-30 00:00:00", ORCA_ARRAY)
    ticks = [
        older_row,
        orca_ticks("p", T1, ORCA_ARRAY),
        orca_ticks("p", T2),
        orca_ticks("p", T3),
    ]
    assert (
        orca_curve(spark, ticks, [orca_pool("p", T3), orca_pool("gone", T3)])
        == EXPECTED_CURVE
    )

    valid_row = raydium_ticks("p", T2, (0, [raydium_slot(0, 9, 9)]))
    # Truncate the JSON to simulate a failed upload.
    truncated_row = valid_row | {"tickArrays": json.dumps(valid_row["tickArrays"])[:-1]}
    assert raydium_curve(
        spark, [raydium_ticks("p", T1, (0, [raydium_slot(0, 1, 1)])), truncated_row]
    ) == [(0, 1)]


def test_pool_missing_from_latest_snapshot_is_excluded(spark):
    pools = [orca_pool("gone", T1), orca_pool("p", f"{T1}.000001")]
    metadata_df = ModelTables(InMemoryRawTables(spark, orca_pools_raw=pools))[
        "orca_pools_metadata"
    ]
    assert collect_sorted_tuples(metadata_df, "pool_address") == [("p",)]


def test_sums_are_exact_to_38_digits_across_tick_blocks(spark):
    net_by_tick = {
        -500_000: "abc",
        -400_000: 10**38 - 2,
        0: 1,
        100_000: None,
        400_000: 1 - 10**38,
    }
    slots = [raydium_slot(tick, net, 1) for tick, net in net_by_tick.items()]
    expected_sums = [None, 10**38 - 2, 10**38 - 1, 10**38 - 1, 0]
    assert raydium_curve(spark, [raydium_ticks("p", T1, (0, slots))]) == list(
        zip(net_by_tick, expected_sums)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("second_tick", [1, 400_000])
def test_sum_exceeding_38_digits_raises_overflow(spark, settings, ansi, second_tick):
    settings({"spark.sql.ansi.enabled": ansi})
    slots = [raydium_slot(0, 10**38 - 1), raydium_slot(second_tick, 1)]
    models = ModelTables(
        InMemoryRawTables(spark, raydium_ticks_raw=[raydium_ticks("p", T1, (0, slots))])
    )
    with pytest.raises(PySparkException, match="(?i)overflow|out_of_range"):
        models["raydium_pools_liquidity_distribution"].collect()


@pytest.mark.parametrize(("compat", "tick"), [(False, -5), (True, 4294967291)])
def test_negative_current_tick_wraps_only_in_compat_mode(spark, compat, tick):
    raw = InMemoryRawTables(
        spark, raydium_pools_raw=[raydium_pool("p", T1, tickCurrent=-5)]
    )
    assert collect_sorted_tuples(
        raydium.pool_metadata(raw["raydium_pools_raw"], compat), "tick_current"
    ) == [(tick,)]


def test_pretty_printed_tick_json_produces_same_curve(spark):
    row = orca_ticks("p", T1, ORCA_ARRAY)
    indented_row = row | {"tick_arrays": json.dumps(row["tick_arrays"], indent=2)}
    assert orca_curve(spark, [indented_row], [orca_pool("p", T1)]) == EXPECTED_CURVE


@pytest.mark.parametrize(
    "name", [name for name in MODELS if name.startswith(("stg_", "int_"))]
)
def test_typed_and_json_inputs_produce_same_rows(spark, rough_dir, name):
    json_tables = ParquetTableSource(spark, rough_dir)
    typed_tables = {
        table: parse_json_columns(json_tables[table], RAW_TABLES[table].schema)
        for table in MODELS[name].inputs
    }
    assert_same_rows(
        collect_dicts(ModelTables(typed_tables)[name]),
        collect_dicts(ModelTables(json_tables)[name]),
    )


@pytest.mark.parametrize(
    "model", [raydium.staged_tick_arrays, raydium.active_liquidity]
)
def test_raydium_models_accept_tick_arrays_as_typed_map(spark, model):
    raw = InMemoryRawTables(
        spark, raydium_ticks_raw=[raydium_ticks("p", T1, RAYDIUM_ARRAY)]
    )
    json_df = raw["raydium_ticks_raw"]
    typed_df = json_df.withColumn(
        "tickArrays", F.from_json("tickArrays", RAYDIUM_TICK_ARRAYS_DDL)
    )
    assert (
        collect_sorted_tuples(model(typed_df))
        == collect_sorted_tuples(model(json_df))
        != []
    )
