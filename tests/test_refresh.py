"""Tests for data quality checks, downstream gating and atomic publishing of models."""

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from poolscope.models import published, queries, refresh
from poolscope.models.catalog import MODELS, STAGING, ModelTables
from poolscope.models.integer_text import BAD_VALUES, check_integer_text
from poolscope.models.rules import NOT_NULL, UNIQUE
from poolscope.sources.expiry import superseded_paths
from poolscope.sources.schemas import RAW_TABLES
from poolscope.sources.store import Store
from poolscope.sources.tables import ParquetTableSource
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.records import (
    T1,
    T2,
    InMemoryRawTables,
    orca_pool,
    orca_slot,
    orca_ticks,
    raydium_pool,
    raydium_slot,
    raydium_ticks,
)
from tests.support.rough_tables import write_table

CLEAN_TABLES = {
    "orca_pools_raw": [orca_pool("o", T1)],
    "orca_ticks_raw": [orca_ticks("o", T1, (0, [orca_slot(5, 5), orca_slot(-5, 5)]))],
    "raydium_pools_raw": [raydium_pool("r", T1)],
    "raydium_ticks_raw": [raydium_ticks("r", T1, (0, [raydium_slot(0, 1, 1)]))],
}


def test_all_rules_are_declared():
    with_timestamp = {
        "orca_pools_raw": "whirlpool",
        "raydium_pools_raw": "timestamp",
        "raydium_ticks_raw": "pool",
        "raydium_pools_positions_raw": "poolId",
        "raydium_personal_position_raw": "nftMint poolId",
        "stg_orca_pools_raw": """pool_address whirlpools_config token_mint_a token_mint_b
            token_vault_a token_vault_b""",
        "stg_raydium_pools_raw": """pool_address program space amm_config owner token_mint_0
            token_mint_1 token_vault_0 token_vault_1 mint_decimals_0 mint_decimals_1 pool_name
            pool_type""",
        "orca_pools_metadata": """pool_address token_mint_a token_mint_b token_a_amount
            token_b_amount tick_spacing sqrt_price liquidity tick_current_index fee_rate
            protocol_fee_rate""",
        "raydium_pools_metadata": """pool_address token_mint_0 token_mint_1 mint_decimals_0
            mint_decimals_1 token_vault_0_amount token_vault_1_amount token_vault_0_balance
            token_vault_1_balance liquidity sqrt_price_x64 tick_current tick_spacing""",
    }
    without_timestamp = {
        "orca_pools_tokens_amount": """pool_address token_mint_a token_mint_b token_a_amount
            token_b_amount""",
        "raydium_pools_tokens_amount": """pool_address token_a_mint token_b_mint token_a_balance
            token_b_balance""",
        "orca_pools_liquidity_distribution": "pool tick_index active_liquidity",
        "raydium_pools_liquidity_distribution": "poolId tick_index active_liquidity",
    }
    expected = {
        name: f"{columns} extraction_timestamp"
        for name, columns in with_timestamp.items()
    }
    expected |= without_timestamp
    assert NOT_NULL == {
        name: tuple(columns.split()) for name, columns in expected.items()
    }
    assert sum(map(len, NOT_NULL.values())) == 74
    marts = [
        name for name in expected if name.endswith(("_metadata", "_tokens_amount"))
    ]
    assert UNIQUE == dict.fromkeys(marts, "pool_address")


def test_new_session_opens_published_models_by_name(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    target_dir = str(tmp_path / "marts")
    dirty_tables = CLEAN_TABLES | {
        "orca_pools_raw": [orca_pool("o", T1, whirlpools_config=None)]
    }
    for name in RAW_TABLES:
        write_table(raw_dir, name, dirty_tables.get(name, []), part="1")
    catalog_df = queries.open_published_models(spark, raw_dir, target_dir)
    catalog = {row[:2]: row[2:] for row in collect_sorted_tuples(catalog_df)}
    assert catalog["stg_orca_pools_raw", "whirlpools_config"] == (
        "view",
        "failed",
        1,
        1,
    )
    assert catalog["stg_orca_pools_position", "pubkey"] == ("view", "passed", 0, 0)
    assert catalog["raydium_pools_liquidity_distribution", "poolId"] == (
        "table",
        "passed",
        1,
        0,
    )
    assert len({model for model, _ in catalog}) == 12

    write_table(raw_dir, "raydium_pools_raw", [raydium_pool("later", T2)], part="2")
    new_session = spark.newSession()
    published.open_models(new_session, raw_dir, target_dir)
    counts = [
        new_session.table(n).count()
        for n in ("stg_raydium_pools_raw", "raydium_pools_metadata")
    ]
    assert counts == [2, 1] and Store(spark, target_dir).next_number() == 1


def test_null_and_row_counts_match_collected_rows(spark, rough_dir):
    tables = ModelTables(ParquetTableSource(spark, rough_dir))
    rows = {name: collect_dicts(tables[name]) for name in {*NOT_NULL, *MODELS}}
    null_checks = sorted(
        (
            name,
            column,
            count := sum(row[column] is None for row in rows[name]),
            count == 0,
        )
        for name, columns in NOT_NULL.items()
        for column in columns
    )
    assert (
        collect_sorted_tuples(queries.check_not_null(spark, rough_dir)) == null_checks
    )
    row_counts = sorted((name, len(rows[name])) for name in MODELS)
    assert (
        collect_sorted_tuples(queries.table_row_counts(spark, rough_dir)) == row_counts
    )

    failures = [name for name, _, _, passed in null_checks if not passed]
    failures += [
        n
        for n, key in UNIQUE.items()
        if len({row[key] for row in rows[n]}) < len(rows[n])
    ]
    expected_report = [
        (name, "failed" if name in failures else "passed", count, failures.count(name))
        for name, count in row_counts
    ]
    assert (
        collect_sorted_tuples(queries.refresh_marts(spark, rough_dir))
        == expected_report
    )


def test_failed_rule_skips_only_downstream_models(spark, tmp_path):
    store = Store(spark, tmp_path)
    assert set(
        collect_sorted_tuples(
            refresh.refresh_marts(InMemoryRawTables(spark, **CLEAN_TABLES), store),
            "status",
        )
    ) == {("passed",)}
    assert all(spark.catalog.tableExists(name) for name in STAGING)

    dirty_tables = CLEAN_TABLES | {
        "orca_pools_raw": [orca_pool("new", T2, whirlpools_config=None)],
        "raydium_pools_raw": [raydium_pool("twice", T2, reserves=(2**63, 1))] * 2,
    }
    report = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            refresh.refresh_marts(InMemoryRawTables(spark, **dirty_tables), store)
        )
    }
    skipped = {name for name, row in report.items() if row == ("skipped", None, None)}
    assert skipped == {
        name for name in MODELS if "orca" in name and name not in STAGING
    }
    assert report["stg_orca_pools_raw"] == ("failed", 1, 1)
    assert report["int_raydium_pool_metadata"] == ("passed", 2, 0)
    assert report["raydium_pools_metadata"] == ("failed", 2, 2)

    assert collect_sorted_tuples(
        store.current("orca_pools_metadata"), "pool_address"
    ) == [("o",)]
    assert (
        collect_sorted_tuples(store.current("raydium_pools_metadata"), "pool_address")
        == [("twice",)] * 2
    )
    superseded = [
        superseded_paths(store, f"{venue}_pools_metadata")
        for venue in ("orca", "raydium")
    ]
    assert list(map(len, superseded)) == [0, 1]
    status_counts_df = store.current(refresh.CHECK_REPORT).groupBy("status").count()
    assert collect_sorted_tuples(status_counts_df) == [
        ("failed", 4),
        ("passed", 52),
        ("skipped", 22),
    ]
    oversized_values = collect_sorted_tuples(
        store.current(refresh.OVERSIZE_REPORT), "pool", "field", "value"
    )
    assert oversized_values == [("twice", "token_vault_0_balance", str(2**63))] * 2


def test_failed_raw_table_rule_also_skips_staging(spark, tmp_path):
    dirty_tables = CLEAN_TABLES | {
        "raydium_pools_raw": [raydium_pool("r", T1) | {"timestamp": None}]
    }
    report_df = refresh.refresh_marts(
        InMemoryRawTables(spark, **dirty_tables), Store(spark, tmp_path)
    )
    assert collect_sorted_tuples(
        report_df.filter("status != 'passed'"), "model", "status"
    ) == [
        ("int_raydium_pool_metadata", "skipped"),
        ("raydium_pools_metadata", "skipped"),
        ("raydium_pools_tokens_amount", "skipped"),
        ("stg_raydium_pools_raw", "skipped"),
    ]


def test_aborted_refresh_preserves_previous_tables(spark, tmp_path):
    store = Store(spark, tmp_path)
    model_names = [
        "int_raydium_active_liquidity",
        "raydium_pools_liquidity_distribution",
    ]
    refresh.refresh_marts(InMemoryRawTables(spark, **CLEAN_TABLES), store, model_names)
    overflow_row = raydium_ticks(
        "huge", T2, (0, [raydium_slot(tick, "9" * 38) for tick in (0, 8)])
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        refresh.refresh_marts(
            InMemoryRawTables(spark, raydium_ticks_raw=[overflow_row]),
            store,
            model_names,
        )
    assert [
        collect_sorted_tuples(store.current(name), "poolId") for name in model_names
    ] == [[("r",)], [("r",)]]


def test_orca_distribution_is_stored_in_tick_order(
    spark, sample_dir, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    queries.orca_pools_liquidity_distribution(spark, sample_dir, str(tmp_path))
    files = sorted(tmp_path.glob("orca_pools_liquidity_distribution/*/part-*"))
    ticks = [
        tick for path in files for tick in pq.read_table(path)["tick_index"].to_pylist()
    ]
    non_null_ticks = [tick for tick in ticks if tick is not None]
    assert len(files) > 1 and non_null_ticks == sorted(non_null_ticks)


def test_unknown_models_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="no such models"):
        refresh.refresh_marts(
            InMemoryRawTables(spark), Store(spark, tmp_path), ["orca_pools"]
        )


def test_invalid_integer_strings_are_stored_with_pool_address(spark, tmp_path):
    ticks = [
        orca_ticks(
            "o", T1, (0, [orca_slot("1e3", 10**38), orca_slot(), orca_slot(None, 1)])
        )
    ]
    raw = InMemoryRawTables(spark, orca_ticks_raw=ticks)
    store = Store(spark, tmp_path)
    counts_df = (
        check_integer_text(raw, store)
        .filter("table_name = 'orca_ticks_raw'")
        .drop("table_name")
    )
    assert collect_sorted_tuples(counts_df) == [
        ("liquidity_gross", 2, 0, 0, 1),
        ("liquidity_net", 1, 1, 1, 0),
    ]
    invalid_values = collect_sorted_tuples(
        store.current(BAD_VALUES), "verdict", "pool", "value"
    )
    assert invalid_values == [("malformed", "o", "1e3"), ("too_wide", "o", str(10**38))]

    refresh.refresh_marts(raw, store, ["int_orca_active_liquidity"])
    assert collect_sorted_tuples(store.current(refresh.OVERSIZE_REPORT), "value") == [
        (str(10**38),)
    ]
