"""Tests for account lookup and decoding against a pure Python reference decoder."""

import pytest

from poolscope.operators import accounts
from poolscope.plans import queries
from poolscope.sources.layouts import LAYOUTS
from poolscope.sources.store import Store
from poolscope.sources.tables import ParquetTableSource
from poolscope.venues import TRACKED_MINT, TIMESTAMP_COL
from tests.support.account_bytes import (
    ORCA_PROGRAM,
    ACCOUNT_OWNERS,
    RAYDIUM_PROGRAM,
    ACCOUNT_SIZES,
    decode_valid_accounts,
    decode_pubkey,
)
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)


def test_layout_sizes_match_account_sizes():
    assert {layout.name: layout.size for layout in LAYOUTS} == ACCOUNT_SIZES


@pytest.mark.parametrize("layout", LAYOUTS, ids=lambda layout: layout.name)
def test_decoded_fields_match_reference_decoder(spark, tables_dir, layout):
    expected = [
        {
            layout.address_column: row["address"],
            TIMESTAMP_COL: row[TIMESTAMP_COL],
            **row["fields"],
        }
        for row in decode_valid_accounts(
            read_table_rows(tables_dir, "accounts"), layout.name
        )
    ]
    decoded_df = accounts.decode_accounts(
        ParquetTableSource(spark, tables_dir)["accounts"], layout
    )
    assert decoded_df.columns == list(expected[0])
    assert_same_rows(collect_dicts(decoded_df), expected)


def test_pool_lookup_matches_on_size_and_mint_offset_only(spark, tables_dir):
    pool_layouts = {
        (ORCA_PROGRAM, 653): ("orca", 101, 181),
        (RAYDIUM_PROGRAM, 1544): ("raydium", 73, 105),
    }
    expected = set()
    for row in read_table_rows(tables_dir, "accounts"):
        if layout := pool_layouts.get((row["owner"], len(row["data"] or b""))):
            on_a, on_b = (
                row["data"][offset : offset + 32] == decode_pubkey(TRACKED_MINT)
                for offset in layout[1:]
            )
            if on_a or on_b:
                side = "both" if on_a and on_b else "a" if on_a else "b"
                expected.add((row["address"], row[TIMESTAMP_COL], layout[0], side))
    assert collect_sorted_tuples(queries.pools_for_token(spark, tables_dir)) == sorted(
        expected
    )
    assert collect_sorted_tuples(
        queries.lookup_accounts(spark, tables_dir).drop("owner", "data")
    ) == sorted(expected)

    expected_side_a = sorted(
        row[:2] for row in expected if row[2] == "orca" and row[3] != "b"
    )
    assert (
        collect_sorted_tuples(
            queries.scan_program_accounts(spark, tables_dir), "address", TIMESTAMP_COL
        )
        == expected_side_a
    )


def test_child_accounts_join_to_pools_or_are_reported_as_orphans(spark, rough_dir):
    rows = read_table_rows(rough_dir, "accounts")
    children = []
    orphans = []
    for venue, pool_kind in (("orca", "Whirlpool"), ("raydium", "PoolState")):
        is_tracked = {
            (pool["address"], pool[TIMESTAMP_COL]): TRACKED_MINT
            in pool["fields"].values()
            for pool in decode_valid_accounts(rows, pool_kind)
            if len(pool["data"]) == ACCOUNT_SIZES[pool_kind]
        }
        for kind in (
            kind
            for kind in ACCOUNT_SIZES
            if ACCOUNT_OWNERS[kind] == ACCOUNT_OWNERS[pool_kind]
        ):
            for row in decode_valid_accounts(rows, kind):
                pool = row["fields"].get("whirlpool") or row["fields"].get("poolId")
                if pool and (
                    "Position" not in kind or len(row["data"]) == ACCOUNT_SIZES[kind]
                ):
                    target_rows = {True: children, False: [], None: orphans}[
                        is_tracked.get((pool, row[TIMESTAMP_COL]))
                    ]
                    target_rows.append(
                        (venue, pool, row[TIMESTAMP_COL], kind, row["address"])
                    )
    assert (
        collect_sorted_tuples(queries.pool_children(spark, rough_dir))
        == sorted(children)
        != []
    )
    assert (
        collect_sorted_tuples(queries.orphan_accounts(spark, rough_dir))
        == sorted(orphans)
        != []
    )


def test_rejects_invalid_token_pubkey(spark, rough_dir):
    with pytest.raises(ValueError, match="base58"):
        queries.pools_for_token(spark, rough_dir, token="not a key")


def test_rejected_accounts_are_quarantined_with_raw_data(spark, rough_dir, tmp_path):
    rejected_df = queries.reject_accounts(spark, rough_dir, str(tmp_path))
    source_data = {
        (row["address"], row[TIMESTAMP_COL]): row["data"]
        for row in read_table_rows(rough_dir, "accounts")
    }
    stored_rows = collect_dicts(Store(spark, tmp_path).current("rejected_accounts"))
    assert all(
        row["data"] == source_data[row["address"], row[TIMESTAMP_COL]]
        for row in stored_rows
    )
    assert {row["reason"] for row in stored_rows} == {
        "unknown_program",
        "no_tag",
        "unknown_type",
        "truncated",
    }

    valid_keys = collect_sorted_tuples(
        queries.classify_accounts(spark, rough_dir), "address", TIMESTAMP_COL
    )
    assert sorted(
        valid_keys + collect_sorted_tuples(rejected_df, "address", TIMESTAMP_COL)
    ) == sorted(source_data)


def test_session_config_overrides_program_id(spark, rough_dir, settings):
    settings({"spark.poolscope.program.orca": ORCA_PROGRAM.upper()})
    orca_df = queries.classify_accounts(spark, rough_dir).filter(
        "program = 'whirlpool'"
    )
    owners = {
        (row["address"], row[TIMESTAMP_COL]): row["owner"]
        for row in read_table_rows(rough_dir, "accounts")
    }
    assert {
        owners[key] for key in collect_sorted_tuples(orca_df, "address", TIMESTAMP_COL)
    } == {ORCA_PROGRAM.upper()}
