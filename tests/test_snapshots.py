"""Tests for the pipeline from account dumps through snapshot files to the marts."""

import json
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from poolscope.plans import queries
from poolscope.plans.snapshot import TokenSnapshot, run_snapshot
from poolscope.sources import schemas
from poolscope.sources.store import Store
from poolscope.sources.tables import RawHistory, ParquetTableSource
from poolscope.streaming.service import HourlyService
from poolscope.venues import ORCA, RAYDIUM, TRACKED_MINT, TIMESTAMP_COL
from tests.support import brute_force
from tests.support.account_bytes import make_account, made_up_key, make_token_account
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.records import T1, T2
from tests.support.rough_tables import write_table

POOL, VAULT, OTHER_MINT = map(made_up_key, ("pool", "vault", "other mint"))


def collect_typed_rows(df) -> list[dict]:
    rows = collect_dicts(df)
    if "tickArrays" in df.columns:
        rows = [row | {"tickArrays": json.loads(row["tickArrays"])} for row in rows]
    return rows


def write_dumps(folder: Path, accounts: list[dict], vault_times=(T1, T2)) -> str:
    write_table(folder, "accounts", accounts)
    write_table(
        folder,
        "token_accounts",
        [make_token_account(VAULT, time) for time in vault_times],
    )
    return str(folder)


def orca_pool(time: str) -> dict:
    mints = {"tokenMintA": TRACKED_MINT, "tokenMintB": OTHER_MINT}
    return make_account(
        "Whirlpool", POOL, time, **mints, tokenVaultA=VAULT, tokenVaultB=VAULT
    )


def raydium_pool(time: str) -> dict:
    state = {"tokenMint0": TRACKED_MINT, "tickSpacing": 1}
    return make_account(
        "PoolState", POOL, time, **state, tokenVault0=VAULT, tokenVault1=VAULT
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.snapshot_orca_pools, schemas.ORCA_POOLS),
        (queries.snapshot_orca_ticks, schemas.ORCA_TICKS),
        (queries.snapshot_orca_positions, schemas.ORCA_POSITIONS),
        (queries.snapshot_raydium_pools, schemas.RAYDIUM_POOLS),
        (queries.snapshot_raydium_ticks, schemas.RAYDIUM_TICKS),
        (
            queries.snapshot_raydium_protocol_positions,
            schemas.RAYDIUM_PROTOCOL_POSITIONS,
        ),
        (queries.snapshot_raydium_personal_positions, schemas.RAYDIUM_POSITIONS),
    ],
)
def test_records_match_brute_force(spark, rough_dir, query, table):
    records_df = query(spark, rough_dir)
    assert records_df.schema.simpleString() == table.schema.simpleString()
    assert_same_rows(
        collect_typed_rows(records_df),
        brute_force.build_raw_tables(rough_dir)[table.name],
    )


def test_vault_balances_match_pool_records(spark, rough_dir):
    tables = brute_force.build_raw_tables(rough_dir)
    balances_df = queries.attach_vaults(spark, rough_dir)
    assert balances_df.filter("venue = 'orca'").count() == len(tables["orca_pools_raw"])
    expected = [
        (
            row["pool"]["address"],
            row[TIMESTAMP_COL],
            row["tokenVault0"]["balance"],
            row["tokenVault1"]["amount"],
        )
        for row in tables["raydium_pools_raw"]
    ]
    raydium_df = balances_df.filter("venue = 'raydium'")
    assert collect_sorted_tuples(
        raydium_df, "pool", TIMESTAMP_COL, "base_units_a", "whole_tokens_b"
    ) == sorted(expected)


def test_resolved_tick_arrays_and_bitmap_extensions_match_records(spark, rough_dir):
    tables = brute_force.build_raw_tables(rough_dir)
    expected_arrays = [
        (
            row["pool"],
            row[TIMESTAMP_COL],
            address,
            tick_array["parsed"]["data"]["startTickIndex"],
        )
        for row in tables["raydium_ticks_raw"]
        for address, tick_array in row["tickArrays"].items()
    ]
    extensions = {
        (row["pool"]["address"], row[TIMESTAMP_COL]): row["extension"]
        for row in tables["raydium_pools_raw"]
    }
    resolved = collect_sorted_tuples(queries.resolve_tick_arrays(spark, rough_dir))
    assert [row for row in resolved if row[:2] in extensions] == sorted(expected_arrays)
    attached = collect_dicts(queries.attach_bitmap_extension(spark, rough_dir))
    actual = {(row["pool"], row[TIMESTAMP_COL]): row["extension"] for row in attached}
    assert (
        len(actual) == len(attached)
        and {key: actual[key] for key in extensions} == extensions
    )


def test_end_to_end_pipeline_preserves_all_records(spark, tables_dir, tmp_path):
    expected = brute_force.build_raw_tables(tables_dir)
    curves_df = queries.accounts_to_marts(spark, tables_dir, str(tmp_path))
    assert_same_rows(collect_dicts(curves_df), brute_force.current_curves(expected))
    history = RawHistory(spark, tmp_path / "history")
    for name in schemas.RAW_TABLES:
        assert_same_rows(collect_typed_rows(history[name]), expected[name])
    marts = Store(spark, tmp_path / "marts")
    assert marts.current("model_report").count() == 17
    assert marts.current("check_report").filter("status != 'skipped'").count() == 78
    assert marts.versions("int_orca_active_liquidity") and marts.versions(
        "oversize_report"
    )


def test_dump_with_late_arriving_vaults_is_recovered_without_duplicates(
    spark, tmp_path
):
    target = str(tmp_path / "cycle")
    history = RawHistory(spark, tmp_path / "cycle/history")
    position = make_account("PersonalPositionState", "p", T1, poolId=POOL)
    accounts = [orca_pool(T1), raydium_pool(T1), position]
    for name, vault_times, pool_count in (("early", [], 0), ("complete", [T1], 1)):
        dumps_dir = write_dumps(tmp_path / name, accounts, vault_times)
        queries.accounts_to_marts(spark, dumps_dir, target)
        tables = (
            "orca_pools_raw",
            "raydium_pools_raw",
            "raydium_personal_position_raw",
        )
        assert [history[table].count() for table in tables] == [
            pool_count,
            pool_count,
            1,
        ]
    marts = Store(spark, f"{target}/marts")
    row_counts = dict(
        collect_sorted_tuples(marts.current("model_report"), "model", "row_count")
    )
    assert (
        row_counts["stg_raydium_personal_positions_raw"]
        == row_counts["orca_pools_metadata"]
        == 1
    )
    assert history["snapshot_arrivals"].count() == 2


def test_service_resumes_after_failure_between_load_and_refresh(
    spark, tmp_path, monkeypatch
):
    orphan_position = make_account("Position", "p", T1, whirlpool=POOL)
    write_table(
        tmp_path,
        "accounts",
        [orphan_position, raydium_pool(T1), raydium_pool(T2)],
        part="1",
    )
    write_table(
        tmp_path,
        "token_accounts",
        [make_token_account(VAULT, time) for time in (T1, T2)],
    )
    service = HourlyService(
        spark, str(tmp_path / "service"), ParquetTableSource(spark, tmp_path)
    )
    streams = ParquetTableSource(spark, tmp_path, streaming=True)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(service.gate, "_build", lambda *_: 1 / 0)
        service.catch_up(streams)
    service.catch_up(streams)

    log = {row["table_name"]: row for row in collect_dicts(service.result())}
    assert (
        service.result().count() == 24
        and sum(row["checks"] for row in log.values()) == 78
    )
    assert {str(row["raydium_snapshot"]) for row in log.values()} == {T1}
    assert (
        log["orca_pools_raw"]["row_count"],
        log["raydium_pools_raw"]["row_count"],
    ) == (0, 1)
    assert service.history["snapshot_arrivals"].count() == 3


def test_service_runs_venues_concurrently_and_emits_arrivals_in_order(
    spark, tmp_path, monkeypatch
):
    write_table(tmp_path, "accounts", [raydium_pool(T1), orca_pool(T2)], part="1")
    write_table(
        tmp_path,
        "token_accounts",
        [make_token_account(VAULT, time) for time in (T1, T2)],
    )
    service = HourlyService(
        spark, str(tmp_path / "service"), ParquetTableSource(spark, tmp_path)
    )
    streams = ParquetTableSource(spark, tmp_path, streaming=True)
    orca_written = Event()
    injected_failures = [OSError("made-up failure")]

    def run_with_raydium_delay(dump, venue, *args, await_turn):
        def signal_and_wait():
            orca_written.set()
            await_turn()

        if venue == ORCA:
            return run_snapshot(dump, venue, *args, await_turn=signal_and_wait)
        assert orca_written.wait(timeout=300)
        orca_written.clear()
        if injected_failures:
            raise injected_failures.pop()
        return run_snapshot(dump, venue, *args, await_turn=await_turn)

    monkeypatch.setattr(
        "poolscope.streaming.service.run_snapshot", run_with_raydium_delay
    )
    monkeypatch.setattr(service.gate, "process", lambda *_: None)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        service.catch_up(streams)
    assert service.landing.current_runs().isEmpty()

    service.catch_up(streams)
    arrivals = (
        service.history["snapshot_arrivals"].orderBy("arrived_at", "event_id").collect()
    )
    assert [(row.venue, row[TIMESTAMP_COL]) for row in arrivals] == [
        (RAYDIUM, T1),
        (ORCA, T2),
    ]
    assert service.history.next_number() == 1


def test_pipeline_rerun_loads_only_new_dumps(spark, tmp_path):
    target = str(tmp_path / "cycle")
    queries.accounts_to_marts(
        spark, write_dumps(tmp_path / "first", [orca_pool(T1)]), target
    )
    all_dumps_dir = write_dumps(tmp_path / "second", [orca_pool(T1), orca_pool(T2)])
    queries.accounts_to_marts(spark, all_dumps_dir, target)
    assert collect_sorted_tuples(
        RawHistory(spark, f"{target}/history")["orca_pools_raw"], TIMESTAMP_COL
    ) == [(T1,), (T2,)]
    assert (
        len(list(Path(target).glob("landing/orca/pool/token=*/stamp=*/attempt=*"))) == 2
    )


@pytest.mark.parametrize(("compat", "kept"), [(False, ["far"]), (True, [])])
def test_tick_arrays_outside_main_bitmap_are_kept_unless_compat(
    spark, tmp_path, compat, kept
):
    tick_arrays = [
        make_account("TickArrayState", name, T1, poolId=POOL, startTickIndex=start)
        for name, start in (("far", -30780), ("unflagged", -30720))
    ]
    dumps = ParquetTableSource(
        spark, write_dumps(tmp_path, [raydium_pool(T1), *tick_arrays])
    )
    snapshot = TokenSnapshot(
        dumps, TRACKED_MINT, [schemas.RAYDIUM_TICKS], compat=compat
    )
    assert collect_sorted_tuples(
        snapshot.records(schemas.RAYDIUM_TICKS).select(F.map_keys("tickArrays"))
    ) == [(kept,)]
