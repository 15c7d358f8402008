"""Decode, snapshot and load jobs, each a function of a Spark session and an input path.

Jobs write under ``target``, which defaults to a new folder in the session's shared working
directory, and return the output read back from there.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.functions.json_text import serialize_json_columns, parse_json_columns
from poolscope.functions.numbers import whole_tokens
from poolscope.operators import accounts, assembly
from poolscope.plans import cycles, drift, maintenance, manifest, retention, snapshot
from poolscope.runtime import union_by_venue, materialize, union_all, new_work_folder
from poolscope.sources import folders, layouts, schemas
from poolscope.sources.store import open_store
from poolscope.sources.tables import RawHistory, ParquetTableSource, open_tables
from poolscope.venues import (
    ORCA,
    RAYDIUM,
    TIMESTAMP_COL,
    VENUES,
    get_venue_programs,
    get_tracked_token,
)


def _read_accounts(spark: SparkSession, source: str) -> DataFrame:
    return ParquetTableSource(spark, source)["accounts"]


def _decode(
    spark: SparkSession, source: str, layout: layouts.AccountLayout
) -> DataFrame:
    return accounts.decode_accounts(
        _read_accounts(spark, source), layout, get_venue_programs(spark)
    )


def _select_token_pools(
    spark: SparkSession, source: str, token: str | None, venue: str
) -> DataFrame:
    token = token or get_tracked_token(spark)
    programs = get_venue_programs(spark)
    return materialize(
        assembly.select_pools(_read_accounts(spark, source), venue, token, programs),
        "pools",
    )


def _read_pool_children(
    spark: SparkSession,
    source: str,
    pools: DataFrame,
    kinds: list[layouts.AccountLayout],
) -> DataFrame:
    return assembly.pool_children(
        _read_accounts(spark, source), pools, kinds, get_venue_programs(spark)
    )


def _write_snapshot_table(
    spark: SparkSession,
    source: str,
    target: str | None,
    token: str | None,
    table: schemas.RawTable,
) -> DataFrame:
    dumps = ParquetTableSource(spark, source)
    programs = get_venue_programs(spark)
    token_snapshot = snapshot.TokenSnapshot(
        dumps, token or get_tracked_token(spark), [table], programs
    )
    with open_store(spark, target, "records").writing() as version:
        return version.write(
            table.name,
            serialize_json_columns(token_snapshot.records(table), table.schema),
            [TIMESTAMP_COL],
        )


def scan_program_accounts(
    spark: SparkSession, source: str, token: str | None = None
) -> DataFrame:
    """Return the raw data of pool-sized Orca accounts with the token at the mint A offset."""
    pool_layout = layouts.ORCA_POOL
    return accounts.scan_program_accounts(
        _read_accounts(spark, source),
        get_venue_programs(spark)[ORCA],
        pool_layout.size,
        pool_layout.offset("tokenMintA"),
        token or get_tracked_token(spark),
    )


def pools_for_token(
    spark: SparkSession, source: str, token: str | None = None
) -> DataFrame:
    """Return the pools on both venues that trade the token, with its side of the pair."""
    token = token or get_tracked_token(spark)
    return accounts.pools_for_token(
        _read_accounts(spark, source), token, get_venue_programs(spark)
    )


def lookup_accounts(
    spark: SparkSession, source: str, token: str | None = None
) -> DataFrame:
    """Look up the owner and raw data of each account returned by ``pools_for_token``."""
    pools = pools_for_token(spark, source, token)
    return accounts.lookup_accounts(pools, _read_accounts(spark, source)).distinct()


def pool_children(
    spark: SparkSession, source: str, token: str | None = None
) -> DataFrame:
    """Return the positions, tick arrays and extensions of each of the token's pools."""

    def read_venue_children(venue: str) -> DataFrame:
        pools = _select_token_pools(spark, source, token, venue)
        return _read_pool_children(spark, source, pools, assembly.child_kinds(venue))

    return union_by_venue(read_venue_children).drop("data")


def attach_vaults(
    spark: SparkSession, source: str, token: str | None = None
) -> DataFrame:
    """Return per-dump vault balances of the token's pools, in base units and exact token units."""
    token_accounts = ParquetTableSource(spark, source)["token_accounts"]
    pools = union_by_venue(
        lambda venue: _select_token_pools(spark, source, token, venue)
    )
    balance_cols = []
    for side in "ab":
        vault = F.col(f"vault_{side}")
        balance_cols += [
            vault["mint"].alias(f"mint_{side}"),
            vault["amount"].alias(f"base_units_{side}"),
            whole_tokens(vault["amount"], vault["decimals"]).alias(
                f"whole_tokens_{side}"
            ),
        ]
    return assembly.attach_vaults(pools, token_accounts).select(
        "venue", "pool", TIMESTAMP_COL, *balance_cols
    )


def resolve_tick_arrays(
    spark: SparkSession, source: str, token: str | None = None
) -> DataFrame:
    """Return the token's active Raydium tick arrays: flagged, or beyond the main bitmap's range."""
    pools = _select_token_pools(spark, source, token, RAYDIUM)
    layout = layouts.RAYDIUM_TICK_ARRAY
    active_arrays = assembly.resolve_tick_arrays(
        _read_pool_children(spark, source, pools, [layout]), pools
    )
    return accounts.decode_fields(
        active_arrays, layout, ["pool", TIMESTAMP_COL, "address"], ["startTickIndex"]
    )


def attach_bitmap_extension(
    spark: SparkSession, source: str, token: str | None = None
) -> DataFrame:
    """Return the token's Raydium pools with their decoded bitmap extension, null if missing."""
    pools = _select_token_pools(spark, source, token, RAYDIUM)
    extensions = _read_pool_children(
        spark, source, pools, [layouts.RAYDIUM_BITMAP_EXTENSION]
    )
    return assembly.attach_bitmap_extension(
        pools.select("pool", TIMESTAMP_COL), extensions
    )


def orphan_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Return the positions, tick arrays and extensions whose pool is missing from their dump."""
    accounts_df = _read_accounts(spark, source)
    programs = get_venue_programs(spark)
    return union_by_venue(
        lambda venue: assembly.orphan_accounts(accounts_df, venue, programs)
    )


def classify_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Return the type, program and size of every decodable account."""
    return accounts.classify_accounts(
        _read_accounts(spark, source), get_venue_programs(spark)
    )


def reject_accounts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine undecodable accounts with their raw data and return the rejection reasons."""
    rejects = accounts.reject_accounts(
        _read_accounts(spark, source), get_venue_programs(spark)
    )
    with open_store(spark, target, "rejects").writing() as version:
        return version.write("rejected_accounts", rejects).drop("data")


def decode_orca_pools(spark: SparkSession, source: str) -> DataFrame:
    """Decode Orca pool accounts: configuration, price, liquidity, fees, mints and rewards."""
    return _decode(spark, source, layouts.ORCA_POOL)


def decode_orca_positions(spark: SparkSession, source: str) -> DataFrame:
    """Decode Orca position accounts: pool, range, liquidity, checkpoints and amounts owed."""
    return _decode(spark, source, layouts.ORCA_POSITION)


def decode_orca_tick_arrays(spark: SparkSession, source: str) -> DataFrame:
    """Decode Orca tick array accounts, each with 88 slots."""
    return _decode(spark, source, layouts.ORCA_TICK_ARRAY)


def decode_orca_position_bundles(spark: SparkSession, source: str) -> DataFrame:
    """Decode Orca position bundle accounts: mint and bitmap of occupied slots."""
    return _decode(spark, source, layouts.ORCA_POSITION_BUNDLE)


def decode_raydium_pools(spark: SparkSession, source: str) -> DataFrame:
    """Decode Raydium pool accounts, including swap totals, rewards and the tick array bitmap."""
    return _decode(spark, source, layouts.RAYDIUM_POOL)


def decode_raydium_personal_positions(spark: SparkSession, source: str) -> DataFrame:
    """Decode Raydium personal position accounts: mint, pool, range, liquidity and fees."""
    return _decode(spark, source, layouts.RAYDIUM_PERSONAL_POSITION)


def decode_raydium_protocol_positions(spark: SparkSession, source: str) -> DataFrame:
    """Decode Raydium protocol position accounts, which hold the venue's totals per tick range."""
    return _decode(spark, source, layouts.RAYDIUM_PROTOCOL_POSITION)


def decode_raydium_tick_arrays(spark: SparkSession, source: str) -> DataFrame:
    """Decode Raydium tick array accounts, each with 60 slots."""
    return _decode(spark, source, layouts.RAYDIUM_TICK_ARRAY)


def decode_raydium_bitmap_extensions(spark: SparkSession, source: str) -> DataFrame:
    """Decode Raydium bitmap extension accounts, which flag tick arrays far from tick zero."""
    return _decode(spark, source, layouts.RAYDIUM_BITMAP_EXTENSION)


def snapshot_orca_pools(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    token: str | None = None,
) -> DataFrame:
    """Build the token's raw Orca pool records, including vaults, from account dumps."""
    return _write_snapshot_table(spark, source, target, token, schemas.ORCA_POOLS)


def snapshot_orca_ticks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    token: str | None = None,
) -> DataFrame:
    """Build the token's raw Orca tick records, one per pool, from account dumps."""
    return _write_snapshot_table(spark, source, target, token, schemas.ORCA_TICKS)


def snapshot_orca_positions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    token: str | None = None,
) -> DataFrame:
    """Build the token's raw Orca position records from account dumps."""
    return _write_snapshot_table(spark, source, target, token, schemas.ORCA_POSITIONS)


def snapshot_raydium_pools(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    token: str | None = None,
) -> DataFrame:
    """Build the token's raw Raydium pool records, with vaults and extension, from account dumps."""
    return _write_snapshot_table(spark, source, target, token, schemas.RAYDIUM_POOLS)


def snapshot_raydium_ticks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    token: str | None = None,
) -> DataFrame:
    """Build the token's raw Raydium tick records, one per pool, from account dumps."""
    return _write_snapshot_table(spark, source, target, token, schemas.RAYDIUM_TICKS)


def snapshot_raydium_protocol_positions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    token: str | None = None,
) -> DataFrame:
    """Build the token's raw Raydium protocol position records from account dumps."""
    return _write_snapshot_table(
        spark, source, target, token, schemas.RAYDIUM_PROTOCOL_POSITIONS
    )


def snapshot_raydium_personal_positions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    token: str | None = None,
) -> DataFrame:
    """Build the token's raw Raydium personal position records from account dumps."""
    return _write_snapshot_table(
        spark, source, target, token, schemas.RAYDIUM_POSITIONS
    )


def compact_raw_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the raw history; return before/after row counts per snapshot."""
    target_history = RawHistory(spark, target or new_work_folder(spark, "history"))
    return maintenance.compact_history(open_tables(spark, source), target_history)


def expire_raw_history(
    spark: SparkSession, source: str, horizon_hours: float
) -> DataFrame:
    """Prune the raw history to recent snapshots plus one per day; return each snapshot's status."""
    history = RawHistory(spark, source)
    return retention.apply_retention(history, timedelta(hours=horizon_hours)).snapshots


def accounts_to_marts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    token: str | None = None,
) -> DataFrame:
    """Run the pipeline from account dumps to validated marts; return both venues' depth curves."""
    target = target or new_work_folder(spark, "cycle")
    token = token or get_tracked_token(spark)
    dumps = ParquetTableSource(spark, source)
    marts = cycles.accounts_to_marts(
        spark, dumps, token, target, get_venue_programs(spark)
    )
    return cycles.depth_curves(marts)
