"""Builders for synthetic raw test rows, as Python dicts matching the snapshot file schemas."""

import json

from pyspark.sql import SparkSession

from poolscope.runtime import literal_frame
from poolscope.sources.schemas import RAW_TABLES
from poolscope.venues import TRACKED_MINT

T1, T2, T3, T4 = (f"2025-05-01 {hour}:00:00" for hour in range(10, 14))


def text(number) -> str | None:
    return None if number is None else str(number)


def to_compact_json(value) -> str | None:
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=",:")
    )


def orca_pool(pool: str, time: str, reserves=(1, 1), **fields) -> dict:
    state = {
        "pubkey": pool,
        "whirlpools_config": "config",
        "tick_spacing": 8,
        "fee_rate": 300,
        "protocol_fee_rate": 30,
        "liquidity": "0",
        "sqrt_price": str(2**64),
        "tick_current_index": 0,
        "token_mint_a": TRACKED_MINT,
        "token_vault_a": f"{pool}-a",
        "token_mint_b": "mintB",
        "token_vault_b": f"{pool}-b",
    }
    return {
        "whirlpool": state | fields,
        "token_vault_a_amount": {"amount": text(reserves[0]), "delegate": "None"},
        "token_vault_b_amount": {"amount": text(reserves[1])},
        "extraction_timestamp": time,
    }


def raydium_pool(
    pool: str, time: str, reserves=(1, 1), extension=None, **fields
) -> dict:
    state = {
        "ammConfig": "config",
        "owner": "owner",
        "tokenMint0": TRACKED_MINT,
        "tokenMint1": "mintB",
        "tokenVault0": f"{pool}-0",
        "tokenVault1": f"{pool}-1",
        "mintDecimals0": 0,
        "mintDecimals1": 0,
        "tickSpacing": 8,
        "liquidity": "0",
        "sqrtPriceX64": str(2**64),
        "tickCurrent": 0,
    }
    return {
        "timestamp": time,
        "pool": envelope(pool, "PoolState", state | fields),
        "extension": extension,
        "currentTick": fields.get("tickCurrent", 0),
        "tickSpacing": fields.get("tickSpacing", 8),
        "currentArrayStart": 0,
        "tokenVault0": {"balance": text(reserves[0]), "amount": text(reserves[0])},
        "tokenVault1": {"balance": text(reserves[1]), "amount": text(reserves[1])},
        "extraction_timestamp": time,
    }


def envelope(address: str, name: str, data: dict, space: int = 1) -> dict:
    parsed = {"name": name, "data": data, "type": "account"}
    return {
        "address": address,
        "parsed": parsed,
        "program": "raydium_amm_v3",
        "space": space,
    }


def orca_slot(net=0, gross=0, initialized=False, outside=(0, 0)) -> dict:
    return {
        "initialized": initialized,
        "liquidity_net": text(net),
        "liquidity_gross": text(gross),
        "fee_growth_outside_a": text(outside[0]),
        "fee_growth_outside_b": text(outside[1]),
        "reward_growths_outside": ["0", "0", "0"],
    }


def raydium_slot(tick=0, net=0, gross=0, initialized=False, outside=(0, 0)) -> dict:
    return {
        "initialized": initialized,
        "tick": tick,
        "liquidityNet": text(net),
        "liquidityGross": text(gross),
        "feeGrowthOutside0X64": text(outside[0]),
        "feeGrowthOutside1X64": text(outside[1]),
        "rewardGrowthsOutsideX64": ["0", "0", "0"],
    }


def orca_ticks(pool: str, time: str, *arrays: tuple[int, list | None]) -> dict:
    """Build a raw Orca tick row from (start_tick, slots) pairs."""
    tick_arrays = [
        {
            "pubkey": f"{pool}-{i}",
            "start_tick_index": start_tick,
            "ticks": slots,
            "whirlpool": pool,
        }
        for i, (start_tick, slots) in enumerate(arrays)
    ]
    return {"pool": pool, "tick_arrays": tick_arrays, "extraction_timestamp": time}


def raydium_ticks(pool: str, time: str, *arrays: tuple[int, list | None]) -> dict:
    """Build a raw Raydium tick row from (start_tick, slots) pairs."""
    tick_arrays = {}
    for i, (start_tick, slots) in enumerate(arrays):
        data = {"poolId": pool, "startTickIndex": start_tick, "ticks": slots}
        tick_arrays[f"{pool}-{i}"] = envelope(f"{pool}-{i}", "TickArrayState", data)
    return {"pool": pool, "tickArrays": tick_arrays, "extraction_timestamp": time}


def orca_position(
    name: str,
    pool: str,
    time: str,
    bounds=(-8, 8),
    liquidity=1,
    checkpoints=(0, 0),
    owed=(0, 0),
) -> dict:
    return {
        "pubkey": name,
        "whirlpool": pool,
        "position_mint": f"{name}-mint",
        "liquidity": text(liquidity),
        "tick_lower_index": bounds[0],
        "tick_upper_index": bounds[1],
        "fee_growth_ckpt_a": text(checkpoints[0]),
        "fee_owed_a": text(owed[0]),
        "fee_growth_ckpt_b": text(checkpoints[1]),
        "fee_owed_b": text(owed[1]),
        "extraction_timestamp": time,
    }


def raydium_position(
    name: str,
    pool: str,
    time: str,
    bounds=(-8, 8),
    liquidity=1,
    checkpoints=(0, 0),
    owed=(0, 0),
) -> dict:
    """Build a personal position row, also usable as a protocol position (which drops ``nftMint``)."""
    return {
        "nftMint": name,
        "poolId": pool,
        "tickLowerIndex": bounds[0],
        "tickUpperIndex": bounds[1],
        "liquidity": text(liquidity),
        "feeGrowthInside0LastX64": text(checkpoints[0]),
        "feeGrowthInside1LastX64": text(checkpoints[1]),
        "tokenFeesOwed0": text(owed[0]),
        "tokenFeesOwed1": text(owed[1]),
        "extraction_timestamp": time,
    }


def to_exported_rows(name: str, rows: list[dict]) -> list[dict]:
    """Serialize the nested columns of a raw table's rows to JSON strings."""
    json_cols = {*RAW_TABLES[name].json_columns, "tickArrays"}
    return [
        row | {col: to_compact_json(row[col]) for col in json_cols & row.keys()}
        for row in rows
    ]


class InMemoryRawTables:
    """Raw table source backed by in-memory rows. Tables that are not provided are empty."""

    def __init__(self, spark: SparkSession, **rows: list[dict]):
        self.spark = spark
        self.rows = rows

    def __getitem__(self, name: str):
        rows = to_exported_rows(name, self.rows.get(name, []))
        return literal_frame(self.spark, rows, RAW_TABLES[name].text_schema.toDDL())
