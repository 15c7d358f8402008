"""Raydium's staging, intermediate and mart models.

Raw tables may be typed or store nested columns as JSON strings. In a vault, ``balance`` is in
base units and ``amount`` is in whole tokens.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.json_text import (
    is_text,
    strict_from_json_sql,
    parse_json_columns,
)
from poolscope.functions.numbers import INT64, UINT64, WIDE_DECIMAL, decimal_sql
from poolscope.functions.sql_text import project
from poolscope.models.staging import StagedColumn, flatten, flatten_steps
from poolscope.operators import ticks
from poolscope.operators.running import cumulative_liquidity
from poolscope.operators.snapshots import SNAPSHOT_TIME
from poolscope.sources.schemas import RAYDIUM_POOLS, RAYDIUM_POSITIONS
from poolscope.venues import RAYDIUM, TIMESTAMP_COL


def _state_field(field: str, integer_type: str | None = None) -> StagedColumn:
    return StagedColumn(f"pool.parsed.data.{field}", integer_type)


# Output columns of the pool models, in order, mapped to their raw source fields.
POOL_COLUMNS = {
    "pool_address": StagedColumn("pool.address"),
    "program": StagedColumn("pool.program"),
    "space": StagedColumn("pool.space", convert="string({})".format),
    "bump": _state_field("bump"),
    "amm_config": _state_field("ammConfig"),
    "owner": _state_field("owner"),
    "observation_key": _state_field("observationKey"),
    "open_time": _state_field("openTime"),
    "status": StagedColumn("pool.parsed.data.status", convert="bigint({})".format),
    "token_mint_0": _state_field("tokenMint0"),
    "token_mint_1": _state_field("tokenMint1"),
    "token_vault_0": _state_field("tokenVault0"),
    "token_vault_1": _state_field("tokenVault1"),
    "mint_decimals_0": _state_field("mintDecimals0"),
    "mint_decimals_1": _state_field("mintDecimals1"),
    "token_vault_0_amount": StagedColumn("tokenVault0.amount", convert=decimal_sql),
    "token_vault_1_amount": StagedColumn("tokenVault1.amount", convert=decimal_sql),
    "token_vault_0_balance": StagedColumn("tokenVault0.balance", INT64),
    "token_vault_1_balance": StagedColumn("tokenVault1.balance", INT64),
    "swap_in_amount_token_0": _state_field("swapInAmountToken0", WIDE_DECIMAL),
    "swap_in_amount_token_1": _state_field("swapInAmountToken1", WIDE_DECIMAL),
    "swap_out_amount_token_0": _state_field("swapOutAmountToken0", WIDE_DECIMAL),
    "swap_out_amount_token_1": _state_field("swapOutAmountToken1", WIDE_DECIMAL),
    "fee_growth_global_0_x64": _state_field("feeGrowthGlobal0X64"),
    "fee_growth_global_1_x64": _state_field("feeGrowthGlobal1X64"),
    "fund_fees_token_0": _state_field("fundFeesToken0", UINT64),
    "fund_fees_token_1": _state_field("fundFeesToken1", UINT64),
    "protocol_fees_token_0": _state_field("protocolFeesToken0", UINT64),
    "protocol_fees_token_1": _state_field("protocolFeesToken1", UINT64),
    "total_fees_token_0": _state_field("totalFeesToken0", UINT64),
    "total_fees_token_1": _state_field("totalFeesToken1", UINT64),
    "total_fees_claimed_token_0": _state_field("totalFeesClaimedToken0", UINT64),
    "total_fees_claimed_token_1": _state_field("totalFeesClaimedToken1", UINT64),
    "liquidity": _state_field("liquidity", WIDE_DECIMAL),
    "sqrt_price_x64": _state_field("sqrtPriceX64", WIDE_DECIMAL),
    "tick_current": StagedColumn(
        "pool.parsed.data.tickCurrent", convert="bigint({})".format
    ),
    "tick_spacing": _state_field("tickSpacing"),
    "padding": _state_field("padding"),
    "padding_1": _state_field("padding1"),
    "padding_2": _state_field("padding2"),
    "padding_3": _state_field("padding3"),
    "padding_4": _state_field("padding4"),
    "recent_epoch": _state_field("recentEpoch"),
    "reward_infos": _state_field("rewardInfos"),
    "tick_array_bitmap": _state_field("tickArrayBitmap"),
    "pool_name": StagedColumn("pool.parsed.name"),
    "pool_type": StagedColumn("pool.parsed.type"),
}

# Staged columns that hold account metadata rather than market data.
_ACCOUNT_DETAILS = ("space", "bump", "amm_config", "recent_epoch") + tuple(
    name for name in POOL_COLUMNS if name.startswith("padding")
)

_TICK_ARRAY_MAP_SQL = strict_from_json_sql(
    "tickArrays", "map<string, struct<address: string, parsed: string>>"
)
_CONTENT_DDL = """name string, type string,
    data struct<poolId: string, startTickIndex: bigint, ticks: string>"""

# Staging view definitions over the typed raw tables.
POOL_VIEW = flatten_steps(POOL_COLUMNS)
TICK_ARRAY_VIEW = (
    [TIMESTAMP_COL, f"inline(map_values({_TICK_ARRAY_MAP_SQL}))"],
    ["*", f"from_json(parsed, '{_CONTENT_DDL}') AS content"],
    [
        "coalesce(address, '') AS address",
        "coalesce(parsed, '') AS parsed",
        "coalesce(content.type, '') AS type",
        "coalesce(content.name, '') AS name",
        "coalesce(content.data.poolId, '') AS poolId",
        "coalesce(content.data.startTickIndex, 0) AS startTickIndex",
        "coalesce(content.data.ticks, '') AS ticks",
        SNAPSHOT_TIME,
    ],
)
PROTOCOL_POSITION_VIEW = (
    [
        "poolId",
        "tickLowerIndex",
        "tickUpperIndex",
        "liquidity",
        "tokenFeesOwed0",
        "tokenFeesOwed1",
        "feeGrowthInside0LastX64",
        "feeGrowthInside1LastX64",
        "rewardGrowthInside",
        SNAPSHOT_TIME,
    ],
)
PERSONAL_POSITION_VIEW = ([f"* EXCEPT ({TIMESTAMP_COL})", SNAPSHOT_TIME],)


def staged_pools(pools_raw: DataFrame, compat: bool = False) -> DataFrame:
    """Flatten and cast all pool snapshots. Unparseable numbers become null.

    Use ``compat`` to reconcile with tables that store the current tick as an unsigned 32-bit
    integer, where -5 wraps to 4294967291.
    """
    staged_df = flatten(pools_raw, RAYDIUM_POOLS, POOL_COLUMNS)
    return (
        staged_df.withColumn("tick_current", F.pmod("tick_current", 2**32))
        if compat
        else staged_df
    )


def staged_tick_arrays(ticks_raw: DataFrame) -> DataFrame:
    """Return one row per tick array and snapshot, with ``parsed`` and ``ticks`` as JSON strings.

    ``tickArrays`` may be a JSON string or a typed map. Missing keys default to '' or 0, never null.
    """
    if not is_text(ticks_raw, "tickArrays"):
        ticks_raw = ticks_raw.withColumn("tickArrays", F.to_json("tickArrays"))
    return project(ticks_raw, TICK_ARRAY_VIEW)


def staged_protocol_positions(positions_raw: DataFrame) -> DataFrame:
    """Return all snapshots of protocol totals per tick range. Large integers remain strings."""
    return project(positions_raw, PROTOCOL_POSITION_VIEW)


def staged_personal_positions(positions_raw: DataFrame) -> DataFrame:
    """Return all personal position snapshots. Large integers remain strings."""
    schema = RAYDIUM_POSITIONS.schema
    return project(
        parse_json_columns(positions_raw, schema).select(schema.names),
        PERSONAL_POSITION_VIEW,
    )


def pool_metadata(latest_pools: DataFrame, compat: bool = False) -> DataFrame:
    """Stage the pools of one snapshot. Duplicates are kept so the uniqueness check reports them."""
    return staged_pools(latest_pools, compat).drop(*_ACCOUNT_DETAILS)


def active_liquidity(ticks_raw: DataFrame) -> DataFrame:
    """Return the live ticks from the latest snapshot that has tick arrays."""
    return live_ticks(
        ticks.live_slots(ticks.latest_tick_rows(ticks_raw, RAYDIUM), RAYDIUM)
    )


def live_ticks(slots: DataFrame) -> DataFrame:
    """Deduplicate the live slots. Raydium slots already include their tick index."""
    deduplicated_df = slots.filter("live").dropDuplicates(ticks.SLOT_KEY)
    return deduplicated_df.selectExpr(
        "pool AS poolId",
        "tick_index",
        "liquidity_net",
        "liquidity_gross",
        TIMESTAMP_COL,
    )


def token_amounts(metadata: DataFrame) -> DataFrame:
    """Return each pool's two token balances in whole tokens (Orca uses base units)."""
    return metadata.select(
        "pool_address",
        F.col("token_mint_0").alias("token_a_mint"),
        F.col("token_mint_1").alias("token_b_mint"),
        F.col("token_vault_0_amount").alias("token_a_balance"),
        F.col("token_vault_1_amount").alias("token_b_balance"),
    )


def liquidity_distribution(live_ticks: DataFrame) -> DataFrame:
    """Compute the active liquidity at each live tick of each pool."""
    return cumulative_liquidity(live_ticks, "poolId")
