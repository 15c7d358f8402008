"""Explicit schemas for the seven raw tables and their upstream feed tables.

Schemas are never inferred: Raydium's tick arrays are keyed by address, so inference would create
one field per address. Integers wider than 32 bits are encoded as decimal strings.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StringType, StructField, StructType

from poolscope.venues import ORCA, RAYDIUM


@dataclass(frozen=True)
class RawTable:
    """Definition of a raw history table and the landing files it is loaded from."""

    name: str
    venue: str
    entity: str
    suffix: str
    pool_path: str
    json_columns: tuple[str, ...]
    ddl: str

    @property
    def folder(self) -> str:
        """The table's directory, relative to the landing directory."""
        return f"{self.venue}/{self.entity}"

    @cached_property
    def schema(self) -> StructType:
        """The typed schema this library uses to store the table."""
        return StructType.fromDDL(self.ddl)

    @cached_property
    def text_schema(self) -> StructType:
        """The schema of warehouse exports, where nested columns are JSON strings."""
        return StructType(
            [
                (
                    StructField(field.name, StringType())
                    if field.name in self.json_columns
                    else field
                )
                for field in self.schema
            ]
        )


def _envelope_ddl(data_fields: str, extra_fields: str = "") -> str:
    return f"""struct<address: string,
        parsed: struct<name: string, data: struct<{data_fields}>, type: string>,
        program: string, space: int{extra_fields}>"""


_ORCA_VAULT_DDL = """struct<mint: string, owner: string, amount: string, delegate: string,
    is_native: boolean, delegated_amount: string, close_authority: string>"""

_RAYDIUM_VAULT_DDL = (
    "struct<address: string, balance: string, decimals: int, amount: string>"
)

_RAYDIUM_POOL_DDL = """
    bump: array<int>, ammConfig: string, owner: string, tokenMint0: string, tokenMint1: string,
    tokenVault0: string, tokenVault1: string, observationKey: string,
    mintDecimals0: int, mintDecimals1: int, tickSpacing: int,
    liquidity: string, sqrtPriceX64: string, tickCurrent: int, padding3: int, padding4: int,
    feeGrowthGlobal0X64: string, feeGrowthGlobal1X64: string,
    protocolFeesToken0: string, protocolFeesToken1: string,
    swapInAmountToken0: string, swapOutAmountToken1: string,
    swapInAmountToken1: string, swapOutAmountToken0: string, status: int, padding: array<int>,
    rewardInfos: array<struct<rewardState: int, openTime: string, endTime: string,
        lastUpdateTime: string, emissionsPerSecondX64: string, rewardTotalEmissioned: string,
        rewardClaimed: string, tokenMint: string, tokenVault: string, authority: string,
        rewardGrowthGlobalX64: string>>,
    tickArrayBitmap: array<string>,
    totalFeesToken0: string, totalFeesClaimedToken0: string,
    totalFeesToken1: string, totalFeesClaimedToken1: string,
    fundFeesToken0: string, fundFeesToken1: string, openTime: string, recentEpoch: string,
    padding1: array<string>, padding2: array<string>"""

_RAYDIUM_EXTENSION_DDL = """poolId: string, positiveTickArrayBitmap: array<array<string>>,
    negativeTickArrayBitmap: array<array<string>>"""

# Parsed schema of ``raydium_ticks_raw.tickArrays``. The column is stored as the raw string
# because the payload may be truncated and must still be preserved.
RAYDIUM_TICK_ARRAYS_DDL = "map<string, {}>".format(
    _envelope_ddl("""poolId: string, startTickIndex: int,
        ticks: array<struct<initialized: boolean, tick: int,
            liquidityNet: string, liquidityGross: string,
            feeGrowthOutside0X64: string, feeGrowthOutside1X64: string,
            rewardGrowthsOutsideX64: array<string>>>""")
)

ORCA_POOLS = RawTable(
    name="orca_pools_raw",
    venue=ORCA,
    entity="pool",
    suffix="pools",
    pool_path="whirlpool.pubkey",
    json_columns=("whirlpool", "token_vault_a_amount", "token_vault_b_amount"),
    ddl=f"""
        whirlpool struct<pubkey: string, token: string, whirlpools_config: string,
            whirlpool_bump: array<int>, tick_spacing: int, tick_spacing_seed: array<int>,
            fee_rate: int, protocol_fee_rate: int, liquidity: string, sqrt_price: string,
            tick_current_index: int, protocol_fee_owed_a: string, protocol_fee_owed_b: string,
            token_mint_a: string, token_vault_a: string, fee_growth_global_a: string,
            token_mint_b: string, token_vault_b: string, fee_growth_global_b: string,
            reward_last_updated_timestamp: decimal(20,0),
            reward_infos: array<struct<mint: string, vault: string, authority: string,
                emissions_per_second_x64: string, growth_global_x64: string>>>,
        token_vault_a_amount {_ORCA_VAULT_DDL},
        token_vault_b_amount {_ORCA_VAULT_DDL},
        extraction_timestamp string""",
)

ORCA_TICKS = RawTable(
    name="orca_ticks_raw",
    venue=ORCA,
    entity="tick",
    suffix="ticks",
    pool_path="pool",
    json_columns=("tick_arrays",),
    ddl="""
        pool string,
        tick_arrays array<struct<pubkey: string, start_tick_index: int,
            ticks: array<struct<initialized: boolean,
                liquidity_net: string, liquidity_gross: string,
                fee_growth_outside_a: string, fee_growth_outside_b: string,
                reward_growths_outside: array<string>>>,
            whirlpool: string>>,
        extraction_timestamp string""",
)

ORCA_POSITIONS = RawTable(
    name="orca_positions_raw",
    venue=ORCA,
    entity="position",
    suffix="positions",
    pool_path="whirlpool",
    json_columns=("reward_infos",),
    ddl="""
        pubkey string, whirlpool string, position_mint string, liquidity string,
        tick_lower_index int, tick_upper_index int,
        fee_growth_ckpt_a string, fee_owed_a string, fee_growth_ckpt_b string, fee_owed_b string,
        reward_infos array<struct<growth_inside_checkpoint: string, amount_owed: string>>,
        extraction_timestamp string""",
)

RAYDIUM_POOLS = RawTable(
    name="raydium_pools_raw",
    venue=RAYDIUM,
    entity="pool",
    suffix="pools",
    pool_path="pool.address",
    json_columns=("pool", "extension", "tokenVault0", "tokenVault1"),
    ddl=f"""
        timestamp string,
        pool {_envelope_ddl(_RAYDIUM_POOL_DDL)},
        extension {_envelope_ddl(_RAYDIUM_EXTENSION_DDL, ", error: string")},
        currentTick int, tickSpacing int, currentArrayStart bigint,
        tokenVault0 {_RAYDIUM_VAULT_DDL},
        tokenVault1 {_RAYDIUM_VAULT_DDL},
        extraction_timestamp string""",
)

RAYDIUM_TICKS = RawTable(
    name="raydium_ticks_raw",
    venue=RAYDIUM,
    entity="tick",
    suffix="ticks",
    pool_path="pool",
    json_columns=(),
    ddl="pool string, tickArrays string, extraction_timestamp string",
)

RAYDIUM_PROTOCOL_POSITIONS = RawTable(
    name="raydium_pools_positions_raw",
    venue=RAYDIUM,
    entity="protocol_position",
    suffix="protocol_position",
    pool_path="poolId",
    json_columns=(),
    ddl="""
        poolId string, tickLowerIndex int, tickUpperIndex int, liquidity string,
        feeGrowthInside0LastX64 string, feeGrowthInside1LastX64 string,
        tokenFeesOwed0 string, tokenFeesOwed1 string, rewardGrowthInside array<string>,
        extraction_timestamp string""",
)

RAYDIUM_POSITIONS = RawTable(
    name="raydium_personal_position_raw",
    venue=RAYDIUM,
    entity="personal_position",
    suffix="personal_position",
    pool_path="poolId",
    json_columns=("rewardInfos",),
    ddl="""
        nftMint string, poolId string, tickLowerIndex int, tickUpperIndex int, liquidity string,
        feeGrowthInside0LastX64 string, feeGrowthInside1LastX64 string,
        tokenFeesOwed0 string, tokenFeesOwed1 string,
        rewardInfos array<struct<growthInsideLastX64: string, rewardAmountOwed: string>>,
        extraction_timestamp string""",
)

RAW_TABLES = {
    table.name: table
    for table in (
        ORCA_POOLS,
        ORCA_TICKS,
        ORCA_POSITIONS,
        RAYDIUM_POOLS,
        RAYDIUM_TICKS,
        RAYDIUM_PROTOCOL_POSITIONS,
        RAYDIUM_POSITIONS,
    )
}
POOL_TABLES = {ORCA: ORCA_POOLS, RAYDIUM: RAYDIUM_POOLS}
TICK_TABLES = {ORCA: ORCA_TICKS, RAYDIUM: RAYDIUM_TICKS}
POSITION_TABLES = {ORCA: ORCA_POSITIONS, RAYDIUM: RAYDIUM_POSITIONS}

# Account dumps, landing files and arrival events for completed snapshots.
FEED_TABLE_SCHEMAS = {
    "accounts": "address string, owner string, data binary, extraction_timestamp string",
    "token_accounts": """address string, mint string, owner string, amount string, decimals int,
        delegate string, is_native boolean, delegated_amount string, close_authority string,
        extraction_timestamp string""",
    "snapshot_files": "object_key string, landed_at timestamp_ntz, body string",
    "snapshot_arrivals": """event_id bigint, venue string, extraction_timestamp string,
        arrived_at timestamp_ntz""",
}
