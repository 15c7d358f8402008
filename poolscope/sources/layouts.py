"""Byte layouts of the nine account types.

Field names, order and widths match the two on-chain programs. Layouts are plain data: to support
a program upgrade, pass an updated layout to ``operators.accounts.decode_accounts``.
"""

import hashlib
from dataclasses import dataclass

from poolscope.functions.binary import (
    ALWAYS_FALSE,
    BOOL,
    I32,
    I128,
    KEY,
    U8,
    U16,
    U64,
    U128,
    Record,
    FixedArray,
    SparseArray,
    unread,
)
from poolscope.venues import ORCA, RAYDIUM, SLOTS_PER_ARRAY

DISCRIMINATOR_SIZE = 8


@dataclass(frozen=True)
class AccountLayout:
    """An account layout: a discriminator, then ``record``. ``pool_field`` references its pool."""

    name: str
    venue: str
    record: Record
    pool_field: str | None = None
    address_column: str = "address"

    @property
    def tag(self) -> bytes:
        return hashlib.sha256(f"account:{self.name}".encode()).digest()[
            :DISCRIMINATOR_SIZE
        ]

    @property
    def size(self) -> int:
        return DISCRIMINATOR_SIZE + self.record.size

    def offset(self, field: str) -> int:
        return DISCRIMINATOR_SIZE + self.record.offsets[field]


@dataclass(frozen=True, kw_only=True)
class PoolLayout(AccountLayout):
    """A pool account layout, with the names of its two mint fields and two vault fields."""

    mints: tuple[str, str]
    vaults: tuple[str, str]


ORCA_POOL = PoolLayout(
    "Whirlpool",
    ORCA,
    Record(
        whirlpoolsConfig=KEY,
        whirlpoolBump=FixedArray(1, U8),
        tickSpacing=U16,
        tickSpacingSeed=FixedArray(2, U8),
        feeRate=U16,
        protocolFeeRate=U16,
        liquidity=U128,
        sqrtPrice=U128,
        tickCurrentIndex=I32,
        protocolFeeOwedA=U64,
        protocolFeeOwedB=U64,
        tokenMintA=KEY,
        tokenVaultA=KEY,
        feeGrowthGlobalA=U128,
        tokenMintB=KEY,
        tokenVaultB=KEY,
        feeGrowthGlobalB=U128,
        rewardLastUpdatedTimestamp=U64,
        rewardInfos=FixedArray(
            3,
            Record(
                mint=KEY,
                vault=KEY,
                authority=KEY,
                emissionsPerSecondX64=U128,
                growthGlobalX64=U128,
            ),
        ),
    ),
    mints=("tokenMintA", "tokenMintB"),
    vaults=("tokenVaultA", "tokenVaultB"),
)

ORCA_POSITION = AccountLayout(
    "Position",
    ORCA,
    Record(
        whirlpool=KEY,
        positionMint=KEY,
        liquidity=U128,
        tickLowerIndex=I32,
        tickUpperIndex=I32,
        feeGrowthCheckpointA=U128,
        feeOwedA=U64,
        feeGrowthCheckpointB=U128,
        feeOwedB=U64,
        rewardInfos=FixedArray(3, Record(growthInsideCheckpoint=U128, amountOwed=U64)),
    ),
    pool_field="whirlpool",
)

ORCA_TICK_ARRAY = AccountLayout(
    "TickArray",
    ORCA,
    Record(
        startTickIndex=I32,
        ticks=SparseArray(
            SLOTS_PER_ARRAY[ORCA],
            Record(
                initialized=BOOL,
                liquidityNet=I128,
                liquidityGross=U128,
                feeGrowthOutsideA=U128,
                feeGrowthOutsideB=U128,
                rewardGrowthsOutside=FixedArray(3, U128),
            ),
        ),
        whirlpool=KEY,
    ),
    pool_field="whirlpool",
)

ORCA_POSITION_BUNDLE = AccountLayout(
    "PositionBundle",
    ORCA,
    Record(position_bundle_mint=KEY, position_bitmap=FixedArray(32, U8)),
    address_column="pubkey",
)

RAYDIUM_POOL = PoolLayout(
    "PoolState",
    RAYDIUM,
    Record(
        bump=FixedArray(1, U8),
        ammConfig=KEY,
        owner=KEY,
        tokenMint0=KEY,
        tokenMint1=KEY,
        tokenVault0=KEY,
        tokenVault1=KEY,
        observationKey=KEY,
        mintDecimals0=U8,
        mintDecimals1=U8,
        tickSpacing=U16,
        liquidity=U128,
        sqrtPriceX64=U128,
        tickCurrent=I32,
        padding3=U16,
        padding4=U16,
        feeGrowthGlobal0X64=U128,
        feeGrowthGlobal1X64=U128,
        protocolFeesToken0=U64,
        protocolFeesToken1=U64,
        swapInAmountToken0=U128,
        swapOutAmountToken1=U128,
        swapInAmountToken1=U128,
        swapOutAmountToken0=U128,
        status=U8,
        padding=FixedArray(7, U8),
        rewardInfos=FixedArray(
            3,
            Record(
                rewardState=U8,
                openTime=U64,
                endTime=U64,
                lastUpdateTime=U64,
                emissionsPerSecondX64=U128,
                rewardTotalEmissioned=U64,
                rewardClaimed=U64,
                tokenMint=KEY,
                tokenVault=KEY,
                authority=KEY,
                rewardGrowthGlobalX64=U128,
            ),
        ),
        tickArrayBitmap=FixedArray(16, U64),
        totalFeesToken0=U64,
        totalFeesClaimedToken0=U64,
        totalFeesToken1=U64,
        totalFeesClaimedToken1=U64,
        fundFeesToken0=U64,
        fundFeesToken1=U64,
        openTime=U64,
        recentEpoch=U64,
        padding1=FixedArray(24, U64),
        padding2=FixedArray(32, U64),
    ),
    mints=("tokenMint0", "tokenMint1"),
    vaults=("tokenVault0", "tokenVault1"),
)

RAYDIUM_PERSONAL_POSITION = AccountLayout(
    "PersonalPositionState",
    RAYDIUM,
    Record(
        head=unread(1),
        nftMint=KEY,
        poolId=KEY,
        tickLowerIndex=I32,
        tickUpperIndex=I32,
        liquidity=U128,
        feeGrowthInside0LastX64=U128,
        feeGrowthInside1LastX64=U128,
        tokenFeesOwed0=U64,
        tokenFeesOwed1=U64,
        rewardInfos=FixedArray(
            3, Record(growthInsideLastX64=U128, rewardAmountOwed=U64)
        ),
        tail=unread(64),
    ),
    pool_field="poolId",
)

RAYDIUM_PROTOCOL_POSITION = AccountLayout(
    "ProtocolPositionState",
    RAYDIUM,
    Record(
        head=unread(1),
        poolId=KEY,
        tickLowerIndex=I32,
        tickUpperIndex=I32,
        liquidity=U128,
        feeGrowthInside0LastX64=U128,
        feeGrowthInside1LastX64=U128,
        tokenFeesOwed0=U64,
        tokenFeesOwed1=U64,
        rewardGrowthInside=FixedArray(3, U128),
        tail=unread(64),
    ),
    pool_field="poolId",
)

RAYDIUM_TICK_ARRAY = AccountLayout(
    "TickArrayState",
    RAYDIUM,
    Record(
        poolId=KEY,
        startTickIndex=I32,
        ticks=SparseArray(
            SLOTS_PER_ARRAY[RAYDIUM],
            Record(
                initialized=ALWAYS_FALSE,
                tick=I32,
                liquidityNet=I128,
                liquidityGross=U128,
                feeGrowthOutside0X64=U128,
                feeGrowthOutside1X64=U128,
                rewardGrowthsOutsideX64=FixedArray(3, U128),
                tail=unread(52),
            ),
        ),
        tail=unread(116),
    ),
    pool_field="poolId",
)

RAYDIUM_BITMAP_EXTENSION = AccountLayout(
    "TickArrayBitmapExtension",
    RAYDIUM,
    Record(
        poolId=KEY,
        positiveTickArrayBitmap=FixedArray(14, FixedArray(8, U64)),
        negativeTickArrayBitmap=FixedArray(14, FixedArray(8, U64)),
    ),
    pool_field="poolId",
)

LAYOUTS = (
    ORCA_POOL,
    ORCA_POSITION,
    ORCA_TICK_ARRAY,
    ORCA_POSITION_BUNDLE,
    RAYDIUM_POOL,
    RAYDIUM_PERSONAL_POSITION,
    RAYDIUM_PROTOCOL_POSITION,
    RAYDIUM_TICK_ARRAY,
    RAYDIUM_BITMAP_EXTENSION,
)
POOL_LAYOUTS = {ORCA: ORCA_POOL, RAYDIUM: RAYDIUM_POOL}
