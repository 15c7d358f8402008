"""Pool states, positions and live ticks of both venues in a unified schema.

Every view has ``venue``, ``pool`` and ``extraction_timestamp``. Raydium's tokens 0 and 1 map to
A and B. The ``*_rows`` views keep duplicates and also support streaming; the others deduplicate,
using a partial aggregation that drops duplicates before the shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.numbers import WIDE_DECIMAL
from poolscope.models import orca
from poolscope.models.staging import StagedColumn, flatten
from poolscope.operators import ticks
from poolscope.operators.snapshots import (
    latest_snapshot,
    max_snapshot_time,
    snapshot_time,
)
from poolscope.runtime import union_all
from poolscope.sources.schemas import (
    ORCA_POOLS,
    POOL_TABLES,
    POSITION_TABLES,
    RAW_TABLES,
    TICK_TABLES,
    RawTable,
)
from poolscope.sources.tables import TableSource
from poolscope.venues import ORCA, RAYDIUM, TIMESTAMP_COL, VENUES

POOL_KEY = ["venue", "pool"]
STATE_KEY = ["venue", "pool", TIMESTAMP_COL]
POSITION_KEY = ["venue", "position_id"]


def _venue_fields(
    orca_path: str, raydium_path: str, integer_type: str | None = None
) -> dict[str, StagedColumn]:
    return {
        ORCA: StagedColumn(orca_path, integer_type),
        RAYDIUM: StagedColumn(raydium_path, integer_type),
    }


def _state_fields(
    orca_field: str, raydium_field: str, integer_type: str | None = None
) -> dict[str, StagedColumn]:
    return _venue_fields(
        f"whirlpool.{orca_field}", f"pool.parsed.data.{raydium_field}", integer_type
    )


def _raydium_counter(field: str) -> dict[str, StagedColumn]:
    return {RAYDIUM: StagedColumn(f"pool.parsed.data.{field}", WIDE_DECIMAL)}


POOL_FIELDS = {
    "mint_a": _state_fields("token_mint_a", "tokenMint0"),
    "mint_b": _state_fields("token_mint_b", "tokenMint1"),
    "tick_spacing": _state_fields("tick_spacing", "tickSpacing"),
    "current_tick": _state_fields("tick_current_index", "tickCurrent"),
    "liquidity": _state_fields("liquidity", "liquidity", WIDE_DECIMAL),
    "sqrt_price": _state_fields("sqrt_price", "sqrtPriceX64", WIDE_DECIMAL),
    "fee_growth_a": _state_fields("fee_growth_global_a", "feeGrowthGlobal0X64"),
    "fee_growth_b": _state_fields("fee_growth_global_b", "feeGrowthGlobal1X64"),
    "rewards": _state_fields("reward_infos", "rewardInfos"),
    "reserve_a": _venue_fields(
        "token_vault_a_amount.amount", "tokenVault0.balance", WIDE_DECIMAL
    ),
    "reserve_b": _venue_fields(
        "token_vault_b_amount.amount", "tokenVault1.balance", WIDE_DECIMAL
    ),
    "swapped_in_a": _raydium_counter("swapInAmountToken0"),
    "swapped_in_b": _raydium_counter("swapInAmountToken1"),
    "total_fees_a": _raydium_counter("totalFeesToken0"),
    "total_fees_b": _raydium_counter("totalFeesToken1"),
    "bitmap": {RAYDIUM: StagedColumn("pool.parsed.data.tickArrayBitmap")},
    "bitmap_extension": {RAYDIUM: StagedColumn("extension.parsed.data")},
}

POSITION_FIELDS = {
    "position_id": _venue_fields("pubkey", "nftMint"),
    "tick_lower": _venue_fields("tick_lower_index", "tickLowerIndex"),
    "tick_upper": _venue_fields("tick_upper_index", "tickUpperIndex"),
    "liquidity": _venue_fields("liquidity", "liquidity", WIDE_DECIMAL),
    "checkpoint_a": _venue_fields("fee_growth_ckpt_a", "feeGrowthInside0LastX64"),
    "checkpoint_b": _venue_fields("fee_growth_ckpt_b", "feeGrowthInside1LastX64"),
    "owed_a": _venue_fields("fee_owed_a", "tokenFeesOwed0", WIDE_DECIMAL),
    "owed_b": _venue_fields("fee_owed_b", "tokenFeesOwed1", WIDE_DECIMAL),
}


@dataclass(frozen=True)
class LatestPositionTables:
    """Raw tables filtered to the latest snapshot of their venue's position table."""

    raw: TableSource

    def __getitem__(self, name: str) -> DataFrame:
        positions_raw = self.raw[POSITION_TABLES[RAW_TABLES[name].venue].name]
        return self.raw[name].filter(
            F.col(TIMESTAMP_COL) == max_snapshot_time(positions_raw).scalar()
        )


def pool_rows(
    raw: TableSource, *fields: str, latest: bool = False, venues: Sequence[str] = VENUES
) -> DataFrame:
    """Select the named ``POOL_FIELDS`` from raw pool rows; ``latest`` keeps each table's latest snapshot."""
    return _union_venues(
        raw, POOL_TABLES, {name: POOL_FIELDS[name] for name in fields}, latest, venues
    )


def pool_states(
    raw: TableSource, *fields: str, latest: bool = False, venues: Sequence[str] = VENUES
) -> DataFrame:
    """Return one row per pool and snapshot, so per-pool windows are bounded by the snapshot count."""
    return pool_rows(raw, *fields, latest=latest, venues=venues).distinct()


def position_rows(
    raw: TableSource, *fields: str, latest: bool = False, venues: Sequence[str] = VENUES
) -> DataFrame:
    """Select ``position_id`` and the named ``POSITION_FIELDS`` from raw position rows."""
    selected_fields = {name: POSITION_FIELDS[name] for name in ("position_id", *fields)}
    return _union_venues(raw, POSITION_TABLES, selected_fields, latest, venues)


def positions(
    raw: TableSource, *fields: str, latest: bool = False, venues: Sequence[str] = VENUES
) -> DataFrame:
    """Return one row per position and snapshot."""
    return position_rows(raw, *fields, latest=latest, venues=venues).distinct()


def funded_positions(raw: TableSource, latest: bool = False) -> DataFrame:
    """Return positions whose liquidity parses to a positive value, with their tick range."""
    fields = ("tick_lower", "tick_upper", "liquidity")
    return positions(raw, *fields, latest=latest).filter("liquidity > 0")


def live_ticks(
    raw: TableSource,
    latest: bool = False,
    mark_arrays: bool = False,
    include_unknown_spacing: bool = False,
) -> DataFrame:
    """Return one row per live tick slot and snapshot.

    ``latest`` keeps each venue's latest snapshot that has tick arrays. Slots of Orca pools with
    unknown tick spacing cannot be placed on a liquidity curve; they are returned, with a null index,
    only if ``include_unknown_spacing`` is set. For ``mark_arrays`` see ``operators.ticks.live_slots``.
    """

    def get_venue_ticks(venue: str) -> DataFrame:
        df = raw[TICK_TABLES[venue].name]
        if latest:
            df = ticks.latest_tick_rows(df, venue)
        slots = ticks.live_slots(df, venue, mark_arrays).dropDuplicates(ticks.SLOT_KEY)
        if venue == ORCA:
            slots = ticks.attach_tick_spacing(
                slots, orca.tick_spacings(raw[ORCA_POOLS.name])
            )
            slots = (
                slots
                if include_unknown_spacing
                else slots.filter("tick_spacing IS NOT NULL")
            )
        return slots.selectExpr(
            f"'{venue}' AS venue",
            "pool",
            TIMESTAMP_COL,
            "tick_index",
            "live",
            "liquidity_net",
            "liquidity_gross",
            "fee_outside_a",
            "fee_outside_b",
        )

    return union_all(map(get_venue_ticks, VENUES))


def covered_pools(raw: TableSource, tables: Mapping[str, RawTable]) -> DataFrame:
    """Return the distinct pools and snapshots in ``tables``, a mapping from venue to raw table."""
    return _union_venues(raw, tables, {}, latest=False, venues=list(tables)).distinct()


def distinct_snapshots(raw: TableSource, tables: Mapping[str, RawTable]) -> DataFrame:
    """``venue`` and ``extraction_timestamp`` of each snapshot that occurs in ``tables``."""
    timestamps = union_all(
        raw[table.name].select(F.lit(venue).alias("venue"), TIMESTAMP_COL)
        for venue, table in tables.items()
    )
    return timestamps.select("venue", snapshot_time()).distinct()


def _union_venues(
    raw: TableSource,
    tables: Mapping[str, RawTable],
    fields: Mapping[str, Mapping[str, StagedColumn]],
    latest: bool,
    venues: Sequence[str],
) -> DataFrame:
    def flatten_venue(venue: str) -> DataFrame:
        table = tables[venue]
        df = latest_snapshot(raw[table.name]) if latest else raw[table.name]
        columns = {"pool": StagedColumn(table.pool_path)}
        columns |= {
            name: column_by_venue[venue] for name, column_by_venue in fields.items()
        }
        return flatten(df, table, columns).selectExpr(
            f"'{venue}' AS venue", "pool", TIMESTAMP_COL, *fields
        )

    return union_all(map(flatten_venue, venues))
