"""Orca's staging, intermediate and mart models.

Raw tables may be typed or store nested columns as JSON strings. Growth counters remain strings
because they use the full 128 bits, which exceeds Spark's maximum decimal precision by one digit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.json_text import is_text, parse_json_columns
from poolscope.functions.numbers import INT64, UINT64, WIDE_DECIMAL
from poolscope.functions.sql_text import project
from poolscope.models.staging import StagedColumn, flatten, flatten_steps
from poolscope.operators import ticks
from poolscope.operators.running import cumulative_liquidity
from poolscope.operators.snapshots import SNAPSHOT_TIME
from poolscope.sources.schemas import ORCA_POOLS, ORCA_POSITIONS, ORCA_TICKS
from poolscope.venues import ORCA, TIMESTAMP_COL

# Output columns of the pool models, in order, mapped to their raw source fields.
POOL_COLUMNS = {
    "pool_address": StagedColumn("whirlpool.pubkey"),
    "pool_token": StagedColumn("whirlpool.token"),
    "whirlpool_bump": StagedColumn("whirlpool.whirlpool_bump"),
    "whirlpools_config": StagedColumn("whirlpool.whirlpools_config"),
    "token_mint_a": StagedColumn("whirlpool.token_mint_a"),
    "token_mint_b": StagedColumn("whirlpool.token_mint_b"),
    "token_vault_a": StagedColumn("whirlpool.token_vault_a"),
    "token_vault_b": StagedColumn("whirlpool.token_vault_b"),
    "token_a_amount": StagedColumn("token_vault_a_amount.amount", INT64),
    "token_b_amount": StagedColumn("token_vault_b_amount.amount", INT64),
    "tick_spacing": StagedColumn("whirlpool.tick_spacing"),
    "tick_spacing_seed": StagedColumn("whirlpool.tick_spacing_seed"),
    "sqrt_price": StagedColumn("whirlpool.sqrt_price", WIDE_DECIMAL),
    "liquidity": StagedColumn("whirlpool.liquidity", WIDE_DECIMAL),
    "tick_current_index": StagedColumn("whirlpool.tick_current_index"),
    "fee_rate": StagedColumn("whirlpool.fee_rate"),
    "protocol_fee_rate": StagedColumn("whirlpool.protocol_fee_rate"),
    "fee_growth_global_a": StagedColumn("whirlpool.fee_growth_global_a"),
    "fee_growth_global_b": StagedColumn("whirlpool.fee_growth_global_b"),
    "protocol_fee_owed_a": StagedColumn("whirlpool.protocol_fee_owed_a", UINT64),
    "protocol_fee_owed_b": StagedColumn("whirlpool.protocol_fee_owed_b", UINT64),
    "reward_infos": StagedColumn("whirlpool.reward_infos"),
    "reward_last_updated_timestamp": StagedColumn(
        "whirlpool.reward_last_updated_timestamp"
    ),
}
SPACING_COLUMNS = {
    "pool": POOL_COLUMNS["pool_address"],
    "tick_spacing": POOL_COLUMNS["tick_spacing"],
}

# Staging view definitions over the typed raw tables.
POOL_VIEW = flatten_steps(POOL_COLUMNS)
TICK_ARRAY_VIEW = (
    ["pool", TIMESTAMP_COL, "inline(tick_arrays)"],
    [
        "pool",
        "pubkey AS tick_array_address",
        "start_tick_index AS startindex",
        "ticks",
        "whirlpool",
        SNAPSHOT_TIME,
    ],
)
POSITION_VIEW = (
    [
        "pubkey",
        "position_mint",
        "liquidity",
        "tick_lower_index",
        "tick_upper_index",
        "fee_growth_ckpt_a",
        "fee_growth_ckpt_b",
        "fee_owed_a",
        "fee_owed_b",
        "reward_infos",
        SNAPSHOT_TIME,
    ],
)

_TICK_COLUMNS = [
    "pool",
    "tick_index",
    "liquidity_net",
    "liquidity_gross",
    TIMESTAMP_COL,
]


def staged_pools(pools_raw: DataFrame) -> DataFrame:
    """Flatten and cast all pool snapshots. Unparseable numbers become null."""
    return flatten(pools_raw, ORCA_POOLS, POOL_COLUMNS)


def staged_tick_arrays(ticks_raw: DataFrame) -> DataFrame:
    """Return one row per tick array and snapshot, preserving all slots as stored."""
    if not is_text(ticks_raw, "tick_arrays"):
        return project(ticks_raw, TICK_ARRAY_VIEW)
    dtype = ORCA_TICKS.schema["tick_arrays"].dataType
    slot_type = dtype.elementType["ticks"].dataType.elementType
    # Parse the unused slot once, as a literal, and restore it wherever it was replaced with null.
    unused_slot = F.from_json(F.lit(ticks.SLOT_FIELDS[ORCA].unused_text), slot_type)
    tick_arrays = F.from_json(
        F.expr(ticks.nullify_unused_slots_sql("tick_arrays", ORCA)), dtype
    )
    staged_df = project(
        ticks_raw.select("pool", TIMESTAMP_COL, F.inline(tick_arrays)),
        TICK_ARRAY_VIEW[1:],
    )
    return staged_df.withColumn(
        "ticks", F.transform("ticks", lambda slot: F.coalesce(slot, unused_slot))
    )


def staged_positions(positions_raw: DataFrame) -> DataFrame:
    """Return all position snapshots without the pool column. Large integers remain strings."""
    return project(
        parse_json_columns(positions_raw, ORCA_POSITIONS.schema), POSITION_VIEW
    )


def tick_spacings(pools_raw: DataFrame) -> DataFrame:
    """Return the latest ``tick_spacing`` for each ``pool``."""
    history_df = _spacing_history(pools_raw)
    return history_df.groupBy("pool").agg(
        F.max_by("tick_spacing", TIMESTAMP_COL).alias("tick_spacing")
    )


def active_liquidity(
    ticks_raw: DataFrame, pools_raw: DataFrame, compat: bool = False
) -> DataFrame:
    """Return the live ticks from the latest snapshot that has tick arrays.

    Ticks with no matching pool row get a null index, so the not-null check reports them.

    Use ``compat`` to reconcile with results from a plain join on the full pool history: each tick
    appears once per pool row, and unmatched ticks default to their array's start index.
    """
    slots = ticks.live_slots(ticks.latest_tick_rows(ticks_raw, ORCA), ORCA)
    if not compat:
        return live_ticks(slots, tick_spacings(pools_raw))
    indexed_df = ticks.attach_tick_spacing(
        slots, _spacing_history(pools_raw).drop(TIMESTAMP_COL)
    )
    indexed_df = indexed_df.withColumn(
        "tick_index", F.coalesce("tick_index", "start_tick")
    )
    return indexed_df.select(_TICK_COLUMNS)


def live_ticks(slots: DataFrame, spacings: DataFrame) -> DataFrame:
    """Deduplicate the live slots and derive each tick index from the pool's tick spacing."""
    deduplicated_df = slots.filter("live").dropDuplicates(ticks.SLOT_KEY)
    return ticks.attach_tick_spacing(deduplicated_df, spacings).select(_TICK_COLUMNS)


def token_amounts(metadata: DataFrame) -> DataFrame:
    """Return each pool's two token balances in base units."""
    return metadata.select(
        "pool_address",
        "token_mint_a",
        "token_mint_b",
        "token_a_amount",
        "token_b_amount",
    )


def liquidity_distribution(live_ticks: DataFrame) -> DataFrame:
    """Compute the active liquidity at each live tick of each pool."""
    return cumulative_liquidity(live_ticks, "pool")


def _spacing_history(pools_raw: DataFrame) -> DataFrame:
    return flatten(pools_raw, ORCA_POOLS, SPACING_COLUMNS)
