"""Build the records of the seven raw tables from account dumps.

Assembly starts from one token's pools. Their vaults, positions, tick arrays and extensions are
found by equi-joins within the same dump. Accounts reference their pool by its 32-byte key, so the
join keys are binary and only the accounts that belong to the token are decoded.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poolscope.functions.base58 import from_base58, to_base58
from poolscope.functions.bitmaps import (
    is_outside_bitmap,
    flagged_starts,
    tick_array_start,
)
from poolscope.functions.numbers import whole_tokens
from poolscope.operators.accounts import (
    decode_fields,
    is_valid_account,
    key_at,
    lookup_accounts,
    token_side,
)
from poolscope.sources import layouts, schemas
from poolscope.sources.layouts import LAYOUTS, POOL_LAYOUTS, AccountLayout
from poolscope.venues import DEFAULT_PROGRAMS, PROGRAM_LABELS, TIMESTAMP_COL, Programs

POOL_IN_DUMP = ["pool", TIMESTAMP_COL]

# Pools and positions must match their layout's size exactly; other accounts may be oversized.
_EXACT_SIZE_LAYOUTS = (
    layouts.ORCA_POSITION,
    layouts.RAYDIUM_PERSONAL_POSITION,
    layouts.RAYDIUM_PROTOCOL_POSITION,
)


def select_pools(
    accounts: DataFrame, venue: str, token: str, programs: Programs = DEFAULT_PROGRAMS
) -> DataFrame:
    """Return valid pools of ``venue`` that trade ``token``, deduplicated per dump, with join keys."""
    layout = POOL_LAYOUTS[venue]
    is_token_pool = (
        is_valid_account(layout, programs, exact_size=True)
        & token_side(layout, token).isNotNull()
    )
    vaults = (to_base58(key_at(layout.offset(vault))) for vault in layout.vaults)
    return (
        accounts.filter(is_token_pool)
        .selectExpr("address AS pool", TIMESTAMP_COL, "data")
        .distinct()
        .withColumns(
            {
                "pool_key": from_base58(F.col("pool")),
                "vault_addresses": F.array(*vaults),
            }
        )
    )


def attach_vaults(pools: DataFrame, token_accounts: DataFrame) -> DataFrame:
    """Add ``vault_a`` and ``vault_b`` structs, dropping pools whose dump lacks either vault.

    Both vaults are looked up in a single join, so the token accounts are scanned once.
    """
    vault_addresses = pools.select(
        *POOL_IN_DUMP, F.posexplode("vault_addresses").alias("side", "address")
    )
    vault_cols = [name for name in token_accounts.columns if name != TIMESTAMP_COL]
    vault_lookup = token_accounts.select(
        "address", TIMESTAMP_COL, F.struct(*vault_cols).alias("vault")
    )
    vaults = (
        lookup_accounts(vault_addresses, vault_lookup)
        .groupBy(*POOL_IN_DUMP)
        .agg(
            F.expr("first(vault) FILTER (WHERE side = 0) AS vault_a"),
            F.expr("first(vault) FILTER (WHERE side = 1) AS vault_b"),
        )
        .filter("vault_a IS NOT NULL AND vault_b IS NOT NULL")
    )
    return pools.join(vaults, POOL_IN_DUMP)


def pool_children(
    accounts: DataFrame,
    pools: DataFrame,
    child_layouts: Sequence[AccountLayout],
    programs: Programs = DEFAULT_PROGRAMS,
) -> DataFrame:
    """Find the distinct valid accounts of ``child_layouts`` that reference ``pools``, in one scan.

    Adds ``pool`` and ``kind``, the name of the account's layout.
    """
    return (
        _pool_references(accounts, child_layouts, programs)
        .join(
            pools.select("pool", "pool_key", TIMESTAMP_COL), ["pool_key", TIMESTAMP_COL]
        )
        .select("pool", TIMESTAMP_COL, "kind", "address", "data")
        .distinct()
    )


def child_kinds(venue: str) -> list[AccountLayout]:
    """Return the account layouts of ``venue`` that reference a pool."""
    return [layout for layout in LAYOUTS if layout.venue == venue and layout.pool_field]


def orphan_accounts(
    accounts: DataFrame, venue: str, programs: Programs = DEFAULT_PROGRAMS
) -> DataFrame:
    """Return accounts whose pool is invalid or missing from their dump; snapshots exclude them."""
    pools = (
        accounts.filter(
            is_valid_account(POOL_LAYOUTS[venue], programs, exact_size=True)
        )
        .dropDuplicates(["address", TIMESTAMP_COL])
        .select(from_base58(F.col("address")).alias("pool_key"), TIMESTAMP_COL)
    )
    return (
        _pool_references(accounts, child_kinds(venue), programs)
        .drop("data")
        .join(pools, ["pool_key", TIMESTAMP_COL], "left_anti")
        .distinct()
        .select(
            to_base58(F.col("pool_key")).alias("pool"), TIMESTAMP_COL, "kind", "address"
        )
    )


def orca_pool_records(pools: DataFrame, token: str) -> DataFrame:
    """Build ``orca_pools_raw`` rows from pools with their vaults attached."""
    schema = schemas.ORCA_POOLS.schema
    decoded = decode_fields(
        pools, layouts.ORCA_POOL, ["pool", TIMESTAMP_COL, "vault_a", "vault_b"]
    )
    decoded = decoded.withColumn("token", F.lit(token))
    state_cols = _to_raw_schema(
        decoded, schema["whirlpool"].dataType, {"pubkey": "pool"}
    )
    vault_fields = schema["token_vault_a_amount"].dataType.names
    vaults = (
        F.struct(*(f"vault_{side}.{name}" for name in vault_fields)).alias(
            f"token_vault_{side}_amount"
        )
        for side in "ab"
    )
    return decoded.select(
        F.struct(*state_cols).alias("whirlpool"), *vaults, TIMESTAMP_COL
    )


def orca_tick_records(children: DataFrame, pools: DataFrame) -> DataFrame:
    """Build ``orca_ticks_raw`` rows: each pool with its tick arrays, by ascending start index."""
    dtype = schemas.ORCA_TICKS.schema["tick_arrays"].dataType
    arrays = _decode_children(
        children, layouts.ORCA_TICK_ARRAY, ["startTickIndex", "ticks"]
    )
    item = F.struct("address", "startTickIndex", "ticks", "pool").cast(
        dtype.elementType
    )
    return nest_tick_arrays(pools, arrays, item).selectExpr(
        "pool", "items AS tick_arrays", TIMESTAMP_COL
    )


def orca_position_records(children: DataFrame) -> DataFrame:
    """Build ``orca_positions_raw`` rows."""
    decoded = _decode_children(children, layouts.ORCA_POSITION)
    column_overrides = {
        "pubkey": "address",
        "fee_growth_ckpt_a": "feeGrowthCheckpointA",
        "fee_growth_ckpt_b": "feeGrowthCheckpointB",
    }
    return decoded.select(
        *_to_raw_schema(decoded, schemas.ORCA_POSITIONS.schema, column_overrides)
    )


def raydium_pool_records(
    children: DataFrame, pools: DataFrame, compat: bool = False
) -> DataFrame:
    """Build ``raydium_pools_raw`` rows from pools with their vaults attached.

    For ``compat`` see ``functions.bitmaps.tick_array_start``.
    """

    def build_vault_struct(name: str) -> Column:
        amount = F.col(f"{name}.amount")
        decimals = F.col(f"{name}.decimals")
        scaled_amount = whole_tokens(amount, decimals)
        return F.struct(
            f"{name}.address",
            amount.alias("balance"),
            decimals,
            scaled_amount.alias("amount"),
        )

    accounts = pools.withColumns({"address": F.col("pool"), "space": F.length("data")})
    passthrough_cols = ["pool", TIMESTAMP_COL, "address", "space", "vault_a", "vault_b"]
    decoded = decode_fields(accounts, layouts.RAYDIUM_POOL, passthrough_cols)
    array_start = tick_array_start(F.col("tickCurrent"), F.col("tickSpacing"), compat)
    return attach_bitmap_extension(decoded, children).select(
        F.col(TIMESTAMP_COL).alias("timestamp"),
        _account_envelope(layouts.RAYDIUM_POOL).alias("pool"),
        "extension",
        F.col("tickCurrent").alias("currentTick"),
        "tickSpacing",
        array_start.alias("currentArrayStart"),
        build_vault_struct("vault_a").alias("tokenVault0"),
        build_vault_struct("vault_b").alias("tokenVault1"),
        TIMESTAMP_COL,
    )


def raydium_tick_records(
    children: DataFrame, pools: DataFrame, compat: bool = False
) -> DataFrame:
    """Build ``raydium_ticks_raw`` rows, with ``tickArrays`` as a typed map from address to array."""
    arrays = _decode_children(
        resolve_tick_arrays(children, pools, compat), layouts.RAYDIUM_TICK_ARRAY
    )
    entry = F.struct("address", _account_envelope(layouts.RAYDIUM_TICK_ARRAY))
    nested = nest_tick_arrays(pools, arrays, entry)
    return nested.select(
        "pool", F.map_from_entries("items").alias("tickArrays"), TIMESTAMP_COL
    )


def raydium_position_records(children: DataFrame, layout: AccountLayout) -> DataFrame:
    """Build rows for the personal or protocol position table; neither includes the account address."""
    return _decode_children(children, layout).select(
        *layout.record.fields, TIMESTAMP_COL
    )


def resolve_tick_arrays(
    children: DataFrame, pools: DataFrame, compat: bool = False
) -> DataFrame:
    """Return the Raydium tick arrays in use: flagged in the pool's main bitmap or outside its range.

    ``compat`` excludes out-of-range arrays to match the legacy raw history, which can offset the
    resulting liquidity curves.
    """
    layout = layouts.RAYDIUM_TICK_ARRAY
    bitmap_words, spacing, start_index = map(
        F.col, ("tickArrayBitmap", "tickSpacing", "startTickIndex")
    )
    bitmaps = decode_fields(
        pools, layouts.RAYDIUM_POOL, POOL_IN_DUMP, ["tickSpacing", "tickArrayBitmap"]
    ).withColumn("flagged", flagged_starts(bitmap_words, spacing))
    in_use = F.array_contains("flagged", start_index)
    if not compat:
        in_use |= is_outside_bitmap(start_index, bitmap_words, spacing)
    arrays = children.filter(F.col("kind") == layout.name)
    return (
        decode_fields(arrays, layout, children.columns, ["startTickIndex"])
        .join(bitmaps, POOL_IN_DUMP)
        .filter(in_use)
        .select(children.columns)
    )


def attach_bitmap_extension(pools: DataFrame, children: DataFrame) -> DataFrame:
    """Add each Raydium pool's ``extension`` (null if absent), using the lowest address if several exist."""
    layout = layouts.RAYDIUM_BITMAP_EXTENSION
    extension_type = schemas.RAYDIUM_POOLS.schema["extension"].dataType
    envelope = (
        _account_envelope(layout).withField("error", F.lit(None)).cast(extension_type)
    )
    extensions = (
        _decode_children(children, layout)
        .groupBy(*POOL_IN_DUMP)
        .agg(F.min_by(envelope, "address").alias("extension"))
    )
    return pools.join(extensions, POOL_IN_DUMP, "left")


def nest_tick_arrays(pools: DataFrame, arrays: DataFrame, item: Column) -> DataFrame:
    """Collect one ``item`` per tick array into each pool's ``items``, by ascending start index.

    Pools without tick arrays get an empty list. The raw tables require this list, and its size is
    bounded: a pool's arrays in one dump cover disjoint parts of the valid tick range, so there are
    at most about 15,000.
    """
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("startTickIndex", item.alias("item")))
    )
    nested = arrays.groupBy(*POOL_IN_DUMP).agg(sorted_entries["item"].alias("items"))
    return (
        pools.select(*POOL_IN_DUMP)
        .join(nested, POOL_IN_DUMP, "left")
        .withColumn("items", F.coalesce("items", F.array()))
    )


def _pool_references(
    accounts: DataFrame, child_layouts: Sequence[AccountLayout], programs: Programs
) -> DataFrame:
    """Return valid accounts of ``child_layouts`` with their ``kind`` and referenced ``pool_key``."""
    references = (
        F.when(
            is_valid_account(
                layout, programs, exact_size=layout in _EXACT_SIZE_LAYOUTS
            ),
            F.struct(
                F.lit(layout.name).alias("kind"),
                key_at(layout.offset(layout.pool_field)).alias("pool_key"),
            ),
        )
        for layout in child_layouts
    )
    return (
        accounts.filter(
            F.col("owner").isin(*{programs[layout.venue] for layout in child_layouts})
        )
        .select(
            "address", TIMESTAMP_COL, "data", F.inline(F.array(F.coalesce(*references)))
        )
        .filter("kind IS NOT NULL")
    )


def _decode_children(
    children: DataFrame, layout: AccountLayout, fields: Sequence[str] | None = None
) -> DataFrame:
    """Decode the child accounts of one layout, reusing the base58 pool address from the join."""
    accounts = children.filter(F.col("kind") == layout.name).withColumn(
        "space", F.length("data")
    )
    fields = [
        name for name in fields or layout.record.fields if name != layout.pool_field
    ]
    decoded = decode_fields(
        accounts, layout, ["address", "pool", TIMESTAMP_COL, "space"], fields
    )
    return decoded.withColumn(layout.pool_field, F.col("pool"))


def _account_envelope(layout: AccountLayout) -> Column:
    return F.expr(f"""struct(
            address,
            struct(
                '{layout.name}' AS name,
                struct({", ".join(layout.record.fields)}) AS data,
                'account' AS type) AS parsed,
            '{PROGRAM_LABELS[layout.venue]}' AS program,
            space)""")


def _to_raw_schema(
    decoded: DataFrame, schema: StructType, column_overrides: Mapping[str, str]
) -> list[Column]:
    """Cast and rename decoded camelCase columns to the snake_case ``schema``, including nested fields."""
    source_cols = {
        re.sub("(?=[A-Z])", "_", name).lower(): name for name in decoded.columns
    }
    source_cols.update(column_overrides)
    return [
        F.col(source_cols[field.name]).cast(field.dataType).alias(field.name)
        for field in schema
    ]
