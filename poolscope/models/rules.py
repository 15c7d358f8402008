"""Data quality rule definitions: 74 not-null rules and 4 uniqueness rules."""

from poolscope.venues import TIMESTAMP_COL

# Maps each table name to the columns that must not be null.
NOT_NULL = {
    "orca_pools_raw": ("whirlpool", TIMESTAMP_COL),
    "raydium_pools_raw": ("timestamp", TIMESTAMP_COL),
    "raydium_ticks_raw": ("pool", TIMESTAMP_COL),
    "raydium_pools_positions_raw": ("poolId", TIMESTAMP_COL),
    "raydium_personal_position_raw": ("nftMint", "poolId", TIMESTAMP_COL),
    "stg_orca_pools_raw": (
        "pool_address",
        "whirlpools_config",
        "token_mint_a",
        "token_mint_b",
        "token_vault_a",
        "token_vault_b",
        TIMESTAMP_COL,
    ),
    "stg_raydium_pools_raw": (
        "pool_address",
        "program",
        "space",
        "amm_config",
        "owner",
        "token_mint_0",
        "token_mint_1",
        "token_vault_0",
        "token_vault_1",
        "mint_decimals_0",
        "mint_decimals_1",
        "pool_name",
        "pool_type",
        TIMESTAMP_COL,
    ),
    "orca_pools_metadata": (
        "pool_address",
        "token_mint_a",
        "token_mint_b",
        "token_a_amount",
        "token_b_amount",
        "tick_spacing",
        "sqrt_price",
        "liquidity",
        "tick_current_index",
        "fee_rate",
        "protocol_fee_rate",
        TIMESTAMP_COL,
    ),
    "orca_pools_tokens_amount": (
        "pool_address",
        "token_mint_a",
        "token_mint_b",
        "token_a_amount",
        "token_b_amount",
    ),
    "orca_pools_liquidity_distribution": ("pool", "tick_index", "active_liquidity"),
    "raydium_pools_metadata": (
        "pool_address",
        "token_mint_0",
        "token_mint_1",
        "mint_decimals_0",
        "mint_decimals_1",
        "token_vault_0_amount",
        "token_vault_1_amount",
        "token_vault_0_balance",
        "token_vault_1_balance",
        "liquidity",
        "sqrt_price_x64",
        "tick_current",
        "tick_spacing",
        TIMESTAMP_COL,
    ),
    "raydium_pools_tokens_amount": (
        "pool_address",
        "token_a_mint",
        "token_b_mint",
        "token_a_balance",
        "token_b_balance",
    ),
    "raydium_pools_liquidity_distribution": (
        "poolId",
        "tick_index",
        "active_liquidity",
    ),
}

# Maps each table name to its unique key column.
UNIQUE = {
    "orca_pools_metadata": "pool_address",
    "orca_pools_tokens_amount": "pool_address",
    "raydium_pools_metadata": "pool_address",
    "raydium_pools_tokens_amount": "pool_address",
}
