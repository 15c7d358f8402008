-- One row per pool and snapshot on either venue.
SELECT DISTINCT
    'orca' AS venue,
    whirlpool ->> 'pubkey' AS pool,
    extraction_timestamp::TIMESTAMP AS ts,
    whirlpool ->> 'token_mint_a' AS mint_a,
    whirlpool ->> 'token_mint_b' AS mint_b,
    (whirlpool ->> 'tick_spacing')::BIGINT AS spacing,
    (whirlpool ->> 'tick_current_index')::INTEGER AS current_tick,
    TRY_CAST(regexp_extract(whirlpool ->> 'liquidity', '^-?\d{1,38}$') AS DECIMAL(38, 0))
        AS liquidity,
    TRY_CAST(regexp_extract(whirlpool ->> 'sqrt_price', '^-?\d{1,38}$') AS DECIMAL(38, 0))
        AS sqrt_price,
    TRY_CAST(regexp_extract(token_vault_a_amount ->> 'amount', '^-?\d{1,38}$') AS DECIMAL(38, 0))
        AS reserve_a,
    TRY_CAST(regexp_extract(token_vault_b_amount ->> 'amount', '^-?\d{1,38}$') AS DECIMAL(38, 0))
        AS reserve_b,
    whirlpool ->> 'fee_growth_global_a' AS growth_a,
    whirlpool ->> 'fee_growth_global_b' AS growth_b
FROM orca_pools_raw
UNION
SELECT
    'raydium',
    pool ->> 'address',
    extraction_timestamp::TIMESTAMP,
    pool ->> '$.parsed.data.tokenMint0',
    pool ->> '$.parsed.data.tokenMint1',
    (pool ->> '$.parsed.data.tickSpacing')::BIGINT,
    (pool ->> '$.parsed.data.tickCurrent')::INTEGER,
    TRY_CAST(regexp_extract(pool ->> '$.parsed.data.liquidity', '^-?\d{1,38}$') AS DECIMAL(38, 0)),
    TRY_CAST(regexp_extract(pool ->> '$.parsed.data.sqrtPriceX64', '^-?\d{1,38}$')
        AS DECIMAL(38, 0)),
    TRY_CAST(regexp_extract(tokenVault0 ->> 'balance', '^-?\d{1,38}$') AS DECIMAL(38, 0)),
    TRY_CAST(regexp_extract(tokenVault1 ->> 'balance', '^-?\d{1,38}$') AS DECIMAL(38, 0)),
    pool ->> '$.parsed.data.feeGrowthGlobal0X64',
    pool ->> '$.parsed.data.feeGrowthGlobal1X64'
FROM raydium_pools_raw
