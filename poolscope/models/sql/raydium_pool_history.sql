-- Every Raydium pool row, flattened and typed.
SELECT
    pool ->> 'address' AS pool_address,
    pool ->> 'program' AS program,
    pool ->> 'space' AS space,
    (state -> 'bump')::INTEGER[] AS bump,
    state ->> 'ammConfig' AS amm_config,
    state ->> 'owner' AS owner,
    state ->> 'observationKey' AS observation_key,
    state ->> 'openTime' AS open_time,
    (state ->> 'status')::BIGINT AS status,
    state ->> 'tokenMint0' AS token_mint_0,
    state ->> 'tokenMint1' AS token_mint_1,
    state ->> 'tokenVault0' AS token_vault_0,
    state ->> 'tokenVault1' AS token_vault_1,
    (state ->> 'mintDecimals0')::INTEGER AS mint_decimals_0,
    (state ->> 'mintDecimals1')::INTEGER AS mint_decimals_1,
    TRY_CAST(regexp_extract(tokenVault0 ->> 'amount', '^-?\d+(\.\d+)?$') AS DOUBLE)
        AS token_vault_0_amount,
    TRY_CAST(regexp_extract(tokenVault1 ->> 'amount', '^-?\d+(\.\d+)?$') AS DOUBLE)
        AS token_vault_1_amount,
    TRY_CAST(regexp_extract(tokenVault0 ->> 'balance', '^-?\d{1,38}$') AS BIGINT)
        AS token_vault_0_balance,
    TRY_CAST(regexp_extract(tokenVault1 ->> 'balance', '^-?\d{1,38}$') AS BIGINT)
        AS token_vault_1_balance,
    TRY_CAST(regexp_extract(state ->> 'swapInAmountToken0', '^-?\d{1,38}$') AS DECIMAL(38, 0))
        AS swap_in_amount_token_0,
    TRY_CAST(regexp_extract(state ->> 'swapInAmountToken1', '^-?\d{1,38}$') AS DECIMAL(38, 0))
        AS swap_in_amount_token_1,
    TRY_CAST(regexp_extract(state ->> 'swapOutAmountToken0', '^-?\d{1,38}$') AS DECIMAL(38, 0))
        AS swap_out_amount_token_0,
    TRY_CAST(regexp_extract(state ->> 'swapOutAmountToken1', '^-?\d{1,38}$') AS DECIMAL(38, 0))
        AS swap_out_amount_token_1,
    state ->> 'feeGrowthGlobal0X64' AS fee_growth_global_0_x64,
    state ->> 'feeGrowthGlobal1X64' AS fee_growth_global_1_x64,
    TRY_CAST(regexp_extract(state ->> 'fundFeesToken0', '^-?\d{1,38}$') AS DECIMAL(20, 0))
        AS fund_fees_token_0,
    TRY_CAST(regexp_extract(state ->> 'fundFeesToken1', '^-?\d{1,38}$') AS DECIMAL(20, 0))
        AS fund_fees_token_1,
    TRY_CAST(regexp_extract(state ->> 'protocolFeesToken0', '^-?\d{1,38}$') AS DECIMAL(20, 0))
        AS protocol_fees_token_0,
    TRY_CAST(regexp_extract(state ->> 'protocolFeesToken1', '^-?\d{1,38}$') AS DECIMAL(20, 0))
        AS protocol_fees_token_1,
    TRY_CAST(regexp_extract(state ->> 'totalFeesToken0', '^-?\d{1,38}$') AS DECIMAL(20, 0))
        AS total_fees_token_0,
    TRY_CAST(regexp_extract(state ->> 'totalFeesToken1', '^-?\d{1,38}$') AS DECIMAL(20, 0))
        AS total_fees_token_1,
    TRY_CAST(regexp_extract(state ->> 'totalFeesClaimedToken0', '^-?\d{1,38}$') AS DECIMAL(20, 0))
        AS total_fees_claimed_token_0,
    TRY_CAST(regexp_extract(state ->> 'totalFeesClaimedToken1', '^-?\d{1,38}$') AS DECIMAL(20, 0))
        AS total_fees_claimed_token_1,
    TRY_CAST(regexp_extract(state ->> 'liquidity', '^-?\d{1,38}$') AS DECIMAL(38, 0)) AS liquidity,
    TRY_CAST(regexp_extract(state ->> 'sqrtPriceX64', '^-?\d{1,38}$') AS DECIMAL(38, 0))
        AS sqrt_price_x64,
    (state ->> 'tickCurrent')::BIGINT AS tick_current,
    (state ->> 'tickSpacing')::INTEGER AS tick_spacing,
    (state -> 'padding')::INTEGER[] AS padding,
    (state -> 'padding1')::VARCHAR[] AS padding_1,
    (state -> 'padding2')::VARCHAR[] AS padding_2,
    (state ->> 'padding3')::INTEGER AS padding_3,
    (state ->> 'padding4')::INTEGER AS padding_4,
    state ->> 'recentEpoch' AS recent_epoch,
    from_json(state -> 'rewardInfos', '[{
        "rewardState": "INTEGER", "openTime": "VARCHAR", "endTime": "VARCHAR",
        "lastUpdateTime": "VARCHAR", "emissionsPerSecondX64": "VARCHAR",
        "rewardTotalEmissioned": "VARCHAR", "rewardClaimed": "VARCHAR", "tokenMint": "VARCHAR",
        "tokenVault": "VARCHAR", "authority": "VARCHAR", "rewardGrowthGlobalX64": "VARCHAR"}]')
        AS reward_infos,
    (state -> 'tickArrayBitmap')::VARCHAR[] AS tick_array_bitmap,
    pool ->> '$.parsed.name' AS pool_name,
    pool ->> '$.parsed.type' AS pool_type,
    extraction_timestamp::TIMESTAMP AS extraction_timestamp
FROM (SELECT *, pool -> '$.parsed.data' AS state FROM raydium_pools_raw)
