-- Every Orca pool row, flattened and typed.
SELECT
    whirlpool ->> 'pubkey' AS pool_address,
    whirlpool ->> 'token' AS pool_token,
    (whirlpool -> 'whirlpool_bump')::INTEGER[] AS whirlpool_bump,
    whirlpool ->> 'whirlpools_config' AS whirlpools_config,
    whirlpool ->> 'token_mint_a' AS token_mint_a,
    whirlpool ->> 'token_mint_b' AS token_mint_b,
    whirlpool ->> 'token_vault_a' AS token_vault_a,
    whirlpool ->> 'token_vault_b' AS token_vault_b,
    TRY_CAST(regexp_extract(token_vault_a_amount ->> 'amount', '^-?\d{1,38}$') AS BIGINT)
        AS token_a_amount,
    TRY_CAST(regexp_extract(token_vault_b_amount ->> 'amount', '^-?\d{1,38}$') AS BIGINT)
        AS token_b_amount,
    (whirlpool ->> 'tick_spacing')::INTEGER AS tick_spacing,
    (whirlpool -> 'tick_spacing_seed')::INTEGER[] AS tick_spacing_seed,
    TRY_CAST(regexp_extract(whirlpool ->> 'sqrt_price', '^-?\d{1,38}$') AS DECIMAL(38, 0))
        AS sqrt_price,
    TRY_CAST(regexp_extract(whirlpool ->> 'liquidity', '^-?\d{1,38}$') AS DECIMAL(38, 0))
        AS liquidity,
    (whirlpool ->> 'tick_current_index')::INTEGER AS tick_current_index,
    (whirlpool ->> 'fee_rate')::INTEGER AS fee_rate,
    (whirlpool ->> 'protocol_fee_rate')::INTEGER AS protocol_fee_rate,
    whirlpool ->> 'fee_growth_global_a' AS fee_growth_global_a,
    whirlpool ->> 'fee_growth_global_b' AS fee_growth_global_b,
    TRY_CAST(regexp_extract(whirlpool ->> 'protocol_fee_owed_a', '^-?\d{1,38}$') AS DECIMAL(20, 0))
        AS protocol_fee_owed_a,
    TRY_CAST(regexp_extract(whirlpool ->> 'protocol_fee_owed_b', '^-?\d{1,38}$') AS DECIMAL(20, 0))
        AS protocol_fee_owed_b,
    from_json(whirlpool -> 'reward_infos', '[{
        "mint": "VARCHAR", "vault": "VARCHAR", "authority": "VARCHAR",
        "emissions_per_second_x64": "VARCHAR", "growth_global_x64": "VARCHAR"}]') AS reward_infos,
    (whirlpool ->> 'reward_last_updated_timestamp')::DECIMAL(20, 0)
        AS reward_last_updated_timestamp,
    extraction_timestamp::TIMESTAMP AS extraction_timestamp
FROM orca_pools_raw
