-- How many values of each liquidity and balance field are valid, missing, malformed or too wide.
WITH
orca_slots AS (SELECT unnest(ticks) AS slot FROM orca_tick_arrays),
raydium_slots AS (
    SELECT unnest(json_extract(nullif(ticks, ''), '$[*]')) AS slot FROM raydium_tick_arrays
),
fields (table_name, field, texts) AS (
    SELECT 'orca_ticks_raw', 'liquidity_net', list(slot.liquidity_net) FROM orca_slots
    UNION ALL SELECT 'orca_ticks_raw', 'liquidity_gross', list(slot.liquidity_gross) FROM orca_slots
    UNION ALL SELECT 'raydium_ticks_raw', 'liquidityNet', list(slot ->> 'liquidityNet')
        FROM raydium_slots
    UNION ALL SELECT 'raydium_ticks_raw', 'liquidityGross', list(slot ->> 'liquidityGross')
        FROM raydium_slots
    UNION ALL SELECT 'orca_positions_raw', 'liquidity', list(liquidity) FROM orca_positions_raw
    UNION ALL SELECT 'raydium_pools_positions_raw', 'liquidity', list(liquidity)
        FROM raydium_pools_positions_raw
    UNION ALL SELECT 'raydium_personal_position_raw', 'liquidity', list(liquidity)
        FROM raydium_personal_position_raw
    UNION ALL SELECT 'orca_pools_raw', 'amount',
        list(token_vault_a_amount ->> 'amount') || list(token_vault_b_amount ->> 'amount')
    FROM orca_pools_raw
    UNION ALL SELECT 'raydium_pools_raw', 'balance',
        list(tokenVault0 ->> 'balance') || list(tokenVault1 ->> 'balance')
    FROM raydium_pools_raw
),
judged AS (
    SELECT table_name, field, [
        CASE WHEN t IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(t, '-?\d+') THEN 'malformed'
            WHEN length(ltrim(t, '-')) > 38 THEN 'too_wide'
            WHEN field IN ('amount', 'balance') AND TRY_CAST(t AS BIGINT) IS NULL THEN 'too_wide'
            ELSE 'valid' END
        FOR t IN coalesce(texts, [])
    ] AS verdicts
    FROM fields
)
SELECT
    table_name, field,
    len([v FOR v IN verdicts IF v = 'valid']) AS valid,
    len([v FOR v IN verdicts IF v = 'missing']) AS missing,
    len([v FOR v IN verdicts IF v = 'malformed']) AS malformed,
    len([v FOR v IN verdicts IF v = 'too_wide']) AS too_wide
FROM judged
