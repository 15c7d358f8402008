-- The running rewards of the current pools, per venue and reward token.
WITH
on_orca AS (
    SELECT pool_address, unnest(reward_infos) AS reward
    FROM (SELECT DISTINCT * FROM orca_current_pools)
),
on_raydium AS (
    SELECT pool_address, epoch_us(extraction_timestamp) // 1000000 AS now, unnest(reward_infos)
        AS reward
    FROM (SELECT DISTINCT * FROM raydium_current_pools)
),
running (venue, pool, reward_mint, rate_text) AS (
    SELECT 'orca', pool_address, reward.mint, reward.emissions_per_second_x64 FROM on_orca
    UNION ALL
    SELECT 'raydium', pool_address, reward.tokenMint, reward.emissionsPerSecondX64
    FROM on_raydium
    WHERE TRY_CAST(regexp_extract(reward.openTime, '^-?\d{1,38}$') AS DECIMAL(38, 0)) <= now
        AND TRY_CAST(regexp_extract(reward.endTime, '^-?\d{1,38}$') AS DECIMAL(38, 0)) > now
)
SELECT venue, reward_mint, count(DISTINCT pool) AS pools, sum(rate::DOUBLE * 86400 / pow(2, 64))
    AS per_day
FROM (
    SELECT *, TRY_CAST(regexp_extract(rate_text, '^-?\d{1,38}$') AS DECIMAL(38, 0)) AS rate
    FROM running
)
WHERE reward_mint != repeat('1', 32) AND rate > 0
GROUP BY ALL
