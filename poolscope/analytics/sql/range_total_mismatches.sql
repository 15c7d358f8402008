-- The Raydium ranges whose protocol position differs from the sum of the personal positions.
WITH
protocol AS (
    SELECT DISTINCT poolId AS pool, tickLowerIndex AS tick_lower, tickUpperIndex AS tick_upper,
        extraction_timestamp::TIMESTAMP AS ts,
        TRY_CAST(regexp_extract(liquidity, '^-?\d{1,38}$') AS DECIMAL(38, 0)) AS protocol_liquidity
    FROM raydium_pools_positions_raw
),
personal AS (
    SELECT pool, tick_lower, tick_upper, ts, sum(liquidity) AS personal_liquidity, count(*)
        AS number
    FROM all_positions
    WHERE venue = 'raydium'
    GROUP BY ALL
)
SELECT pool AS poolId, tick_lower AS tickLowerIndex, tick_upper AS tickUpperIndex,
    ts AS extraction_timestamp, protocol_liquidity, personal_liquidity,
    coalesce(number, 0) AS personal_positions
FROM protocol FULL JOIN personal USING (pool, tick_lower, tick_upper, ts)
WHERE ts IN (SELECT ts FROM protocol INTERSECT SELECT ts FROM personal)
    AND coalesce(protocol_liquidity, 0) != coalesce(personal_liquidity, 0)
