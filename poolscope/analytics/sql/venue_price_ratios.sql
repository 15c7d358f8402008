-- Each Orca quote beside the same pair's nearest Raydium quote within 30 minutes.
WITH quotes AS (
    SELECT * FROM priced_states
    WHERE liquidity > 0
    QUALIFY row_number() OVER (
        PARTITION BY venue, mint_a, mint_b, ts ORDER BY liquidity DESC, pool
    ) = 1
)
SELECT mint_a, mint_b, o.ts AS orca_timestamp, r.ts AS raydium_timestamp,
    o.pool AS orca_pool, r.pool AS raydium_pool, o.price AS orca_price, r.price AS raydium_price,
    r.price / o.price AS price_ratio
FROM quotes o JOIN quotes r USING (mint_a, mint_b)
WHERE o.venue = 'orca' AND r.venue = 'raydium' AND abs(epoch_us(o.ts) - epoch_us(r.ts)) <= 1800e6
QUALIFY row_number() OVER (
    PARTITION BY mint_a, mint_b, o.ts ORDER BY abs(epoch_us(o.ts) - epoch_us(r.ts)), r.ts
) = 1
