-- One current curve per token pair.
SELECT DISTINCT
    mint_a, mint_b, tick_index,
    coalesce(sum(net) FILTER (venue = 'orca') OVER up_to, 0) AS orca_liquidity,
    coalesce(sum(net) FILTER (venue = 'raydium') OVER up_to, 0) AS raydium_liquidity,
    coalesce(sum(net) OVER up_to, 0) AS total_liquidity
FROM current_ticks
JOIN (
    SELECT venue, pool, mint_a, mint_b FROM pool_states
    QUALIFY ts = max(ts) OVER (PARTITION BY venue, pool)
) USING (venue, pool)
WINDOW up_to AS (PARTITION BY mint_a, mint_b ORDER BY tick_index)
