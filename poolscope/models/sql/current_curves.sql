-- The running sum of net liquidity over each pool's current ticks.
SELECT venue, pool, tick_index,
    sum(net) FILTER (tick_index IS NOT NULL) OVER (
        PARTITION BY venue, pool ORDER BY tick_index, net NULLS LAST ROWS UNBOUNDED PRECEDING
    ) AS active_liquidity
FROM current_ticks
