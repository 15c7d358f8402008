-- Whether each curve closes at zero and meets the stated liquidity.
WITH sums AS (
    SELECT venue, pool, ts AS extraction_timestamp, liquidity AS stated_liquidity,
        CASE WHEN current_tick IS NOT NULL
            THEN coalesce(sum(net) FILTER (tick_index <= current_tick), 0) END AS curve_liquidity,
        coalesce(sum(net), 0) AS closing_liquidity
    FROM pool_states
    SEMI JOIN tick_rows USING (venue, ts)
    LEFT JOIN merged_ticks USING (venue, pool, ts)
    GROUP BY venue, pool, ts, liquidity, current_tick
)
SELECT *,
    CASE WHEN closing_liquidity != 0 THEN 'open_curve'
        WHEN stated_liquidity = curve_liquidity THEN 'ok'
        WHEN stated_liquidity != curve_liquidity THEN 'mismatch'
        ELSE 'unknown' END AS status
FROM sums
