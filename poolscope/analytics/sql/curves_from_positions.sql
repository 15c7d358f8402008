-- At each bound, the liquidity and number of the positions whose range covers it.
WITH
funded AS (SELECT * FROM current_positions WHERE liquidity > 0),
bounds AS (SELECT DISTINCT venue, pool, unnest([tick_lower, tick_upper]) AS tick_index FROM funded)
SELECT b.venue, b.pool, tick_index, coalesce(sum(liquidity), 0) AS active_liquidity,
    count(position_id) AS positions
FROM bounds b
LEFT JOIN funded f
    ON f.venue = b.venue AND f.pool = b.pool
    AND tick_lower <= tick_index AND tick_index < tick_upper
GROUP BY ALL
