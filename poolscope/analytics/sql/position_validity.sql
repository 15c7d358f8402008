-- Maximal stretches of consecutive runs in which a position is unchanged.
WITH runs AS (
    SELECT *, row_number() OVER in_time AS run, lead(ts) OVER in_time AS next_run
    FROM (SELECT DISTINCT venue, ts FROM all_positions)
    WINDOW in_time AS (PARTITION BY venue ORDER BY ts)
)
SELECT venue, position_id, min(ts) AS valid_from, last(next_run ORDER BY ts) AS valid_to,
    pool, tick_lower, tick_upper, liquidity
FROM (
    SELECT *, run - row_number() OVER (
        PARTITION BY venue, position_id, pool, tick_lower, tick_upper, liquidity ORDER BY ts
    ) AS stretch
    FROM all_positions JOIN runs USING (venue, ts)
)
GROUP BY venue, position_id, pool, tick_lower, tick_upper, liquidity, stretch
