-- Per position: observations, those in range, and the longest distance from one in range.
WITH observed AS (
    SELECT p.venue, position_id, tick_lower <= current_tick AND current_tick < tick_upper AS inside,
        row_number() OVER (PARTITION BY p.venue, position_id ORDER BY p.ts) AS place
    FROM (SELECT * FROM all_positions WHERE liquidity > 0) p
    ASOF JOIN (SELECT * FROM pool_states WHERE current_tick IS NOT NULL) s
        ON p.venue = s.venue AND p.pool = s.pool AND p.ts >= s.ts
)
SELECT venue, position_id, count(*) AS observations, count(*) FILTER (inside) AS in_range,
    max(place - last_inside) AS longest_out
FROM (
    SELECT *, max(if(inside, place, 0)) OVER (PARTITION BY venue, position_id ORDER BY place)
        AS last_inside
    FROM observed
)
GROUP BY ALL
