-- Each current position's value over that of the tokens it held when first priced.
WITH
priced AS (
    SELECT p.*, root AS s1, first(ts) OVER in_time AS since, first(root) OVER in_time AS s0
    FROM all_positions p JOIN priced_states USING (venue, pool, ts)
    WINDOW in_time AS (PARTITION BY venue, position_id ORDER BY ts)
),
limited AS (
    SELECT *, pow(1.0001, tick_lower / 2) AS x, pow(1.0001, tick_upper / 2) AS y,
        least(greatest(s0, x), y) AS c0, least(greatest(s1, x), y) AS c1
    FROM priced SEMI JOIN current_positions USING (venue, ts)
    WHERE liquidity > 0
)
SELECT venue, position_id, pool, since,
    ((1 / c1 - 1 / y) * (s1 * s1) + (c1 - x)) / ((1 / c0 - 1 / y) * (s1 * s1) + (c0 - x))
        AS value_ratio
FROM limited
