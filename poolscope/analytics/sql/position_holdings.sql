-- The tokens that each current position holds.
SELECT venue, position_id, pool, tick_lower <= current_tick AND current_tick < tick_upper
    AS in_range,
    size * (1 / inside - 1 / high) AS amount_a, size * (inside - low) AS amount_b
FROM (
    SELECT p.*, current_tick, p.liquidity::VARCHAR::DOUBLE AS size,
        pow(1.0001, tick_lower / 2) AS low, pow(1.0001, tick_upper / 2) AS high,
        sqrt_price::VARCHAR::DOUBLE / pow(2, 64) AS root,
        CASE WHEN root IS NOT NULL THEN least(greatest(root, low), high) END AS inside
    FROM current_positions p LEFT JOIN pool_states USING (venue, pool, ts)
)
