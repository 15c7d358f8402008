-- The tokens in each curve's segments within 2 percent above and below the price.
WITH segments AS (
    SELECT venue, pool, ts, root, greatest(active, 0)::DOUBLE AS level,
        pow(1.0001, tick_index / 2) AS low,
        pow(1.0001, lead(tick_index, 1, tick_index) OVER along / 2) AS high
    FROM merged_ticks JOIN priced_states USING (venue, pool, ts)
    WINDOW along AS (PARTITION BY venue, pool, ts ORDER BY tick_index)
)
SELECT venue, pool, ts AS extraction_timestamp,
    sum(level * greatest(1 / greatest(low, root) - 1 / least(high, root * sqrt(1.02)), 0))
        AS depth_a,
    sum(level * greatest(least(high, root) - greatest(low, root * sqrt(0.98)), 0)) AS depth_b
FROM segments
GROUP BY ALL
