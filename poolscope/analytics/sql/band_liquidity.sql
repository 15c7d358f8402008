-- Mean liquidity per band: each net counts for as many of the band's ticks as lie at or above it.
WITH bands AS (
    SELECT venue, pool, ts, (floor(current_tick / 100)::BIGINT + unnest(range(-10, 11))) * 100
        AS band_start
    FROM pool_states
    WHERE current_tick IS NOT NULL
)
SELECT venue, pool, ts AS extraction_timestamp, band_start,
    sum(net * least(greatest(band_start + 100 - tick_index, 0), 100))::DOUBLE / 100
        AS mean_liquidity
FROM bands JOIN merged_ticks USING (venue, pool, ts)
GROUP BY ALL
