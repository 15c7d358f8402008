-- What each raw table holds for each pool and snapshot.
WITH items AS (
    SELECT venue, ts, pool, 'pool' AS kind FROM pool_states
    UNION ALL SELECT venue, ts, pool, 'tick row' FROM tick_rows
    UNION ALL SELECT venue, ts, row_pool, 'array' FROM distinct_tick_arrays
    UNION ALL SELECT venue, ts, pool, 'position' FROM all_positions
    UNION ALL SELECT 'raydium', extraction_timestamp::TIMESTAMP, poolId, 'range'
    FROM (SELECT DISTINCT * FROM raydium_pools_positions_raw)
)
SELECT venue, ts AS extraction_timestamp, pool,
    bool_or(kind = 'pool') AS has_pool_row,
    bool_or(kind = 'tick row') AS has_tick_row,
    count(*) FILTER (kind = 'array') AS tick_arrays,
    count(*) FILTER (kind = 'position') AS positions,
    if(venue = 'raydium', count(*) FILTER (kind = 'range'), NULL) AS protocol_positions,
    (sum(count(*) FILTER (kind = 'pool')) OVER (PARTITION BY venue, ts))::BIGINT AS snapshot_pools
FROM items
GROUP BY venue, ts, pool
