-- One row per tick array of either venue, with its slots as JSON; repeated raw rows count once.
WITH
on_orca AS (
    SELECT pool, extraction_timestamp, unnest(json_extract(tick_arrays, '$[*]')) AS item
    FROM (SELECT DISTINCT * FROM orca_ticks_raw)
),
on_raydium AS (
    SELECT pool, extraction_timestamp,
        unnest(CASE WHEN json_valid(tickArrays) THEN json_extract(tickArrays, '$.*') END) AS item
    FROM (SELECT DISTINCT * FROM raydium_ticks_raw)
)
SELECT
    'orca' AS venue, pool AS row_pool, pool, extraction_timestamp::TIMESTAMP AS ts,
    (item ->> 'start_tick_index')::BIGINT AS first_tick, item -> 'ticks' AS slots
FROM on_orca
UNION ALL
SELECT
    'raydium', pool, coalesce(item ->> '$.parsed.data.poolId', ''), extraction_timestamp::TIMESTAMP,
    (item ->> '$.parsed.data.startTickIndex')::BIGINT, item -> '$.parsed.data.ticks'
FROM on_raydium
