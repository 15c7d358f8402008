-- The rows of each raw table in each of its snapshots, repeats included.
SELECT raw_table, extraction_timestamp::TIMESTAMP AS extraction_timestamp, count(*) AS row_count
FROM (
    SELECT 'orca_pools_raw' AS raw_table, extraction_timestamp FROM orca_pools_raw
    UNION ALL SELECT 'orca_ticks_raw', extraction_timestamp FROM orca_ticks_raw
    UNION ALL SELECT 'orca_positions_raw', extraction_timestamp FROM orca_positions_raw
    UNION ALL SELECT 'raydium_pools_raw', extraction_timestamp FROM raydium_pools_raw
    UNION ALL SELECT 'raydium_ticks_raw', extraction_timestamp FROM raydium_ticks_raw
    UNION ALL SELECT 'raydium_pools_positions_raw', extraction_timestamp
        FROM raydium_pools_positions_raw
    UNION ALL SELECT 'raydium_personal_position_raw', extraction_timestamp
        FROM raydium_personal_position_raw
)
GROUP BY ALL
