-- The time of each raw table's latest snapshot.
SELECT raw_table, latest::TIMESTAMP AS extraction_timestamp
FROM (
    SELECT 'orca_pools_raw', max(extraction_timestamp)
    FROM orca_pools_raw
    UNION ALL
    SELECT 'orca_ticks_raw', max(extraction_timestamp)
    FROM orca_ticks_raw
    UNION ALL
    SELECT 'orca_positions_raw', max(extraction_timestamp)
    FROM orca_positions_raw
    UNION ALL
    SELECT 'raydium_pools_raw', max(extraction_timestamp)
    FROM raydium_pools_raw
    UNION ALL
    SELECT 'raydium_ticks_raw', max(extraction_timestamp)
    FROM raydium_ticks_raw
    UNION ALL
    SELECT 'raydium_pools_positions_raw', max(extraction_timestamp)
    FROM raydium_pools_positions_raw
    UNION ALL
    SELECT 'raydium_personal_position_raw', max(extraction_timestamp)
    FROM raydium_personal_position_raw
) AS newest (raw_table, latest)
