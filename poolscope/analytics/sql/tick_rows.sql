-- The pools and snapshots that have a row in their venue's tick table.
SELECT 'orca' AS venue, pool, extraction_timestamp::TIMESTAMP AS ts FROM orca_ticks_raw
UNION
SELECT 'raydium', pool, extraction_timestamp::TIMESTAMP FROM raydium_ticks_raw
