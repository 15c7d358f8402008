-- The start of each Raydium state's current tick array, beside the stored one.
SELECT DISTINCT pool ->> 'address' AS pool, extraction_timestamp::TIMESTAMP AS extraction_timestamp,
    currentTick AS current_tick, tickSpacing AS tick_spacing, currentArrayStart AS stored_start,
    floor(currentTick / (60 * tickSpacing))::BIGINT * 60 * tickSpacing AS array_start,
    array_start = stored_start AS agrees
FROM raydium_pools_raw
