-- Each Raydium state's flagged arrays, those without a fetched array, and its extension's flags.
WITH
states AS (
    SELECT DISTINCT pool ->> 'address' AS pool, extraction_timestamp::TIMESTAMP
        AS extraction_timestamp,
        CASE WHEN (extension ->> '$.parsed.data') IS NOT NULL THEN coalesce(list_sum([
            bit_count(TRY_CAST(regexp_extract(word, '^\d+$') AS UBIGINT)::HUGEINT)::INTEGER
            FOR word IN json_extract_string(extension, '$.parsed.data.*[*][*]')
        ]), 0)::INTEGER END AS beyond_arrays
    FROM raydium_pools_raw SEMI JOIN raydium_ticks_raw USING (extraction_timestamp)
),
fetched AS (
    SELECT DISTINCT pool, ts AS extraction_timestamp, first_tick AS start_tick, true AS found
    FROM distinct_tick_arrays
    WHERE venue = 'raydium'
),
lists AS (
    SELECT pool, extraction_timestamp, list(start_tick ORDER BY start_tick) AS flagged,
        list(start_tick ORDER BY start_tick) FILTER (found IS NULL) AS missing
    FROM flagged_tick_arrays LEFT JOIN fetched USING (pool, extraction_timestamp, start_tick)
    GROUP BY ALL
)
SELECT pool, extraction_timestamp, coalesce(flagged, []) AS flagged_starts,
    coalesce(missing, []) AS missing_starts, beyond_arrays
FROM states LEFT JOIN lists USING (pool, extraction_timestamp)
