-- One row per Raydium tick array, repeats kept.
SELECT
    coalesce(item ->> 'address', '') AS address,
    coalesce(item ->> 'parsed', '') AS parsed,
    coalesce(item ->> '$.parsed.type', '') AS type,
    coalesce(item ->> '$.parsed.name', '') AS name,
    coalesce(item ->> '$.parsed.data.poolId', '') AS poolId,
    coalesce((item ->> '$.parsed.data.startTickIndex')::BIGINT, 0) AS startTickIndex,
    coalesce(item ->> '$.parsed.data.ticks', '') AS ticks,
    extraction_timestamp::TIMESTAMP AS extraction_timestamp
FROM (
    SELECT extraction_timestamp,
        unnest(CASE WHEN json_valid(tickArrays) THEN json_extract(tickArrays, '$.*') END) AS item
    FROM raydium_ticks_raw
)
