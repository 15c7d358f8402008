-- Each landed file with the parts of its key and the raw table that a well-formed key selects.
WITH
routes (venue, entity, suffix, raw_table) AS (
    VALUES ('orca', 'pool', 'pools', 'orca_pools_raw'),
        ('orca', 'tick', 'ticks', 'orca_ticks_raw'),
        ('orca', 'position', 'positions', 'orca_positions_raw'),
        ('raydium', 'pool', 'pools', 'raydium_pools_raw'),
        ('raydium', 'tick', 'ticks', 'raydium_ticks_raw'),
        ('raydium', 'protocol_position', 'protocol_position', 'raydium_pools_positions_raw'),
        ('raydium', 'personal_position', 'personal_position', 'raydium_personal_position_raw')
),
parsed AS (
    SELECT *,
        regexp_extract(object_key, '/([1-9A-HJ-NP-Za-km-z]+)_\d{4}-', 1) AS token,
        regexp_extract(object_key, '\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d') AS stamp_text,
        try_strptime(stamp_text, '%Y-%m-%d_%H-%M-%S') AS stamp
    FROM snapshot_files
)
SELECT *
FROM parsed
LEFT JOIN routes
    ON stamp IS NOT NULL AND token != ''
    AND object_key = format('{}/{}/{}_{}_{}.json', venue, entity, token, stamp_text, suffix)
