-- The files of each upload, and whether all entities are there.
SELECT venue, token, stamp,
    max(object_key) FILTER (entity = 'pool') AS pool_key,
    max(object_key) FILTER (entity = 'tick') AS tick_key,
    max(object_key) FILTER (entity = 'position') AS position_key,
    max(object_key) FILTER (entity = 'protocol_position') AS protocol_pos_key,
    max(object_key) FILTER (entity = 'personal_position') AS personal_pos_key,
    count(*) = if(venue = 'orca', 3, 4) AS complete,
    max(landed_at) AS landed_at
FROM routed_files
WHERE raw_table IS NOT NULL
GROUP BY venue, token, stamp
