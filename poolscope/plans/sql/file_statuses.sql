-- What loading does with each landed file.
SELECT object_key, raw_table,
    CASE WHEN raw_table IS NULL THEN 'ignored' WHEN records IS NULL THEN 'quarantined'
        ELSE 'loaded' END AS status,
    coalesce(len(records), 0) AS row_count
FROM file_records
