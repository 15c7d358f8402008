-- Each landed file with its records, which are null unless the file loads.
SELECT object_key, raw_table,
    if(len([r FOR r IN elements IF json_type(r) IS DISTINCT FROM 'OBJECT']) = 0, elements, NULL)
        AS records
FROM (
    SELECT *,
        CASE WHEN raw_table IS NULL OR NOT json_valid(body) THEN NULL
            WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS elements
    FROM routed_files
)
