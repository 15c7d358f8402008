-- The Orca pool rows of the latest snapshot, repeats kept.
SELECT * FROM orca_pool_history QUALIFY extraction_timestamp = max(extraction_timestamp) OVER ()
