-- The Raydium pool rows of the latest snapshot, repeats kept.
SELECT * EXCLUDE (
    space, bump, amm_config, recent_epoch, padding, padding_1, padding_2, padding_3, padding_4
)
FROM raydium_pool_history
QUALIFY extraction_timestamp = max(extraction_timestamp) OVER ()
