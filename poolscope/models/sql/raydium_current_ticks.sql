-- The current live ticks on Raydium.
SELECT
    pool AS poolId, tick_index, net AS liquidity_net, gross AS liquidity_gross,
    ts AS extraction_timestamp
FROM current_ticks
WHERE venue = 'raydium'
