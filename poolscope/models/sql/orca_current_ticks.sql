-- The current live ticks on Orca.
SELECT pool, tick_index, net AS liquidity_net, gross AS liquidity_gross, ts AS extraction_timestamp
FROM current_ticks
WHERE venue = 'orca'
