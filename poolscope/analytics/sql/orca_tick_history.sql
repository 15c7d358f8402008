-- The live Orca ticks of every snapshot; those of a pool without a row have no index.
SELECT pool, ts AS extraction_timestamp, tick_index, net AS liquidity_net, gross AS liquidity_gross
FROM live_ticks
WHERE venue = 'orca'
