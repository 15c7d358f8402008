-- The live Raydium ticks of known index in every snapshot.
SELECT pool, ts AS extraction_timestamp, tick_index, net AS liquidity_net, gross AS liquidity_gross
FROM live_ticks
WHERE venue = 'raydium' AND tick_index IS NOT NULL
