-- The depth curve of every pool at every snapshot.
SELECT venue, pool, ts AS extraction_timestamp, tick_index, net AS liquidity_net,
    active AS active_liquidity
FROM merged_ticks
