-- The current depth curves on Raydium.
SELECT pool AS poolId, * EXCLUDE (venue, pool) FROM current_curves WHERE venue = 'raydium'
