-- The base units that each current Orca pool holds.
SELECT pool_address, token_mint_a, token_mint_b, token_a_amount, token_b_amount
FROM orca_current_pools
