-- The whole tokens that each current Raydium pool holds.
SELECT pool_address, token_mint_0 AS token_a_mint, token_mint_1 AS token_b_mint,
    token_vault_0_amount AS token_a_balance, token_vault_1_amount AS token_b_balance
FROM raydium_current_pools
