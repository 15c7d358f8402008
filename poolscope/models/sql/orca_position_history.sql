-- Every Orca position row, without its pool.
SELECT
    pubkey, position_mint, liquidity, tick_lower_index, tick_upper_index,
    fee_growth_ckpt_a, fee_growth_ckpt_b, fee_owed_a, fee_owed_b,
    from_json(reward_infos, '[{"growth_inside_checkpoint": "VARCHAR", "amount_owed": "VARCHAR"}]')
        AS reward_infos,
    extraction_timestamp::TIMESTAMP AS extraction_timestamp
FROM orca_positions_raw
