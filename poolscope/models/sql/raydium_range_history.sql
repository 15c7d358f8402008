-- Every Raydium protocol position row.
SELECT
    poolId, tickLowerIndex, tickUpperIndex, liquidity, tokenFeesOwed0, tokenFeesOwed1,
    feeGrowthInside0LastX64, feeGrowthInside1LastX64, rewardGrowthInside,
    extraction_timestamp::TIMESTAMP AS extraction_timestamp
FROM raydium_pools_positions_raw
