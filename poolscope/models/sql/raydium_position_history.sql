-- Every Raydium personal position row.
SELECT * REPLACE (
    from_json(rewardInfos, '[{"growthInsideLastX64": "VARCHAR", "rewardAmountOwed": "VARCHAR"}]')
        AS rewardInfos,
    extraction_timestamp::TIMESTAMP AS extraction_timestamp
)
FROM raydium_personal_position_raw
