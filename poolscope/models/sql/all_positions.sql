-- One row per position and snapshot on either venue.
SELECT
    'orca' AS venue, whirlpool AS pool, pubkey AS position_id, extraction_timestamp::TIMESTAMP
        AS ts,
    tick_lower_index AS tick_lower, tick_upper_index AS tick_upper,
    TRY_CAST(regexp_extract(liquidity, '^-?\d{1,38}$') AS DECIMAL(38, 0)) AS liquidity
FROM orca_positions_raw
UNION
SELECT
    'raydium', poolId, nftMint, extraction_timestamp::TIMESTAMP, tickLowerIndex, tickUpperIndex,
    TRY_CAST(regexp_extract(liquidity, '^-?\d{1,38}$') AS DECIMAL(38, 0))
FROM raydium_personal_position_raw
