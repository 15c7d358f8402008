-- One row per Orca tick array, repeats kept.
SELECT
    pool, item.pubkey AS tick_array_address, item.start_tick_index AS startindex, item.ticks,
    item.whirlpool, extraction_timestamp::TIMESTAMP AS extraction_timestamp
FROM (
    SELECT pool, extraction_timestamp, unnest(from_json(tick_arrays, '[{
        "pubkey": "VARCHAR", "start_tick_index": "INTEGER", "whirlpool": "VARCHAR",
        "ticks": [{
            "initialized": "BOOLEAN", "liquidity_net": "VARCHAR", "liquidity_gross": "VARCHAR",
            "fee_growth_outside_a": "VARCHAR", "fee_growth_outside_b": "VARCHAR",
            "reward_growths_outside": ["VARCHAR"]}]}]')) AS item
    FROM orca_ticks_raw
)
