-- One row per live slot and snapshot. The index is null for an Orca pool of unknown spacing.
WITH
arrays AS (
    SELECT * EXCLUDE (slots), from_json(slots, '[{
        "initialized": "BOOLEAN", "tick": "BIGINT", "liquidity_net": "VARCHAR",
        "liquidity_gross": "VARCHAR", "liquidityNet": "VARCHAR", "liquidityGross": "VARCHAR"}]')
            AS slots
    FROM distinct_tick_arrays
),
each_slot AS (
    SELECT venue, pool, ts, first_tick, unnest(slots) AS slot, generate_subscripts(slots, 1) - 1
        AS place
    FROM arrays
),
spacings AS (SELECT venue, pool, arg_max(spacing, ts) AS spacing FROM pool_states GROUP BY ALL)
SELECT
    venue, pool, ts,
    if(venue = 'orca', first_tick + place * spacing, coalesce(slot.tick, 0)) AS tick_index,
    TRY_CAST(
        regexp_extract(coalesce(slot.liquidity_net, slot.liquidityNet), '^-?\d{1,38}$')
        AS DECIMAL(38, 0)
    ) AS net,
    TRY_CAST(
        regexp_extract(coalesce(slot.liquidity_gross, slot.liquidityGross), '^-?\d{1,38}$')
        AS DECIMAL(38, 0)
    ) AS gross
FROM each_slot LEFT JOIN spacings USING (venue, pool)
WHERE slot.initialized OR net != 0 OR (venue = 'raydium' AND gross != 0)
