-- What trades of three sizes pay and receive in each direction of each current pool.
WITH
common AS (
    SELECT venue, max(ts) AS ts
    FROM pool_states SEMI JOIN distinct_tick_arrays USING (venue, ts)
    GROUP BY venue
),
offers AS (
    SELECT venue, pool, ts, side, size, sqrt_price::DOUBLE / pow(2, 64) AS root,
        size * CASE WHEN if(side = 'a', mint_a, mint_b) = token THEN 1
            WHEN side = 'a' THEN 1 / (root * root) ELSE root * root END AS offer
    FROM pool_states JOIN common USING (venue, ts),
        (VALUES ('9TrackedMint23456789abcdefghijkmnopqrstuvwxy')) AS tracked (token),
        (VALUES ('a'), ('b')) AS sides (side),
        (VALUES (1000000), (100000000), (10000000000)) AS sizes (size)
    WHERE sqrt_price > 0 AND token IN (mint_a, mint_b)
),
segments AS (
    SELECT venue, pool, ts, active::DOUBLE AS level, pow(1.0001, tick_index / 2) AS low,
        pow(1.0001, lead(tick_index, 1, tick_index) OVER along / 2) AS high
    FROM merged_ticks
    WINDOW along AS (PARTITION BY venue, pool, ts ORDER BY tick_index)
),
crossed AS (
    SELECT *, if(side = 'a', low, greatest(low, root)) AS x,
        if(side = 'a', least(high, root), high) AS y,
        level * (y - x) / if(side = 'a', x * y, 1) AS cost
    FROM offers JOIN segments USING (venue, pool, ts)
    WHERE level > 0 AND x < y
),
spent AS (
    SELECT *, least(greatest(offer - coalesce(sum(cost) OVER earlier, 0), 0), cost) AS paid
    FROM crossed
    WINDOW earlier AS (PARTITION BY venue, pool, side, size ORDER BY if(side = 'a', -x, x)
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT venue, pool, side, size, coalesce(sum(paid), 0) AS amount_in,
    coalesce(sum(paid * if(side = 'a', y / (1 / y + paid / level), 1 / x / (x + paid / level))), 0)
        AS amount_out,
    coalesce(sum(cost) >= any_value(offers.offer), false) AS filled
FROM offers LEFT JOIN spent USING (venue, pool, side, size)
GROUP BY ALL
