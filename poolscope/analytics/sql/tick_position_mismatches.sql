-- The ticks whose stored liquidity differs from what the positions imply.
WITH
expected AS (
    SELECT venue, pool, ts, tick_index::BIGINT AS tick_index, sum(step) AS net, sum(liquidity)
        AS gross
    FROM (
        SELECT *, tick_lower AS tick_index, liquidity AS step FROM all_positions
        UNION ALL
        SELECT *, tick_upper, -liquidity FROM all_positions
    )
    GROUP BY ALL
),
comparable AS (
    SELECT * FROM tick_rows SEMI JOIN all_positions USING (venue, ts)
    WHERE venue = 'raydium' OR pool IN (SELECT pool FROM pool_states WHERE venue = 'orca')
),
compared AS (
    SELECT venue, pool, ts, tick_index,
        coalesce(s.net, 0) AS stored_net, coalesce(e.net, 0) AS expected_net,
        coalesce(s.gross, 0) AS stored_gross, coalesce(e.gross, 0) AS expected_gross
    FROM merged_ticks s FULL JOIN expected e USING (venue, pool, ts, tick_index)
)
SELECT * RENAME (ts AS extraction_timestamp)
FROM compared SEMI JOIN comparable USING (venue, pool, ts)
WHERE stored_net != expected_net OR stored_gross != expected_gross
