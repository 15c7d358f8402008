-- What happened to each position between its pool's successive snapshots.
WITH
steps AS (
    SELECT *, lag(ts) OVER (PARTITION BY venue, pool ORDER BY ts) AS earlier
    FROM (SELECT DISTINCT venue, pool, ts FROM all_positions)
    QUALIFY earlier IS NOT NULL
),
old_rows AS (
    SELECT p.venue, p.pool, position_id, s.ts, liquidity, true AS present
    FROM steps s JOIN all_positions p ON p.venue = s.venue AND p.pool = s.pool AND p.ts = earlier
),
new_rows AS (SELECT *, true AS present FROM all_positions SEMI JOIN steps USING (venue, pool, ts))
SELECT venue, pool, position_id, ts AS extraction_timestamp,
    CASE WHEN o.present IS NULL THEN 'opened' WHEN n.present IS NULL THEN 'closed'
        WHEN n.liquidity > o.liquidity THEN 'increased'
        WHEN n.liquidity < o.liquidity THEN 'decreased' END AS event,
    o.liquidity AS liquidity_before, n.liquidity AS liquidity_after
FROM old_rows o FULL JOIN new_rows n USING (venue, pool, position_id, ts)
WHERE event IS NOT NULL
