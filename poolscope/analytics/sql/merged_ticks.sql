-- Net and gross per known tick index, and the liquidity that is active from there on.
SELECT *, sum(net) OVER (PARTITION BY venue, pool, ts ORDER BY tick_index) AS active
FROM (
    SELECT venue, pool, ts, tick_index, coalesce(sum(net), 0) AS net, coalesce(sum(gross), 0)
        AS gross
    FROM live_ticks
    WHERE tick_index IS NOT NULL
    GROUP BY ALL
)
