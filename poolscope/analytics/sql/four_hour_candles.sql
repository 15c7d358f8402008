-- Price candles and realized volatility per pool.
SELECT venue, pool, window_start, arg_min(price, ts) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, ts) AS close, count(*) AS samples, sqrt(coalesce(sum(step * step), 0))
        AS volatility
FROM (
    SELECT *, time_bucket(INTERVAL 4 HOUR, ts) AS window_start,
        ln(price / lag(price) OVER (PARTITION BY venue, pool, window_start ORDER BY ts)) AS step
    FROM priced_states
)
GROUP BY ALL
