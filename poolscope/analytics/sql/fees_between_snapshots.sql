-- The growth of each fee counter, modulo 2^128, times the previous state's liquidity.
WITH
readings AS (
    SELECT venue, pool, ts, liquidity, unnest(['a', 'b']) AS side,
        TRY_CAST(regexp_extract(unnest([growth_a, growth_b]), '^\d{1,39}$') AS UHUGEINT) AS later
    FROM pool_states
),
steps AS (
    SELECT *, lag(ts) OVER in_time AS previous_timestamp, lag(later) OVER in_time AS earlier,
        lag(liquidity) OVER in_time AS supplied
    FROM readings
    WINDOW in_time AS (PARTITION BY venue, pool, side ORDER BY ts)
),
income AS (
    SELECT *,
        CASE WHEN later >= earlier THEN later - earlier
            ELSE ~(earlier - later - 1::UHUGEINT) END AS growth,
        CASE WHEN growth >> 127::UHUGEINT = 0
            THEN growth::DOUBLE * supplied::DOUBLE / pow(2, 64) END AS fees
    FROM steps
    WHERE previous_timestamp IS NOT NULL
)
SELECT venue, pool, ts AS extraction_timestamp, previous_timestamp,
    max(fees) FILTER (side = 'a') AS fees_a, max(fees) FILTER (side = 'b') AS fees_b
FROM income
GROUP BY ALL
