-- A day's total is how far a counter's highest reading so far rose above the previous day's.
WITH
readings AS (
    SELECT DISTINCT pool_address AS pool, extraction_timestamp AS ts, unnest(range(4)) AS counter,
        unnest([
            swap_in_amount_token_0, swap_in_amount_token_1, total_fees_token_0, total_fees_token_1
        ]) AS reading
    FROM raydium_pool_history
),
days AS (
    SELECT pool, counter, ts::DATE AS day, coalesce(max(gained), 0) AS gained, count(*) AS states
    FROM (
        SELECT *, max(reading) OVER so_far - first(reading IGNORE NULLS) OVER so_far AS gained
        FROM readings
        WINDOW so_far AS (PARTITION BY pool, counter ORDER BY ts)
    )
    GROUP BY ALL
)
SELECT pool, day,
    max(rise) FILTER (counter = 0) AS volume_0, max(rise) FILTER (counter = 1) AS volume_1,
    max(rise) FILTER (counter = 2) AS fees_0, max(rise) FILTER (counter = 3) AS fees_1,
    max(states) AS snapshots
FROM (
    SELECT *, gained - lag(gained, 1, 0) OVER (PARTITION BY pool, counter ORDER BY day) AS rise
    FROM days
)
GROUP BY ALL
