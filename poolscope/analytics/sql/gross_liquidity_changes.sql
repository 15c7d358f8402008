-- The ticks whose gross differs between a pool's successive snapshots with tick arrays.
WITH
steps AS (
    SELECT *, lag(later) OVER (PARTITION BY venue, pool ORDER BY later) AS earlier
    FROM (SELECT DISTINCT venue, pool, ts AS later FROM distinct_tick_arrays)
    QUALIFY earlier IS NOT NULL
),
compared AS (
    SELECT venue, pool, later AS extraction_timestamp, tick_index, earlier AS previous_timestamp,
        coalesce(sum(gross) FILTER (ts = earlier), 0) AS gross_before,
        coalesce(sum(gross) FILTER (ts = later), 0) AS gross_after
    FROM steps JOIN merged_ticks USING (venue, pool)
    WHERE ts IN (earlier, later)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN gross_before = 0 THEN 'added' WHEN gross_after = 0 THEN 'removed' ELSE 'resized' END
        AS change
FROM compared
WHERE gross_before != gross_after
