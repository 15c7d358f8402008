-- The stretches of runs without a known pool: missed runs share the count of earlier sightings.
WITH
runs AS (
    SELECT DISTINCT venue, ts, ts = max(ts) OVER (PARTITION BY venue) AS is_last FROM pool_states
),
grid AS (
    SELECT venue, pool, ts, is_last, seen,
        count(seen) OVER (PARTITION BY venue, pool ORDER BY ts) AS sightings
    FROM (SELECT DISTINCT venue, pool FROM pool_states)
    JOIN runs USING (venue)
    LEFT JOIN (SELECT venue, pool, ts, true AS seen FROM pool_states) USING (venue, pool, ts)
)
SELECT venue, pool, min(ts) AS first_missed, max(ts) AS last_missed, count(*) AS missed_runs,
    bool_or(is_last) AS ongoing
FROM grid
WHERE seen IS NULL AND sightings > 0
GROUP BY venue, pool, sightings
