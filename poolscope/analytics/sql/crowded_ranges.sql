-- The ranges with at least 0.15 percent of all position observations.
SELECT venue, pool, tick_lower, tick_upper, count(*) AS observations
FROM all_positions
GROUP BY ALL
HAVING observations >= 0.0015 * (SELECT count(*) FROM all_positions)
