-- The current reserves of each mint, per venue and in all.
SELECT mint, coalesce(place, 'all') AS venue, count(DISTINCT (place, pool)) AS pools,
    sum(held) AS reserve, count(*) - count(held) AS unreadable
FROM (
    SELECT venue AS place, pool, unnest([mint_a, mint_b]) AS mint, unnest([reserve_a, reserve_b])
        AS held
    FROM current_states
)
GROUP BY GROUPING SETS ((mint, place), (mint))
