-- The share of each pool's five largest positions, and the sum of all squared shares.
SELECT venue, pool, count(*) AS positions, sum(liquidity) AS total_liquidity,
    list(position_id ORDER BY place) FILTER (place <= 5) AS top_positions,
    (sum(liquidity) FILTER (place <= 5))::VARCHAR::DOUBLE / sum(liquidity)::VARCHAR::DOUBLE
        AS top_share,
    sum(share * share) AS hhi
FROM (
    SELECT *, liquidity::DOUBLE / (sum(liquidity) OVER (PARTITION BY venue, pool))::DOUBLE AS share,
        row_number() OVER (PARTITION BY venue, pool ORDER BY liquidity DESC, position_id) AS place
    FROM current_positions
    WHERE liquidity > 0
)
GROUP BY ALL
