-- What each pool's current positions could withdraw, beside its reserves in that snapshot.
WITH claims AS (
    SELECT venue, pool, count(*) AS positions, count(*) - count(amount_a) AS unvalued,
        sum(amount_a) AS claimed_a, sum(amount_b) AS claimed_b
    FROM position_holdings
    GROUP BY ALL
)
SELECT claims.*, reserve_a, reserve_b,
    CASE claimed_a > reserve_a::DOUBLE * 1.01 + 1 OR claimed_b > reserve_b::DOUBLE * 1.01 + 1
        WHEN true THEN 'short'
        WHEN false THEN if(unvalued = 0, 'covered', 'unknown')
        ELSE 'unknown' END AS status
FROM claims
LEFT JOIN (SELECT * FROM pool_states SEMI JOIN current_positions USING (venue, ts))
    USING (venue, pool)
