-- The tracked mint's current pools, ranked by the value of their reserves.
WITH sided AS (
    SELECT *, '9TrackedMint23456789abcdefghijkmnopqrstuvwxy' AS token,
        reserve_a::VARCHAR::DOUBLE AS a, reserve_b::VARCHAR::DOUBLE AS b
    FROM priced_states SEMI JOIN current_states USING (venue, ts)
)
SELECT *, row_number() OVER (ORDER BY value DESC, venue, pool) AS value_rank
FROM (
    SELECT venue, pool, if(mint_a = token, mint_b, mint_a) AS other_mint, price,
        if(mint_a = token, a + b / price, b + a * price) AS value
    FROM sided
    WHERE token IN (mint_a, mint_b) AND value IS NOT NULL
)
