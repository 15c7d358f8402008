-- The addresses that occur more than once in each mart with a uniqueness rule.
WITH
marts (venue, table_name) AS (
    VALUES ('orca', 'orca_pools_metadata'), ('orca', 'orca_pools_tokens_amount'),
        ('raydium', 'raydium_pools_metadata'), ('raydium', 'raydium_pools_tokens_amount')
),
repeats AS (
    SELECT venue, pool_address, count(*) - 1 AS extra
    FROM (
        SELECT 'orca' AS venue, pool_address FROM orca_current_pools
        UNION ALL
        SELECT 'raydium', pool_address FROM raydium_current_pools
    )
    WHERE pool_address IS NOT NULL
    GROUP BY ALL
    HAVING extra > 0
)
SELECT
    table_name,
    coalesce(list(pool_address ORDER BY pool_address) FILTER (extra > 0), []) AS repeated_keys,
    coalesce(sum(extra), 0)::BIGINT AS extra_rows,
    count(extra) = 0 AS passed
FROM marts LEFT JOIN repeats USING (venue)
GROUP BY table_name
