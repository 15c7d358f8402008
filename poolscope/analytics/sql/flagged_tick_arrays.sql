-- One row per set bit of each Raydium state's main bitmap.
WITH
words AS (
    SELECT DISTINCT pool_address AS pool, extraction_timestamp, tick_spacing, len(tick_array_bitmap)
        AS n,
        unnest(tick_array_bitmap) AS word, generate_subscripts(tick_array_bitmap, 1) - 1 AS place
    FROM raydium_pool_history
),
bits AS (SELECT *, unnest(range(64)) AS shift FROM words WHERE regexp_full_match(word, '\d+'))
SELECT pool, extraction_timestamp, (64 * place + shift - 32 * n) * 60 * tick_spacing AS start_tick
FROM bits
WHERE (TRY_CAST(word AS UBIGINT) >> shift::UBIGINT) & 1 = 1
