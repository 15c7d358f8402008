-- Fees over reserves, both in token B, summed per day and scaled to a year.
WITH intervals AS (
    SELECT f.venue, f.pool, ts, epoch(ts - previous_timestamp) AS seconds,
        reserve_a::DOUBLE * price + reserve_b::DOUBLE AS worth,
        CASE WHEN worth > 0 THEN (fees_a * price + fees_b) / worth END AS share
    FROM (SELECT * RENAME (extraction_timestamp AS ts) FROM fees_between_snapshots) f
    LEFT JOIN priced_states USING (venue, pool, ts)
)
SELECT venue, pool, ts::DATE AS day, sum(seconds) FILTER (share IS NOT NULL) / 3600 AS hours,
    sum(share) AS fee_yield, fee_yield / hours * 24 * 365 AS yearly_rate
FROM intervals
GROUP BY venue, pool, day
