-- The live ticks of each venue's latest snapshot that holds a tick array.
SELECT * FROM live_ticks
SEMI JOIN (SELECT venue, max(ts) AS ts FROM distinct_tick_arrays GROUP BY venue) USING (venue, ts)
