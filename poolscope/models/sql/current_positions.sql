-- The positions of each venue's latest snapshot.
SELECT * FROM all_positions QUALIFY ts = max(ts) OVER (PARTITION BY venue)
