-- The pool states of each venue's latest snapshot.
SELECT * FROM pool_states QUALIFY ts = max(ts) OVER (PARTITION BY venue)
