-- The current depth curves on Orca.
SELECT * EXCLUDE (venue) FROM current_curves WHERE venue = 'orca'
