"""Reports over the raw history: depth, audits, markets, positions and the token graph."""
