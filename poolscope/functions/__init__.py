"""Column expressions for exact arithmetic, JSON, binary account data, prices and object keys."""
