"""Storage layer: schema definitions, table folders, landing folders and stored outputs."""
