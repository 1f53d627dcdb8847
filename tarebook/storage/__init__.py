"""Storage layer: shared scratch space, Parquet tables with atomic commits, and SQL databases."""
