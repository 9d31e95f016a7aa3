"""Storage layer that persists results as Parquet tables on shared storage."""
