"""Queries over a data directory of tables stored as `<name>.parquet`. No query modifies these tables."""
