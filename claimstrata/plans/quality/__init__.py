"""Data quality: constraint checks, file and delivery profiling, and audit sampling."""
