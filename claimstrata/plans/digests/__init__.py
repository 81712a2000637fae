"""Reports on the digest table: missing digests, data quality issues and digest service responses."""
