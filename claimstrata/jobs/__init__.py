"""Batch jobs that update the digest, silver and gold tables. Use `run.run_jobs` to run them by name."""
