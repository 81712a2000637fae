"""Structured Streaming versions of the load jobs.

Each `start_*` function returns the running query. By default, the query processes all available data and stops,
so a scheduler can rerun it with the same checkpoint; with `trigger_interval` it keeps running. In both modes,
a restart neither loses nor duplicates rows.
"""
