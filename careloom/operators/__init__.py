"""Reusable DataFrame operators: last-line-wins upsert, exact percentiles, overlap scan."""
