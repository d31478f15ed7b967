"""Structured Streaming jobs that keep tables up to date between nightly runs.

Each `start_*` function returns a running query. Without an `interval`, the query processes all
available data and stops. On restart, it resumes from its checkpoint in the warehouse.
"""
