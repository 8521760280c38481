"""Streaming jobs that process incoming files incrementally.

Each run processes the files that have arrived since the last run with the same `output_dir`, then stops. Processing
is exactly-once: a failure at any point neither loses nor duplicates rows.
"""
