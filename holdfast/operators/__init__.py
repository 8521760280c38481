"""Reusable DataFrame transformations, compatible with `DataFrame.transform` and independent of storage locations."""
