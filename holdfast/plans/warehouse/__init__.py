"""Warehouse layers: raw files in bronze, standardized records in silver, and dashboard tables in gold and ml."""
