"""Data quality check suites for each layer, and reports on failing rows."""
