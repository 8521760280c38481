"""Exploratory data analysis of an extract: profiling, summary statistics and tests of association with churn."""
