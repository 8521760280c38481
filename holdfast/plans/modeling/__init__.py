"""Churn model training and scoring of new customers."""
