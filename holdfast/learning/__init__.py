"""Churn models on `pyspark.ml`: splitting, encoding, training, tuning, saving and scoring."""
