"""Customer churn and retention analytics on Apache Spark."""

__version__ = "0.1.0"
