"""Dashboard metrics. Historical churn and predicted churn never share a denominator."""
