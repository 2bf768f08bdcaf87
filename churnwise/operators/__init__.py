"""DataFrame -> DataFrame churn operators."""
