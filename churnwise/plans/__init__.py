"""End-to-end tables assembled from the operators."""
