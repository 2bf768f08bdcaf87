"""Structured Streaming versions of the churn tables, resumable from their checkpoints."""
