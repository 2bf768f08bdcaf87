"""Column expressions shared by the churn operators (all JVM-side built-ins)."""

from churnwise.functions.exprs import (
    by_week,
    earliest,
    latest,
    nan_to_null,
    parse_start,
    promo_family,
    rnd,
    safe_ratio,
    tenure_bucket,
    tenure_bucket_order,
    tenure_days,
)

__all__ = [
    "by_week", "earliest", "latest", "nan_to_null", "parse_start", "promo_family", "rnd",
    "safe_ratio", "tenure_bucket", "tenure_bucket_order", "tenure_days",
]
