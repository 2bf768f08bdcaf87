"""churnwise: subscription churn analytics as composable Spark DataFrame operators.

The library turns four weekly warehouse exports (subscription history, weekly
engagement, cancellation funnel and promotion codes) into per-subscriber and
per-week churn tables, funnel and reason reports, and data-quality reports.
Everything is expressed with the DataFrame API so Catalyst can prune columns,
push filters into the Parquet scan and pick join strategies.
"""

from churnwise.config import ChurnConfig, DEFAULT_CONFIG

__all__ = ["ChurnConfig", "DEFAULT_CONFIG"]
