"""The whole churn preparation from a CSV delivery, as the warehouse hands it over.

The delivery is checked before anything is written: a week that is no date means that columns have moved or a file is
damaged, so the run stops and what was published before stays. Other values that don't parse are counted in a report
beside the outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.quantiles import checkpointed
from churnwise.plans.publish import INPUTS, publish_run
from churnwise.sources.csv_exports import CsvExports, read_published_csv

#: Columns of the subscriber table that a delivery is accepted by, with their types.
ACCEPTED_BY = {"user_id": "bigint", "audience_segment": "string", "is_churned": "boolean", "churn_week": "date", "churn_type": "string",
               "tenure_bucket_at_churn": "string", "promo_code": "string", "promo_family": "string", "max_funnel_step": "int",
               "cancel_reason": "string", "engagement_tier": "string"}


class MalformedWeeks(ValueError):
    """A delivery holds text in a week column that is no date."""


def run_csv_delivery(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Check and publish the delivery in `folder`; returns one row per subscriber from the published table.

    `folder` holds `churners`, `metrics`, `cancel_funnel` and `promo_codes`, each one or several headed CSV files.
    Outputs go to `root`, as with `publish_run`.
    """
    delivered = CsvExports(spark, folder)
    unparsable = checkpointed(delivered.unparsable(INPUTS))
    weeks = unparsable.where(F.col("column_name").endswith("date_week") & (F.col("n_values") > 0)).collect()
    if weeks:
        raise MalformedWeeks("; ".join(f"{r['table_name']}: {r['n_values']} values that are no week" for r in weeks))
    run, _ = publish_run(spark, delivered, root, {"unparsable_values": unparsable})
    users = read_published_csv(spark, f"{run}/user_level")
    return users.select(*[F.col(c).cast(kind).alias(c) for c, kind in ACCEPTED_BY.items()])
