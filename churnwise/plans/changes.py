"""What changed in the subscriber table between two runs over the same exports.

Exports only grow, so a run can be repeated as of any date from the rows loaded before it. Both runs are built alike,
each with the engagement tiers of its own day, and compared column by column.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, ChurnConfig
from churnwise.operators.engagement import assign_tiers, engagement_user_weeks, tier_edges
from churnwise.operators.funnel import user_funnel_stats
from churnwise.operators.quantiles import checkpointed
from churnwise.plans.incremental import ExportsUpTo
from churnwise.plans.users import lifecycle_users
from churnwise.sources.exports import Exports

#: Columns that a review looks at before a run is published.
REVIEWED = ("audience_segment", "is_churned", "churn_week", "churn_type", "tenure_bucket_at_churn", "max_funnel_step",
            "cancel_reason", "engagement_tier")


def reviewed_users(ex: Exports, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per subscriber with the columns under review alone."""
    reading = engagement_user_weeks(ex.engagement).groupBy("user_id").agg(
        F.try_divide(F.sum("engaged_time_sum"), F.sum("engaged_time_n")).alias("engaged_time_avg"))
    funnel = user_funnel_stats(ex.cancellations).select("user_id", "max_funnel_step", "cancel_reason")
    users = lifecycle_users(ex, cfg).join(funnel, "user_id", "left").join(reading, "user_id", "left")
    users = checkpointed(users.select("user_id", "engaged_time_avg", *[c for c in REVIEWED if c != "engagement_tier"]))
    return assign_tiers(users, tier_edges(users, cfg=cfg), cfg=cfg).select("user_id", *REVIEWED)


def changed_values(earlier: DataFrame, later: DataFrame, key: str = "user_id") -> DataFrame:
    """One row per key and column whose values differ, as text: `column_name`, `is_new`, `old_value`, `new_value`.

    Null equals only null. A key that only one table holds has nulls in the other; `is_new` marks those that only the
    later table holds. Columns are those of `later`, and each key occurs once in a table.
    """
    columns = [c for c in later.columns if c != key]
    old = earlier.select(key, F.struct(*columns).alias("old"))
    new = later.select(key, F.struct(*columns).alias("new"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("old").isNull().alias("is_new"),
                               F.col("old")[c].cast("string").alias("old_value"), F.col("new")[c].cast("string").alias("new_value"))
                      for c in columns])
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return old.join(new, key, "full").select(key, F.explode(changed).alias("c")).select(key, "c.*")


def run_change_report(spark: SparkSession, base: str, earlier: _dt.datetime, later: _dt.datetime) -> DataFrame:
    """Changes between a run over the rows loaded before `earlier` and one over those loaded before `later`."""
    return changed_values(*[reviewed_users(ExportsUpTo(spark, base, before=t)) for t in (earlier, later)])
