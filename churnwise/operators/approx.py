"""Approximate aggregates for dashboards over very large populations.

Distinct counts use mergeable HLL sketches and quantiles use Spark's
`percentile_approx`; both combine partial sketches map-side, so memory stays
bounded however many rows or keys there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_weekly_distinct_users(subs: DataFrame, engagement: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct readers (metrics) and subscribers (subscription rows) per week."""
    def sketch(df, name):
        return (df.where(F.col("date_week").isNotNull() & F.col("user_id").isNotNull())
                .groupBy("date_week").agg(F.hll_sketch_agg("user_id", lg_k).alias(name)))
    readers, subscribers = sketch(engagement, "r"), sketch(subs, "s")
    weeks = (engagement.select("date_week").unionByName(subs.select("date_week"))
             .where(F.col("date_week").isNotNull()).distinct())
    j = weeks.join(readers, "date_week", "left").join(subscribers, "date_week", "left")
    def est(c):
        return F.coalesce(F.hll_sketch_estimate(F.col(c)).cast("double"), F.lit(0.0))

    return j.select("date_week", est("r").alias("approx_readers"), est("s").alias("approx_subscribers"))


def approx_quantile_edges(values: DataFrame, column: str, probs=(0.25, 0.5, 0.75), accuracy: int = 10000,
                          names=("q25", "q50", "q75")) -> DataFrame:
    """Exact count n and approximate quantiles (rank error at most n / accuracy)."""
    v = F.col(column)
    qs = F.percentile_approx(v, list(probs), accuracy)
    return values.where(v.isNotNull()).agg(F.count(v).alias("users"), qs.alias("qs")).select(
        "users", *[F.col("qs")[i].alias(n) for i, n in enumerate(names)])


def approx_tenure_percentiles(users: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per churn type: churned users with a tenure, and approximate median and 90th percentile days."""
    churned = users.where(F.col("is_churned") & F.col("tenure_days_at_churn").isNotNull())
    qs = F.percentile_approx("tenure_days_at_churn", [0.5, 0.9], accuracy)
    return churned.groupBy("churn_type").agg(F.count("*").alias("churned_users"), qs.alias("qs")).select(
        "churn_type", "churned_users", F.col("qs")[0].cast("long").alias("p50_days"),
        F.col("qs")[1].cast("long").alias("p90_days"))
