"""Tenure survival: Kaplan-Meier curve and start-month cohort retention.

Both reduce users to small histograms first (one row per tenure day, or one
row per cohort), so the ordered steps run over tables bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.exprs import rnd, safe_ratio, tenure_days


def survival_times(users: DataFrame) -> DataFrame:
    """Per user with a start: time in days (churn, or censoring at the last week seen) and the event flag."""
    started = users.where(F.col("first_subscription_datetime").isNotNull())
    censored = tenure_days("last_week_seen", "first_subscription_datetime")
    time = F.when(F.col("is_churned"), F.greatest(F.col("tenure_days_at_churn"), F.lit(0))).otherwise(
        F.greatest(censored, F.lit(0)))
    return started.select("user_id", time.alias("t"), F.col("is_churned").alias("event"))


def tenure_survival_curve(users: DataFrame) -> DataFrame:
    """Kaplan-Meier survival at each distinct churn time; censored users count as at risk at their time."""
    times = survival_times(users).where(F.col("t").isNotNull())
    hist = times.groupBy("t").agg(F.count("*").alias("n"), F.count_if(F.col("event")).alias("d"))
    from_top = Window.orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, 0)
    risk = hist.withColumn("at_risk", F.sum("n").over(from_top).cast("long")).where(F.col("d") > 0)
    upto = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    return risk.select(
        F.col("t").cast("long").alias("tenure_days"), "at_risk", F.col("d").cast("long").alias("churned"),
        F.product(F.lit(1.0) - F.col("d") / F.col("at_risk")).over(upto).alias("survival"),
    ).orderBy("tenure_days")


def start_cohort_retention(users: DataFrame, months: int = 36, days_per_month: float = 30.44) -> DataFrame:
    """Share of each start-month cohort not yet churned after k = 0..months-1 months of tenure."""
    started = users.where(F.col("first_subscription_datetime").isNotNull())
    churn_month = F.when(F.col("is_churned"), F.floor(
        F.greatest(F.col("tenure_days_at_churn"), F.lit(0)) / F.lit(days_per_month)))
    per_user = started.select(F.trunc(F.col("first_subscription_datetime").cast("date"), "month").alias("cohort_month"),
                              churn_month.alias("cm"))
    counts = per_user.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_users"),
        *[F.count_if(F.col("cm") <= k).alias(f"k{k}") for k in range(months)])
    grid = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"k{k}").alias("churned_by_k")) for k in range(months)])
    long = counts.select("cohort_month", "cohort_users", F.inline(grid))
    return long.select(
        "cohort_month", F.col("k").cast("int").alias("k"), "cohort_users", "churned_by_k",
        rnd(F.lit(1.0) - safe_ratio("churned_by_k", "cohort_users"), 5).alias("retained_share"))
