"""Reports over the per-subscriber table: churn splits, follow-up lists and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, ChurnConfig
from churnwise.functions.exprs import rnd, safe_ratio, tenure_bucket_order
from churnwise.operators.engagement import tier_order
from churnwise.operators.quality import churn_rate_by


def churn_by_segment(users: DataFrame) -> DataFrame:
    """Users, churners, churn rate and churn types per audience segment (null is a segment)."""
    churned = F.count_if(F.col("is_churned"))
    return users.groupBy("audience_segment").agg(
        F.count("*").alias("users"), churned.alias("churned_users"),
        rnd(safe_ratio(churned, F.count("*")), 3).alias("churn_rate"),
        F.count_if(F.col("churn_type") == "Active Churn").alias("active_churn_users"),
        F.count_if(F.col("churn_type") == "Passive Churn").alias("passive_churn_users"),
    )


def churn_by_engagement_tier(users: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Churn rate per engagement tier, with the tier's position; a null tier is its own row."""
    return (churn_rate_by(users, "engagement_tier").withColumn("tier_order", tier_order(cfg=cfg))
            .select("engagement_tier", "tier_order", "users", "churned_users", "churn_rate"))


def promo_family_by_segment(users: DataFrame) -> DataFrame:
    """Churn rate per (campaign family, audience segment)."""
    return churn_rate_by(users, "promo_family", "audience_segment")


def autorenew_state_churn(users: DataFrame) -> DataFrame:
    """Churn rate per last auto-renew setting (null for users who never switched)."""
    return churn_rate_by(users, "last_autorenew_state")


def renewal_window_churn(users: DataFrame) -> DataFrame:
    """Share of churners who left in the twelve-month renewal window, per auto-renew setting."""
    in_window = F.count_if(F.col("tenure_bucket_at_churn") == "~12m (renewal)")
    return users.where(F.col("is_churned")).groupBy("last_autorenew_state").agg(
        F.count("*").alias("churned_users"), in_window.alias("renewal_window_churners"),
        rnd(safe_ratio(in_window, F.count("*")), 3).alias("renewal_share"))


def churn_type_by_tenure_bucket(users: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Churned users per (tenure bucket, churn type) pair present."""
    return (users.where(F.col("is_churned") & F.col("tenure_bucket_at_churn").isNotNull())
            .groupBy("tenure_bucket_at_churn", "churn_type").agg(F.count("*").alias("churned_users"))
            .withColumn("bucket_order", tenure_bucket_order("tenure_bucket_at_churn", cfg.tenure_buckets))
            .select("tenure_bucket_at_churn", "bucket_order", "churn_type", "churned_users"))


def status_event_mismatch(users: DataFrame) -> DataFrame:
    """Users whose churned status weeks and churn events disagree, in two categories."""
    counts = users.agg(
        F.count_if((F.col("weeks_churned") > 0) & (F.col("n_churn_events") == 0)).alias("s"),
        F.count_if(F.col("is_churned") & (F.col("weeks_churned") == 0)).alias("e"))
    return counts.select(F.inline(F.array(
        F.struct(F.lit("status_without_event").alias("category"), F.col("s").alias("users")),
        F.struct(F.lit("event_without_status").alias("category"), F.col("e").alias("users")))))


def negative_tenure_users(users: DataFrame) -> DataFrame:
    """Users whose first churn is dated before their subscription start."""
    return users.where(F.col("dq_negative_tenure")).select(
        "user_id", "first_subscription_datetime", "churn_week", "tenure_days_at_churn")


def funnel_abandoners(users: DataFrame) -> DataFrame:
    """Users who entered the cancellation funnel but never churned, for retention follow-up."""
    return users.where(F.col("funnel_abandoner")).select(
        "user_id", "max_funnel_step", "n_funnel_entries", "last_funnel_week", "cancel_reason",
        "engagement_tier", "promo_family")


def engagement_decliners(users: DataFrame, threshold: float = -0.5) -> DataFrame:
    """Users whose recent engaged time fell by half or more against weeks 9-12 before the exit."""
    pct = F.col("engaged_time_change_pct")
    return users.where(pct.isNotNull() & (pct <= threshold)).select(
        "user_id", "is_churned", "engaged_time_last4w", "engaged_time_prior4w", "engaged_time_change_pct")


def funnel_to_churn_lag(users: DataFrame) -> DataFrame:
    """Users per whole-week lag from first entering the funnel to the first churn."""
    lag = F.floor(F.datediff("churn_week", "first_funnel_week") / F.lit(7.0)).cast("long")
    return (users.where(F.col("first_funnel_week").isNotNull() & F.col("churn_week").isNotNull())
            .groupBy(lag.alias("lag_weeks")).agg(F.count("*").alias("users")))


def users_without_state(users: DataFrame) -> DataFrame:
    """Spine users seen only through lifecycle events, with no dated weekly snapshot."""
    return users.where(~F.col("has_dated_state")).select(
        "user_id", F.col("event_rows").cast("long").alias("event_rows"), "first_week_seen", "last_week_seen")


def uniform_draw(key, seed: int):
    """A reproducible uniform [0, 1) draw per key: the same key and seed always draw the same value,
    so a recomputed partition keeps its sample."""
    h = F.xxhash64(F.col(key) if isinstance(key, str) else key, F.lit(int(seed)))
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def stratified_user_sample(users: DataFrame, seed: int = 17, churned_p: float = 0.05,
                           retained_p: float = 0.01) -> DataFrame:
    """Keep each user independently with a churn-dependent probability; weight = 1 / probability."""
    p = F.when(F.col("is_churned"), F.lit(churned_p)).otherwise(F.lit(retained_p))
    return (users.where(uniform_draw("user_id", seed) < p)
            .withColumn("sample_weight", F.when(F.col("is_churned"), F.lit(1.0 / churned_p))
                        .otherwise(F.lit(1.0 / retained_p)))
            .select("user_id", "is_churned", "sample_weight", "tenure_days_at_churn", "promo_family",
                    "engagement_tier", "engaged_time_change_pct"))
