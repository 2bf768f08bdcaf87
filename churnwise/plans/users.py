"""The per-subscriber table and its component views.

Every per-user feature is an aggregate keyed by user_id, so the left joins onto
the spine meet inputs that are already hash-partitioned on user_id and add no
shuffle of their own. No per-user table is ever broadcast: all of them grow
with the number of subscribers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, ChurnConfig
from churnwise.operators.engagement import (
    add_engagement_ratios,
    assign_tiers,
    engagement_features,
    tier_edges,
)
from churnwise.operators.funnel import funnel_rows, user_funnel_stats, with_funnel_flags
from churnwise.operators.lifecycle import autorenew_events, event_rows, reference_week, subscriber_rollup, with_tenure
from churnwise.operators.promotions import first_promo, with_promo_family
from churnwise.operators.quantiles import checkpointed
from churnwise.sources.exports import Exports

# Published user table columns, in order.
USER_LEVEL_COLUMNS = (
    "user_id", "audience_segment",
    "first_subscription_datetime", "first_week_seen", "last_week_seen",
    "weeks_active", "weeks_churned",
    "is_churned", "churn_week", "churn_type", "n_churn_events",
    "tenure_days_at_churn", "tenure_months_at_churn", "tenure_bucket_at_churn",
    "n_New", "n_Renew", "n_Auto-renew", "n_Winback", "n_Reactivation",
    "n_Redeem", "n_Refund", "n_Migration", "last_autorenew_state",
    "has_promo", "promo_code", "promo_family",
    "entered_cancel_funnel", "max_funnel_step", "n_funnel_entries",
    "funnel_abandoner", "gave_reason", "cancel_reason",
    "engaged_time_avg", "pageviews_avg", "quality_read_avg",
    "weeks_with_any_pageview", "weeks_observed", "active_week_rate",
    "engagement_tier",
    "engaged_time_last4w", "engaged_time_prior4w",
    "engaged_time_delta", "engaged_time_change_pct",
    "pageviews_last4w", "pageviews_prior4w",
    "quality_read_last4w", "quality_read_prior4w",
    "dq_negative_tenure",
)

# Datetime columns the published table renders as ISO dates (time of day dropped).
DATE_COLUMNS = ("first_subscription_datetime", "first_week_seen", "last_week_seen", "churn_week")


def lifecycle_users(ex: Exports, cfg: ChurnConfig = DEFAULT_CONFIG, flags: DataFrame | None = None) -> DataFrame:
    """Spine users with profile, churn, tenure, lifecycle counts and reference week."""
    return reference_week(with_tenure(subscriber_rollup(ex.subscriptions, cfg, flags), cfg))


def user_engagement_table(ex: Exports, users: DataFrame | None = None,
                          cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per spine user engagement features (null when the user has no metrics rows)."""
    users = users if users is not None else lifecycle_users(ex, cfg)
    spine = users.select("user_id", "ref_week")
    feats = engagement_features(ex.engagement, spine, cfg)
    return add_engagement_ratios(spine.join(feats, "user_id", "left"))


def user_features(ex: Exports, cfg: ChurnConfig = DEFAULT_CONFIG, tiers: bool = True,
                  engagement: bool = True, flags: DataFrame | None = None) -> DataFrame:
    """Every per-user column, typed (dates stay dates), before publication.

    With `tiers=False` the quartile edges are not computed and engagement_tier
    is left out, for reports that do not need it. With `engagement=False` the
    metrics export is not read at all (no engagement columns, no tier).
    `flags` are the `dated_state_flags` of the subscriptions, if they are at hand.
    """
    users = lifecycle_users(ex, cfg, flags)
    promo = first_promo(ex.promos).drop("_has_row")
    funnel = user_funnel_stats(ex.cancellations)
    joined = with_funnel_flags(with_promo_family(
        users.join(promo, "user_id", "left").join(funnel, "user_id", "left"), cfg))
    if not engagement:
        return joined
    feats = engagement_features(ex.engagement, users.select("user_id", "ref_week"), cfg)
    joined = add_engagement_ratios(joined.join(feats, "user_id", "left"))
    if not tiers:
        return joined
    # The tier edges are quantiles over this same table, so it is written once to
    # the session's checkpoint folder and both the edges and the tiered output
    # read it back instead of recomputing the roll-ups and joins twice. The
    # checkpoint keeps the user_id hash partitioning of the joins.
    materialized = checkpointed(joined)
    return assign_tiers(materialized, tier_edges(materialized, cfg=cfg), cfg=cfg)


def features_before_reference(ex: Exports, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per spine user: is_churned, ref_week and what was known before that week.

    Every feature comes from rows of earlier weeks, so nothing that follows a churn can give it away.
    Promotion codes carry no date and count whole. Users without earlier rows keep their row with nulls.
    """
    users = checkpointed(lifecycle_users(ex, cfg).select("user_id", "is_churned", "ref_week"))

    def earlier(rows: DataFrame) -> DataFrame:
        known = rows.join(users.select("user_id", "ref_week"), "user_id")
        return known.where(F.col("date_week") < F.col("ref_week")).drop("ref_week")

    joined = users
    for part in (subscriber_rollup(earlier(ex.subscriptions), cfg), first_promo(ex.promos).drop("_has_row"),
                 user_funnel_stats(earlier(ex.cancellations)), engagement_features(earlier(ex.engagement), users, cfg)):
        joined = joined.join(part, "user_id", "left")
    return with_funnel_flags(with_promo_family(joined, cfg))


def features_for_holdout(ex: Exports, recent_days: int = 84, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per spine user with a reference week: `churned` and the few dated features of the held-out churn test.

    Engagement is that of the lookback bands, funnel rows are those of the last `recent_days` before the reference week,
    and the auto-renew setting is the last one before it. Rows of the reference week or later count for nothing.
    """
    users = checkpointed(lifecycle_users(ex, cfg).where("ref_week is not null").select("user_id", "is_churned", "ref_week"))
    before = F.datediff("ref_week", "date_week")
    switches = autorenew_events(event_rows(ex.subscriptions), cfg).join(users, "user_id").where(before > 0)
    switches = switches.groupBy("user_id").agg(F.max_by("action_detail", F.struct("date_week", "row_seq")).alias("last_autorenew_state"))
    steps = funnel_rows(ex.cancellations).join(users, "user_id").where(before.between(1, recent_days))
    steps = steps.groupBy("user_id").agg(F.max("step_number").alias("max_funnel_step"), F.count("*").alias("funnel_rows"))
    joined = users
    for part in (engagement_features(ex.engagement, users, cfg), first_promo(ex.promos).drop("_has_row"), switches, steps):
        joined = joined.join(part, "user_id", "left")
    joined = with_promo_family(joined, cfg).withColumnRenamed("is_churned", "churned")
    return joined.na.fill(0, ["max_funnel_step", "funnel_rows"])


def publish_user_level(features: DataFrame) -> DataFrame:
    """Project the published columns in order, ISO-format the dates."""
    present = [c for c in USER_LEVEL_COLUMNS if c in features.columns]
    out = []
    for c in present:
        col = F.col(f"`{c}`")
        if c in DATE_COLUMNS:
            col = F.date_format(col, "yyyy-MM-dd")
        out.append(col.alias(c))
    return features.select(*out)


def user_level(ex: Exports, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """The published per-subscriber table: one row per non-null subscription user."""
    return publish_user_level(user_features(ex, cfg))
