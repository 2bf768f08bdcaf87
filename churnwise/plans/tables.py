"""Runnable tables: each function opens the exports under `base` and returns a DataFrame.

These are the entry points a scheduler or notebook calls; each one is lazy
until an action (write, count, collect) runs it.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG
from churnwise.operators import engagement as eng_ops
from churnwise.operators import funnel as fun_ops
from churnwise.operators import lifecycle as life_ops
from churnwise.operators import models as model_ops
from churnwise.operators import quality as qa_ops
from churnwise.operators import weekly as wk_ops
from churnwise.plans import users as user_plans
from churnwise.operators import approx as approx_ops
from churnwise.operators import reach as reach_ops
from churnwise.operators import reports as rep_ops
from churnwise.operators import sequences as seq_ops
from churnwise.operators import survival as surv_ops
from churnwise.operators import timelines as time_ops
from churnwise.operators.promotions import first_promo, promo_code_catalog as _promo_catalog, with_promo_family
from churnwise.operators.quantiles import checkpointed, ensure_checkpoint_dir
from churnwise.plans.tier_history import maintain_tier_edges
from churnwise.sources.exports import strip_prefixes
from churnwise.sources.exports import load_exports


def state_weeks(spark: SparkSession, base: str) -> DataFrame:
    return life_ops.state_weeks(load_exports(spark, base).subscriptions)


def user_profile(spark: SparkSession, base: str) -> DataFrame:
    return life_ops.user_profile(load_exports(spark, base).subscriptions)


def user_churn(spark: SparkSession, base: str) -> DataFrame:
    return life_ops.user_churn(load_exports(spark, base).subscriptions)


def user_promo(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    spine = life_ops.subscriber_rollup(ex.subscriptions).select("user_id")
    joined = spine.join(first_promo(ex.promos).drop("_has_row"), "user_id", "left")
    return with_promo_family(joined).select("user_id", "has_promo", "promo_code", "promo_family")


def user_funnel(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    users = life_ops.with_tenure(life_ops.subscriber_rollup(ex.subscriptions)).select("user_id", "is_churned")
    joined = fun_ops.with_funnel_flags(users.join(fun_ops.user_funnel_stats(ex.cancellations), "user_id", "left"))
    return joined.select("user_id", "entered_cancel_funnel", "max_funnel_step", "n_funnel_entries",
                         "first_funnel_week", "last_funnel_week", "funnel_abandoner", "gave_reason",
                         "cancel_reason")


LOOKBACK_COLUMNS = ("user_id", "ref_week",
                    "engaged_time_last4w", "pageviews_last4w", "quality_read_last4w", "weeks_with_data_last4w",
                    "engaged_time_prior4w", "pageviews_prior4w", "quality_read_prior4w",
                    "weeks_with_data_prior4w", "engaged_time_delta", "engaged_time_change_pct")


def user_lookback(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return user_plans.user_engagement_table(ex).select(*LOOKBACK_COLUMNS)


def user_engagement(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    # Written once: the tier edges and the tiered rows both read this table.
    table = checkpointed(user_plans.user_engagement_table(ex))
    feats = table.where(F.col("engaged_time_avg").isNotNull())
    tiered = eng_ops.assign_tiers(table, eng_ops.tier_edges(feats))
    return tiered.select("user_id", "engaged_time_avg", "pageviews_avg", "quality_read_avg",
                         "weeks_with_any_pageview", "weeks_observed", "active_week_rate", "engagement_tier")


def engagement_tier_edges(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return eng_ops.tier_edges(user_plans.user_engagement_table(ex))


def user_level(spark: SparkSession, base: str) -> DataFrame:
    return user_plans.user_level(load_exports(spark, base))


def weekly_summary(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return wk_ops.weekly_summary(ex.subscriptions, ex.engagement, ex.cancellations)


def weekly_observed_values(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return wk_ops.weekly_observed_values(ex.subscriptions, ex.engagement, ex.cancellations)


def funnel_summary(spark: SparkSession, base: str) -> DataFrame:
    return fun_ops.funnel_summary(load_exports(spark, base).cancellations)


def cancel_reasons_clean(spark: SparkSession, base: str) -> DataFrame:
    return fun_ops.cancel_reasons_clean(load_exports(spark, base).cancellations)


def cancel_reasons_themed(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return fun_ops.cancel_reasons_themed(ex.cancellations, ex.themes)


def qa_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return qa_ops.qa_scorecard(user_plans.user_features(load_exports(spark, base), engagement=False))


def churn_by_promo_family(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return qa_ops.churn_by_promo_family(user_promo(spark, base).join(
        user_churn(spark, base).select("user_id", "is_churned"), "user_id"))


def tenure_distribution(spark: SparkSession, base: str) -> DataFrame:
    return qa_ops.tenure_distribution(user_churn(spark, base), DEFAULT_CONFIG)


def source_profile(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return qa_ops.source_profile(ex.subscriptions, ex.engagement, ex.cancellations, ex.promos)


def event_taxonomy(spark: SparkSession, base: str) -> DataFrame:
    return qa_ops.event_taxonomy(load_exports(spark, base).subscriptions)


# ---- reports over the per-subscriber table ----


def _users(spark, base, tiers=False, engagement=True):
    return user_plans.user_features(load_exports(spark, base), tiers=tiers, engagement=engagement)


def churn_by_segment(spark: SparkSession, base: str) -> DataFrame:
    return rep_ops.churn_by_segment(_users(spark, base, engagement=False))


def churn_by_engagement_tier(spark: SparkSession, base: str) -> DataFrame:
    return rep_ops.churn_by_engagement_tier(_users(spark, base, tiers=True))


def promo_family_by_segment(spark: SparkSession, base: str) -> DataFrame:
    return rep_ops.promo_family_by_segment(_users(spark, base, engagement=False))


def autorenew_state_churn(spark: SparkSession, base: str) -> DataFrame:
    return rep_ops.autorenew_state_churn(_users(spark, base, engagement=False))


def renewal_window_churn(spark: SparkSession, base: str) -> DataFrame:
    return rep_ops.renewal_window_churn(_users(spark, base, engagement=False))


def churn_type_by_tenure_bucket(spark: SparkSession, base: str) -> DataFrame:
    return rep_ops.churn_type_by_tenure_bucket(user_churn(spark, base))


def status_event_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return rep_ops.status_event_mismatch(_users(spark, base, engagement=False))


def negative_tenure_users(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return rep_ops.negative_tenure_users(user_plans.lifecycle_users(ex))


def funnel_abandoners(spark: SparkSession, base: str) -> DataFrame:
    return rep_ops.funnel_abandoners(_users(spark, base, tiers=True))


def engagement_decliners(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    users = user_plans.lifecycle_users(ex)
    eng = user_plans.user_engagement_table(ex, users)
    return rep_ops.engagement_decliners(eng.join(users.select("user_id", "is_churned"), "user_id"))


def funnel_to_churn_lag(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    users = user_plans.lifecycle_users(ex).select("user_id", "churn_week")
    funnel = fun_ops.user_funnel_stats(ex.cancellations).select("user_id", "first_funnel_week")
    return rep_ops.funnel_to_churn_lag(users.join(funnel, "user_id"))


def users_without_state(spark: SparkSession, base: str) -> DataFrame:
    return rep_ops.users_without_state(life_ops.subscriber_rollup(load_exports(spark, base).subscriptions))


def stratified_user_sample(spark: SparkSession, base: str) -> DataFrame:
    return rep_ops.stratified_user_sample(_users(spark, base, tiers=True))


# ---- ordered per-user sequences ----

def status_spells(spark: SparkSession, base: str) -> DataFrame:
    return seq_ops.status_spells(load_exports(spark, base).subscriptions)


def status_transition_matrix(spark: SparkSession, base: str) -> DataFrame:
    return seq_ops.status_transition_matrix(load_exports(spark, base).subscriptions)


def steady_state_status(spark: SparkSession, base: str) -> DataFrame:
    return seq_ops.steady_state_status(load_exports(spark, base).subscriptions)


def active_week_streaks(spark: SparkSession, base: str) -> DataFrame:
    return seq_ops.active_week_streaks(load_exports(spark, base).engagement)


def autorenew_toggle_history(spark: SparkSession, base: str) -> DataFrame:
    return seq_ops.autorenew_toggle_history(load_exports(spark, base).subscriptions)


def repeat_churners(spark: SparkSession, base: str) -> DataFrame:
    return seq_ops.repeat_churners(load_exports(spark, base).subscriptions)


def winback_after_churn(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return seq_ops.winback_after_churn(life_ops.subscriber_rollup(ex.subscriptions), ex.subscriptions)


def winback_rate_by_churn_type(spark: SparkSession, base: str) -> DataFrame:
    return seq_ops.winback_rate_by_churn_type(winback_after_churn(spark, base))


def segment_drift(spark: SparkSession, base: str) -> DataFrame:
    return seq_ops.segment_drift(load_exports(spark, base).subscriptions)


def start_date_conflicts(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return seq_ops.start_date_conflicts(ex.subscriptions, life_ops.user_profile(ex.subscriptions))


def conflicting_state_weeks(spark: SparkSession, base: str) -> DataFrame:
    return seq_ops.conflicting_state_weeks(load_exports(spark, base).subscriptions)


def subscription_lifecycles(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return time_ops.subscription_lifecycles(ex.subscriptions, ex.engagement, ex.cancellations)


def churn_training_panel(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return time_ops.churn_training_panel(ex.subscriptions, ex.engagement, ex.cancellations)


def churn_warning_backtest(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return time_ops.churn_warning_backtest(ex.subscriptions, ex.engagement, ex.cancellations)


# ---- weekly and monthly views ----

def churn_rate_rolling_4w(spark: SparkSession, base: str) -> DataFrame:
    return wk_ops.rolling_churn_rate(weekly_summary(spark, base))


def weekly_net_change(spark: SparkSession, base: str) -> DataFrame:
    return wk_ops.weekly_net_change(weekly_summary(spark, base))


def monthly_churn_summary(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return wk_ops.monthly_churn_summary(ex.subscriptions, life_ops.subscriber_rollup(ex.subscriptions))


def weekly_engagement_by_status(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return wk_ops.weekly_engagement_by_status(ex.subscriptions, eng_ops.engagement_user_weeks(ex.engagement))


def user_week_panel(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return eng_ops.user_week_panel(ex.subscriptions, ex.engagement, ex.cancellations)


def engagement_trajectory(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return eng_ops.engagement_trajectory(ex.engagement, life_ops.reference_weeks(ex.subscriptions))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return wk_ops.late_arrivals({"churners": ex.subscriptions, "metrics": ex.engagement,
                                 "cancel_funnel": ex.cancellations})


# ---- funnel, reasons and promotions ----

def funnel_step_paths(spark: SparkSession, base: str) -> DataFrame:
    return fun_ops.funnel_step_paths(load_exports(spark, base).cancellations)


def cumulative_funnel_reach(spark: SparkSession, base: str) -> DataFrame:
    return fun_ops.cumulative_funnel_reach(load_exports(spark, base).cancellations)


def reason_by_funnel_step(spark: SparkSession, base: str) -> DataFrame:
    return fun_ops.reason_by_funnel_step(load_exports(spark, base).cancellations)


def reason_variants(spark: SparkSession, base: str) -> DataFrame:
    return fun_ops.reason_variants(load_exports(spark, base).cancellations)


def reason_theme_coverage(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return fun_ops.reason_theme_coverage(ex.cancellations, ex.themes)


def approx_top_reasons(spark: SparkSession, base: str) -> DataFrame:
    return fun_ops.top_reasons(load_exports(spark, base).cancellations, 20)


def promo_code_catalog(spark: SparkSession, base: str) -> DataFrame:
    return _promo_catalog(load_exports(spark, base).promos)


# ---- data quality ----

def export_validation(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return qa_ops.export_validation(ex.subscriptions, strip_prefixes(ex.raw("metrics")), ex.cancellations, ex.promos)


def quarantined_rows(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return qa_ops.quarantined_rows(ex.subscriptions, ex.cancellations)


def duplicate_rows_report(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return qa_ops.duplicate_rows_report({"churners": ex.subscriptions, "metrics": strip_prefixes(ex.raw("metrics")),
                                         "cancel_funnel": ex.cancellations, "promo_codes": ex.promos})


def orphan_activity(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return qa_ops.orphan_activity(ex.subscriptions, {"metrics": ex.engagement, "cancel_funnel": ex.cancellations,
                                                     "promo_codes": ex.promos})


# ---- survival and cohorts ----

def tenure_survival_curve(spark: SparkSession, base: str) -> DataFrame:
    return surv_ops.tenure_survival_curve(user_plans.lifecycle_users(load_exports(spark, base)))


def start_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return surv_ops.start_cohort_retention(user_plans.lifecycle_users(load_exports(spark, base)))


# ---- approximate aggregates ----

def approx_weekly_distinct_users(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return approx_ops.approx_weekly_distinct_users(ex.subscriptions, ex.engagement)


def approx_engagement_tier_edges(spark: SparkSession, base: str) -> DataFrame:
    ex = load_exports(spark, base)
    return approx_ops.approx_quantile_edges(user_plans.user_engagement_table(ex), "engaged_time_avg")


def approx_tenure_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return approx_ops.approx_tenure_percentiles(user_churn(spark, base))


# ---- models ----

def engagement_kmeans_segments(spark: SparkSession, base: str) -> DataFrame:
    """Engagement segments of every subscriber (KMeans on level and recent change)."""
    ex = load_exports(spark, base)
    users = user_plans.lifecycle_users(ex).select("user_id", "is_churned", "ref_week")
    feats = eng_ops.engagement_features(ex.engagement, users)
    return model_ops.engagement_kmeans_segments(users.join(feats, "user_id", "left"))


def churn_propensity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Churn risk of each active subscriber from a logistic model trained on observed churn."""
    return model_ops.churn_propensity_scores(user_plans.features_before_reference(load_exports(spark, base)))


def churn_propensity_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Churn scores of every fifth subscriber id, from a model fitted on the others."""
    users = user_plans.features_for_holdout(load_exports(spark, base))
    return model_ops.held_out_scores(users, F.col("user_id") % 5 == 0)


def reason_theme_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Predicted and hand-coded themes of reasons that the classifier hasn't seen in any spelling."""
    return model_ops.held_out_themes(load_exports(spark, base).themes)


def reason_theme_classifier(spark: SparkSession, base: str) -> DataFrame:
    """A theme for every stated reason, from a text classifier trained on the hand coding."""
    ex = load_exports(spark, base)
    return model_ops.reason_theme_classifier(fun_ops.reason_counts(ex.cancellations),
                                             fun_ops.latest_themes(ex.themes))


# ---- tables kept in a store ----

def _new_store(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def rolling_distinct_users(spark: SparkSession, base: str) -> DataFrame:
    """Distinct readers, subscribers and funnel users over the last 1, 4, 13 and 52 weeks, from a stored weekly table."""
    ex, path = load_exports(spark, base), _new_store(spark, "weekly-returns")
    reach_ops.weekly_returns(ex.subscriptions, ex.engagement, ex.cancellations).coalesce(1).write.parquet(path)
    return reach_ops.rolling_users(spark.read.parquet(path))


def engagement_tiers_by_load(spark: SparkSession, base: str) -> DataFrame:
    """Engagement tier edges after each month's load, and how many users changed tier with it."""
    return maintain_tier_edges(load_exports(spark, base), _new_store(spark, "tier-edges"))


# ---- the whole batch run ----

def run_change_report(spark: SparkSession, base: str, earlier: datetime = datetime(2024, 11, 1),
                      later: datetime = datetime(2024, 12, 1)) -> DataFrame:
    """What a run as of `later` changes in the subscriber table of the run as of `earlier`."""
    from churnwise.plans.changes import run_change_report as report
    return report(spark, base, earlier, later)



def prep_run(spark: SparkSession, base: str) -> DataFrame:
    """Publish all outputs as a new complete run under the configured output folder."""
    from churnwise.plans.publish import publish_all
    return publish_all(spark, base)


def user_level_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Build the per-subscriber table by merging four load batches into a fresh store."""
    import uuid

    from churnwise.operators.quantiles import ensure_checkpoint_dir
    from churnwise.plans.incremental import maintain_user_level

    store = f"{ensure_checkpoint_dir(spark).rstrip('/')}/user-level-store-{uuid.uuid4().hex[:12]}"
    final = maintain_user_level(spark, base, store, batches=4)
    return final.select("user_id", "is_churned", "churn_week", "n_churn_events", "tenure_bucket_at_churn",
                        "max_funnel_step", "engagement_tier")
