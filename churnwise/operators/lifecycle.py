"""Subscription lifecycle: state/event split, user spine, churn, tenure and toggles.

The subscription export mixes weekly *state* rows (null `action`: the user's
status that week) with *event* rows (an `action` happened that week). Most
per-user features are first/last values "by week" (week ascending, null weeks
last, then export order). They are picked in one aggregation per user with
map-side combine, so a hot account with many rows is reduced to one row per
task before anything moves; only the per-week status counts need a
(user, week) level, and that level buffers nothing but fixed-width values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, ChurnConfig
from churnwise.functions.exprs import (
    parse_start,
    rnd,
    tenure_bucket,
    tenure_days,
)

STATE_COLUMNS = ("row_seq", "user_id", "date_week", "subscription_status", "audience_segment",
                 "first_subscription_datetime")


def state_rows(subs: DataFrame) -> DataFrame:
    """Weekly status snapshots: rows without an action."""
    return subs.where(F.col("action").isNull())


def event_rows(subs: DataFrame) -> DataFrame:
    """Lifecycle events: rows with an action, repeats kept."""
    return subs.where(F.col("action").isNotNull())


def churn_events(events: DataFrame) -> DataFrame:
    """Events whose action is exactly Churn (a Churn status alone does not count)."""
    return events.where(F.col("action") == "Churn")


def autorenew_events(events: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Events that switch auto-renew on or off, whatever the action."""
    return events.where(F.col("action_detail").isin(*cfg.autorenew_details))


def state_weeks(subs: DataFrame) -> DataFrame:
    """One state row per (user_id, date_week): the first in export order.

    A null user or week is one value of the key. The kept row is chosen with a
    partial aggregate (min of a struct led by row_seq), so duplicates collapse
    map-side before the shuffle.
    """
    kept = (
        state_rows(subs)
        .groupBy("user_id", "date_week")
        .agg(F.min(F.struct(*[F.col(c) for c in STATE_COLUMNS if c not in ("user_id", "date_week")])).alias("r"))
    )
    return kept.select(
        F.col("r.row_seq").alias("row_seq"), "user_id", "date_week",
        F.col("r.subscription_status").alias("subscription_status"),
        F.col("r.audience_segment").alias("audience_segment"),
        F.col("r.first_subscription_datetime").alias("first_subscription_datetime"),
    )


def _week_order(seq: str) -> Column:
    return F.struct(F.col("date_week").isNull(), F.col("date_week"), F.col(seq))


def _action_col(action: str) -> str:
    return f"n_{action}"


def _subscriber_rows(subs: DataFrame) -> DataFrame:
    """Rows of non-null users with the start parsed once, below every aggregate that reads it."""
    return subs.where(F.col("user_id").isNotNull()).select(
        "user_id", "date_week", "row_seq", "audience_segment", "subscription_status", "action", "action_detail",
        parse_start("first_subscription_datetime").alias("start"))


def subscriber_user_weeks(subs: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (user_id, date_week) of non-null users: that week's status and events.

    Each first/last value keeps the export position it came from, so callers
    can still order across weeks; the per-(user, week) panel reads the first
    state status, the event rows and the churn events from it.
    """
    seq = F.col("row_seq")
    action, detail = F.col("action"), F.col("action_detail")
    seg = F.col("audience_segment")
    start = F.col("start")
    is_state = action.isNull()
    is_churn = action == "Churn"
    is_toggle = action.isNotNull() & detail.isin(*cfg.autorenew_details)
    churn_detail = is_churn & detail.isNotNull()
    actions = sorted(set(cfg.user_actions) | {"Churn", "Winback"})
    return (
        _subscriber_rows(subs)
        .groupBy("user_id", "date_week")
        .agg(
            F.min_by(seg, F.when(seg.isNotNull(), seq)).alias("seg"),
            F.min(F.when(seg.isNotNull(), seq)).alias("seg_seq"),
            F.min_by(start, F.when(start.isNotNull(), seq)).alias("start"),
            F.min(F.when(start.isNotNull(), seq)).alias("start_seq"),
            F.min_by(F.col("subscription_status"), F.when(is_state, seq)).alias("state_status"),
            F.min(F.when(is_state, seq)).alias("state_seq"),
            F.min_by(detail, F.when(churn_detail, seq)).alias("churn_type"),
            F.min(F.when(churn_detail, seq)).alias("churn_type_seq"),
            F.max_by(detail, F.when(is_toggle, seq)).alias("toggle"),
            F.max(F.when(is_toggle, seq)).alias("toggle_seq"),
            F.max_by(action, F.when(action.isNotNull(), seq)).alias("last_action"),
            F.max(F.when(action.isNotNull(), seq)).alias("last_action_seq"),
            F.count_if(action.isNotNull()).alias("event_rows"),
            *[F.count_if(action == a).alias(_action_col(a)) for a in actions],
        )
    )


def first_state_flags(subs: DataFrame, statuses: dict[str, str]) -> DataFrame:
    """One row per (user_id, date_week) holding state rows; a null user or week is one value of the key.

    For each `status -> name` pair, `name` tells whether the first state row of
    that user-week in export order has that status (null when its status is
    null). Only booleans are buffered, so this is a hash aggregate with
    map-side combine: repeated state rows collapse before the shuffle.
    """
    status, seq = F.col("subscription_status"), F.col("row_seq")
    return state_rows(subs).groupBy("user_id", "date_week").agg(
        *[F.min_by(status == s, seq).alias(name) for s, name in statuses.items()])


def dealt_by_week(rows: DataFrame) -> DataFrame:
    """`rows` dealt out by user and week into all of the session's shuffle partitions, to be combined there.

    Hardly any user-week repeats, so combining rows where they are read would hold nearly all of them in memory.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, "user_id", "date_week")


def dated_state_flags(subs: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """`first_state_flags` of dated weeks, with a column named after each status, for several roll-ups to share."""
    dated = state_rows(subs).where(F.col("date_week").isNotNull())
    rows = dated.select("user_id", "date_week", "row_seq", "action", "subscription_status")
    return first_state_flags(dealt_by_week(rows), {s: s for s in dict.fromkeys(["Active", "Churn", *cfg.statuses])})


def week_status_counts(subs: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    """Per user: dated weeks whose first state row (export order) is Active, and Churn.

    `flags` are the `dated_state_flags` of `subs`, if they are at hand.
    """
    if flags is None:
        flags = first_state_flags(subs.where(F.col("user_id").isNotNull() & F.col("date_week").isNotNull()),
                                  {s: s for s in ("Active", "Churn")})
    return flags.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_if(F.col("Active")).alias("weeks_active"),
        F.count_if(F.col("Churn")).alias("weeks_churned"))


def subscriber_rollup(subs: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG, flags: DataFrame | None = None) -> DataFrame:
    """One row per spine user (distinct non-null user_id).

    Columns: audience_segment, first_subscription_datetime, first_week_seen,
    last_week_seen, weeks_active, weeks_churned, churn_week, churn_type,
    n_churn_events, n_<action> for the configured actions, last_autorenew_state,
    last_action, event_rows and has_dated_state. Unused columns are pruned by
    Catalyst, so narrower queries pay only for what they select.

    Every first/last value is picked directly per user with the by-week order
    (week ascending, null weeks last, then export order), partially aggregated
    per user before the shuffle. The per-week status counts come from a
    separate fixed-width aggregate; both sides leave their aggregation
    hash-partitioned on user_id, so the join between them adds no exchange.
    That aggregate starts from `flags`, the `dated_state_flags` of `subs`, if
    they are at hand.
    """
    rows = _subscriber_rows(subs)
    week = F.col("date_week")
    dated = week.isNotNull()
    action, detail = F.col("action"), F.col("action_detail")
    seg, start = F.col("audience_segment"), F.col("start")
    order = _week_order("row_seq")
    is_churn = action == "Churn"
    is_toggle = action.isNotNull() & detail.isin(*cfg.autorenew_details)
    actions = list(cfg.user_actions) + [a for a in ("Winback",) if a not in cfg.user_actions]
    picked = rows.groupBy("user_id").agg(
        F.min_by(seg, F.when(seg.isNotNull(), order)).alias("audience_segment"),
        F.min_by(start, F.when(start.isNotNull(), order)).alias("first_subscription_datetime"),
        F.min(week).alias("first_week_seen"),
        F.max(week).alias("last_week_seen"),
        F.min(F.when(is_churn, week)).alias("churn_week"),
        F.min_by(detail, F.when(is_churn & detail.isNotNull(), order)).alias("churn_type"),
        F.count_if(is_churn).alias("n_churn_events"),
        *[F.count_if(dated & (action == a)).alias(_action_col(a)) for a in actions],
        F.max_by(detail, F.when(is_toggle, order)).alias("last_autorenew_state"),
        F.max_by(action, F.when(action.isNotNull(), order)).alias("last_action"),
        F.count_if(action.isNotNull()).alias("event_rows"),
        F.max(dated & action.isNull()).alias("has_dated_state"),
    )
    weeks = week_status_counts(subs, flags)
    joined = picked.join(weeks, "user_id", "left")
    cols = [c for c in picked.columns if c not in ("first_week_seen", "last_week_seen")]
    head = ["user_id", "audience_segment", "first_subscription_datetime", "first_week_seen", "last_week_seen"]
    return joined.select(
        *head,
        F.coalesce(F.col("weeks_active"), F.lit(0)).alias("weeks_active"),
        F.coalesce(F.col("weeks_churned"), F.lit(0)).alias("weeks_churned"),
        *[c for c in cols if c not in head],
    )


PROFILE_COLUMNS = ("user_id", "audience_segment", "first_subscription_datetime", "first_week_seen",
                   "last_week_seen", "weeks_active", "weeks_churned")


def user_profile(subs: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per spine user: earliest segment and start, first/last week seen, weeks per status."""
    return subscriber_rollup(subs, cfg).select(*PROFILE_COLUMNS)


def with_tenure(users: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add churn flag and tenure columns from churn_week and first_subscription_datetime."""
    days = tenure_days("churn_week", "first_subscription_datetime")
    return (
        users.withColumn("is_churned", F.col("churn_week").isNotNull())
        .withColumn("tenure_days_at_churn", days)
        .withColumn("tenure_months_at_churn",
                    rnd(F.col("tenure_days_at_churn") / F.lit(cfg.days_per_month), 1))
        .withColumn("tenure_bucket_at_churn", tenure_bucket("tenure_days_at_churn", cfg.tenure_buckets))
        .withColumn("dq_negative_tenure", F.coalesce(F.col("tenure_days_at_churn") < 0, F.lit(False)))
    )


CHURN_COLUMNS = ("user_id", "is_churned", "churn_week", "churn_type", "n_churn_events",
                 "tenure_days_at_churn", "tenure_months_at_churn", "tenure_bucket_at_churn",
                 "dq_negative_tenure")


def user_churn(subs: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per spine user: first churn week and type, churn events and tenure at churn."""
    return with_tenure(subscriber_rollup(subs, cfg), cfg).select(*CHURN_COLUMNS)


def reference_week(users: DataFrame) -> DataFrame:
    """The week engagement is measured against: first churn, else last week seen."""
    return users.withColumn("ref_week", F.coalesce(F.col("churn_week"), F.col("last_week_seen")))


def reference_weeks(subs: DataFrame) -> DataFrame:
    """Per spine user only `is_churned` and `ref_week`, as `reference_week` gives them, from one small aggregate."""
    weeks = subs.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(F.when(F.col("action") == "Churn", F.col("date_week"))).alias("churn_week"),
        F.max("date_week").alias("last_week_seen"))
    return reference_week(weeks).select("user_id", F.col("churn_week").isNotNull().alias("is_churned"), "ref_week")
