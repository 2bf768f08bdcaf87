"""Subscriber histories week by week: lifecycles, features as known at a date, and churn warning signs.

The exports are folded into one row per subscriber and week, which bounds what any subscriber can add, however many
rows an account has. Everything that looks back or ahead from a week is then a range frame over the subscriber's own
weeks, so a feature can't see rows of its own week or later, and no join of a week with its past is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, ChurnConfig
from churnwise.functions.exprs import rnd, safe_ratio

#: Days before a week in which cancellation funnel steps count as recent, and after a warning in which churn confirms it.
RECENT_DAYS, WARNING_DAYS = 84, 84
#: Days after a week in which churn is to be foreseen.
AHEAD_DAYS = 28
#: A drop of engaged time by this share between the lookback bands is a warning.
DROP = -0.5
SIGNALS = ("funnel_step_3", "auto_renew_off", "engagement_drop")


def subscriber_timeline(subs: DataFrame, engagement: DataFrame, cancellations: DataFrame,
                        cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per user and week, neither null, with a row in any of the exports.

    `has_state` and `active` describe the first state row in export order; `churned`, `renew_off` tell whether such an
    event happened and `renew_on` the last switch of auto-renew (null without one); `engaged_sum`, `engaged_n`,
    `pageviews_sum`, `pageviews_n` and `max_step` sum up activity. `day` is the week as a day number.
    """
    on, off = cfg.autorenew_details
    state, detail = F.col("action").isNull(), F.col("action_detail")
    switch = ~state & detail.isin(on, off)
    status = subs.select("user_id", "date_week", state.alias("state"), F.when(state, F.col("row_seq")).alias("state_seq"),
                         (F.col("subscription_status") == "Active").alias("active"), (F.col("action") == "Churn").alias("churned"),
                         F.when(switch, F.col("row_seq")).alias("switch_seq"), F.when(switch, detail == on).alias("on"))
    read = engagement.select("user_id", "date_week", F.col("engaged_time_per_user").alias("engaged"), "pageviews")
    steps = cancellations.select("user_id", "date_week", F.col("step_number").alias("step"))
    rows = status.unionByName(read, allowMissingColumns=True).unionByName(steps, allowMissingColumns=True)
    return rows.where("user_id is not null and date_week is not null").groupBy("user_id", "date_week").agg(
        F.unix_date("date_week").alias("day"),
        F.coalesce(F.bool_or("state"), F.lit(False)).alias("has_state"), F.min_by("active", "state_seq").alias("active"),
        F.coalesce(F.bool_or("churned"), F.lit(False)).alias("churned"),
        F.max_by("on", "switch_seq").alias("renew_on"), F.coalesce(F.bool_or(~F.col("on")), F.lit(False)).alias("renew_off"),
        F.sum("engaged").alias("engaged_sum"), F.count("engaged").alias("engaged_n"),
        F.sum("pageviews").alias("pageviews_sum"), F.count("pageviews").alias("pageviews_n"), F.max("step").alias("max_step"))


def _days(first: int, last: int):
    """The user's weeks from `first` to `last` days after the current one."""
    return Window.partitionBy("user_id").orderBy("day").rangeBetween(first, last)


def _band_mean(name: str, suffix: str, cfg: ChurnConfig) -> Column:
    """Mean of a metric over a lookback band. Offsets are rounded to whole weeks, which adds three days at either end."""
    first, last = next((a, b) for a, b, s in cfg.lookback_bands if s == suffix)
    band = _days(-7 * last - 3, -7 * first + 3)
    return F.try_divide(F.sum(f"{name}_sum").over(band), F.sum(f"{name}_n").over(band))


def churn_training_panel(subs: DataFrame, engagement: DataFrame, cancellations: DataFrame,
                         cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per user and active week, with what was known before it and whether churn followed within four weeks.

    `churned_next_4w` is null while the exports don't reach four weeks beyond the week and hold no churn in them.
    """
    latest = subs.agg(F.max("date_week")).first()[0]
    past, ahead = _days(Window.unboundedPreceding, -1), _days(1, AHEAD_DAYS)
    on, off = cfg.autorenew_details
    last_switch = F.last("renew_on", ignorenulls=True).over(past)
    known = F.lit(latest).cast("date") >= F.date_add("date_week", AHEAD_DAYS)
    followed = F.coalesce(F.bool_or("churned").over(ahead), F.lit(False))
    return subscriber_timeline(subs, engagement, cancellations, cfg).select(
        "user_id", "date_week", "active",
        _band_mean("engaged", "last4w", cfg).alias("engaged_time_last4w"),
        _band_mean("engaged", "prior4w", cfg).alias("engaged_time_prior4w"),
        _band_mean("pageviews", "last4w", cfg).alias("pageviews_last4w"),
        F.when(last_switch, on).when(~last_switch, off).alias("last_autorenew_state"),
        F.coalesce(F.max("max_step").over(_days(-RECENT_DAYS, -1)), F.lit(0)).alias("max_funnel_step"),
        F.coalesce(F.count_if("churned").over(past), F.lit(0)).alias("past_churn_weeks"),
        F.when(followed, True).when(known, False).alias("churned_next_4w"),
    ).where("active").drop("active")


def churn_warnings(subs: DataFrame, engagement: DataFrame, cancellations: DataFrame,
                   cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per `signal`, user and week in which a subscriber showed a warning sign of churn."""
    last, prior = _band_mean("engaged", "last4w", cfg), _band_mean("engaged", "prior4w", cfg)
    drop = F.when(prior > 0, rnd(F.try_divide(last, prior) - 1.0, 3))
    shown = (F.col("max_step") >= 3, F.col("renew_off"), F.col("has_state") & (drop <= DROP))
    signs = F.array_compact(F.array(*[F.when(sign, F.lit(name)) for name, sign in zip(SIGNALS, shown)]))
    found = subscriber_timeline(subs, engagement, cancellations, cfg).select("user_id", "date_week", signs.alias("signs"))
    return found.select("user_id", "date_week", F.explode("signs").alias("signal"))


def churn_warning_backtest(subs: DataFrame, engagement: DataFrame, cancellations: DataFrame,
                           cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per warning sign: how often churn followed within twelve weeks, the share of churners caught, and how early.

    Warnings count up to a subscriber's first churn. Those of the last twelve weeks can't be judged yet, so they are
    left out of `alarms`, `followed` and `precision`, but may catch a churner. Every sign has a row.
    """
    is_churn = F.col("action") == "Churn"
    users = subs.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min(F.when(is_churn, F.col("date_week"))).alias("churn_week"))
    latest, churners = subs.agg(F.max("date_week"), F.count_distinct(F.when(is_churn & F.col("date_week").isNotNull(), F.col("user_id")))).first()
    week, churn = F.col("date_week"), F.col("churn_week")
    judged = week <= F.date_sub(F.lit(latest).cast("date"), WARNING_DAYS)
    followed = F.coalesce(F.datediff(churn, week) <= WARNING_DAYS, F.lit(False))
    warned = churn_warnings(subs, engagement, cancellations, cfg).join(users, "user_id").where(churn.isNull() | (week < churn))
    by_user = warned.groupBy("signal", "user_id").agg(
        F.count_if(judged).alias("alarms"), F.count_if(judged & followed).alias("followed"),
        F.max(F.when(followed, F.datediff(churn, week))).alias("lead_days"))
    # Leads are whole days up to the limit, so the exact median holds no more than that many values.
    by_signal = by_user.groupBy("signal").agg(
        F.sum("alarms").alias("alarms"), F.sum("followed").alias("followed"), F.count("lead_days").alias("caught_churners"),
        F.median("lead_days").alias("median_lead_days"))
    signals = subs.sparkSession.createDataFrame([(s,) for s in SIGNALS], "signal string")
    counts = signals.join(by_signal, "signal", "left").na.fill(0, ["alarms", "followed", "caught_churners"])
    return counts.select("signal", "alarms", "followed", rnd(safe_ratio("followed", "alarms"), 3).alias("precision"), "caught_churners",
                         rnd(safe_ratio("caught_churners", F.lit(churners)), 3).alias("recall"), "median_lead_days")


_LIFECYCLE = "struct<start_week: date, churn_week: date, churn_type: string>"


def _lifecycles(first_week: str, events: str) -> Column:
    """Fold a user's churn and winback weeks, in order, into lifecycles: each opens with a winback and ends with a churn."""
    def lifecycle(start, churn=None, kind=None):
        return F.struct(start, F.lit(None) if churn is None else churn, F.lit(None) if kind is None else kind).cast(_LIFECYCLE)

    def step(so_far, event):
        now = F.element_at(so_far, -1)
        is_open = now["churn_week"].isNull()
        # The first lifecycle may end in the week that it starts, later ones may not.
        ends = is_open & event["churned"] & ((event["week"] > now["start_week"]) | (F.size(so_far) == 1))
        begins = ~is_open & event["won_back"] & (event["week"] > now["churn_week"])
        ended = F.array(lifecycle(now["start_week"], event["week"], event["churn_type"]))
        return (F.when(ends, F.concat(F.slice(so_far, F.lit(1), F.size(so_far) - 1), ended))
                .when(begins, F.concat(so_far, F.array(lifecycle(event["week"])))).otherwise(so_far))

    return F.aggregate(events, F.array(lifecycle(F.col(first_week))), step)


def subscription_lifecycles(subs: DataFrame, engagement: DataFrame, cancellations: DataFrame) -> DataFrame:
    """One row per lifecycle of every subscriber with a dated row.

    The first starts with the first week seen and ends with the first churn. The next starts with the first winback
    after that and ends with the first churn after its own start, and so on. An open lifecycle lasts to the last week
    seen. Funnel depth and engagement are taken over the user's rows from its first to its last week.
    """
    churned, won_back = F.col("action") == "Churn", F.col("action") == "Winback"
    detail = F.col("action_detail")
    weeks = subs.where("user_id is not null and date_week is not null").groupBy("user_id", F.col("date_week").alias("week")).agg(
        F.coalesce(F.bool_or(churned), F.lit(False)).alias("churned"), F.coalesce(F.bool_or(won_back), F.lit(False)).alias("won_back"),
        F.min_by(detail, F.when(churned & detail.isNotNull(), F.col("row_seq"))).alias("churn_type"))
    event = F.when(F.col("churned") | F.col("won_back"), F.struct("week", "churned", "won_back", "churn_type"))
    users = weeks.groupBy("user_id").agg(F.min("week").alias("first_week"), F.max("week").alias("last_week_seen"),
                                         F.sort_array(F.collect_list(event)).alias("events"))
    found = users.select("user_id", "last_week_seen", F.posexplode(_lifecycles("first_week", "events")).alias("at", "l"))
    found = found.select("user_id", (F.col("at") + 1).alias("lifecycle_no"), "l.*",
                         F.coalesce("l.churn_week", "last_week_seen").alias("last_week"))

    activity = subscriber_timeline(subs.where("false"), engagement, cancellations).select(
        F.col("user_id").alias("reader"), "date_week", "engaged_sum", "engaged_n", "max_step")
    within = (F.col("user_id") == F.col("reader")) & F.col("date_week").between(F.col("start_week"), F.col("last_week"))
    return found.join(activity, within, "left").groupBy(*found.columns).agg(
        F.max("max_step").alias("max_funnel_step"), F.try_divide(F.sum("engaged_sum"), F.sum("engaged_n")).alias("engaged_time_avg")
    ).select("user_id", "lifecycle_no", "start_week", "churn_week", "churn_type", "last_week",
             F.datediff("last_week", "start_week").cast("long").alias("duration_days"), "max_funnel_step", "engaged_time_avg")
