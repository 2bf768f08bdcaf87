"""Weekly summary: status counts, events, churn types, funnel users and engagement per week.

Each source is reduced to at most one row per week with partial aggregation,
then the five per-week tables are stacked with `unionByName` and folded by one
small aggregation (instead of a chain of full outer joins). Every gap becomes
0, means included; the churn rate divides by the same week's active users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, ChurnConfig
from churnwise.functions.exprs import rnd, safe_ratio
from churnwise.operators.funnel import funnel_rows
from churnwise.operators.lifecycle import event_rows, first_state_flags, state_rows, state_weeks

WEEKLY_MEANS = {
    "engaged_time_per_user": "engaged_time_avg",
    "pageviews": "pageviews_avg",
    "quality_reads_per_article_pageviews": "quality_read_avg",
}


def weekly_status(subs: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG, flags: DataFrame | None = None) -> DataFrame:
    """Deduplicated state rows per week and status; a week whose kept statuses are all null has no row.

    `flags` are the `dated_state_flags` of `subs`, if they are at hand.
    """
    if flags is None:
        flags = first_state_flags(subs.where(F.col("date_week").isNotNull()), {s: s for s in cfg.statuses})
    known = flags.where(F.coalesce(*cfg.statuses).isNotNull())
    return known.groupBy("date_week").agg(*[F.count_if(F.col(s)).alias(name) for s, name in cfg.statuses.items()])


def weekly_observed_values(subs: DataFrame, engagement: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Rows per week for every status, action and churn type that occurs, declared or not, zero where a week has none.

    The table of values is as small as the vocabulary, so pairing it with the weeks stays small.
    """
    dated = F.col("date_week").isNotNull()
    events = event_rows(subs).where(dated)
    firsts = state_rows(subs).where(dated).groupBy("user_id", "date_week").agg(F.min(F.struct("row_seq", "subscription_status")).alias("r"))
    kinds = [("status", firsts.select("date_week", "r.subscription_status"), "subscription_status"), ("action", events, "action"),
             ("churn_type", events.where(F.col("action") == "Churn"), "action_detail")]
    counts = None
    for kind, rows, column in kinds:
        part = (rows.where(F.col(column).isNotNull()).groupBy("date_week", F.col(column).alias("value"))
                .agg(F.count("*").alias("n_rows")).withColumn("kind", F.lit(kind)))
        counts = part if counts is None else counts.unionByName(part)
    weeks = counts.select("date_week")
    for rows in (engagement, funnel_rows(cancellations)):
        weeks = weeks.unionByName(rows.where(dated).select("date_week"))
    grid = weeks.distinct().join(counts.select("kind", "value").distinct())
    return grid.join(counts, ["date_week", "kind", "value"], "left").select(
        "date_week", "kind", "value", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def observed_values_by_column(observed: DataFrame) -> DataFrame:
    """`weekly_observed_values` as one row per week with a column `<kind>: <value>` for each observed value."""
    named = observed.withColumn("name", F.concat_ws(": ", "kind", "value"))
    return named.groupBy("date_week").pivot("name").agg(F.sum("n_rows")).orderBy("date_week")


def weekly_events(subs: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Event rows per week and action (ev_<action>) plus churn rows per churn detail."""
    ev = event_rows(subs).where(F.col("date_week").isNotNull())
    is_churn = F.col("action") == "Churn"
    return ev.groupBy("date_week").agg(
        *[F.count_if(F.col("action") == a).alias(f"ev_{a}") for a in cfg.weekly_actions],
        *[F.count_if(is_churn & (F.col("action_detail") == t)).alias(t) for t in cfg.churn_types],
    )


def weekly_funnel_users(cancellations: DataFrame) -> DataFrame:
    """Distinct non-null users with a funnel step row, per week."""
    return (funnel_rows(cancellations).where(F.col("date_week").isNotNull())
            .groupBy("date_week").agg(F.count_distinct("user_id").alias("funnel_users")))


def weekly_engagement(engagement: DataFrame) -> DataFrame:
    """Unweighted means of the three metrics per week, over all metrics rows."""
    return (engagement.where(F.col("date_week").isNotNull())
            .groupBy("date_week").agg(*[F.avg(c).alias(n) for c, n in WEEKLY_MEANS.items()]))


def weekly_summary(subs: DataFrame, engagement: DataFrame, cancellations: DataFrame,
                   cfg: ChurnConfig = DEFAULT_CONFIG, flags: DataFrame | None = None) -> DataFrame:
    """One row per observed week, ascending, zero-filled, with the weekly churn rate.

    `flags` are the `dated_state_flags` of `subs`, if they are at hand.
    """
    parts = [weekly_status(subs, cfg, flags), weekly_events(subs, cfg), weekly_funnel_users(cancellations),
             weekly_engagement(engagement)]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    counts = (list(cfg.statuses.values()) + [f"ev_{a}" for a in cfg.weekly_actions] + list(cfg.churn_types)
              + ["funnel_users"])
    means = list(WEEKLY_MEANS.values())
    folded = stacked.groupBy("date_week").agg(
        *[F.coalesce(F.sum(F.col(f"`{c}`")), F.lit(0)).cast("long").alias(c) for c in counts],
        *[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in means],
    )
    churn_col = "ev_Churn" if "Churn" in cfg.weekly_actions else None
    num = F.col(churn_col) if churn_col else F.lit(0)
    active = F.col(cfg.statuses.get("Active", "users_active"))
    return folded.withColumn("weekly_churn_rate", rnd(safe_ratio(num, active), 5)).orderBy("date_week")


def rolling_churn_rate(weekly: DataFrame, days: int = 28) -> DataFrame:
    """Churn events over active users summed over the weeks in (w - days, w].

    The window runs over the weekly table (one row per week), bounded by the
    calendar, so it needs no partitioning.
    """
    day_no = F.datediff(F.col("date_week"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_no).rangeBetween(-(days - 1), 0)
    return weekly.select(
        "date_week",
        F.sum("ev_Churn").over(w).cast("long").alias("churn_events_4w"),
        F.sum("users_active").over(w).cast("long").alias("active_4w"),
    ).withColumn("rolling_churn_rate", rnd(safe_ratio("churn_events_4w", "active_4w"), 5)).orderBy("date_week")


def weekly_net_change(weekly: DataFrame) -> DataFrame:
    """Gains (new, winback, reactivation), losses (churn), net and running net per week."""
    gains = F.col("ev_New") + F.col("ev_Winback") + F.col("ev_Reactivation")
    out = weekly.select("date_week", gains.cast("long").alias("gains"), F.col("ev_Churn").cast("long").alias("losses"))
    out = out.withColumn("net", F.col("gains") - F.col("losses"))
    running = Window.orderBy("date_week").rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumn("cumulative_net", F.sum("net").over(running).cast("long")).orderBy("date_week")


def monthly_churn_summary(subs: DataFrame, churn: DataFrame) -> DataFrame:
    """Per calendar month: churn events, first-time churners, active users and their ratio."""
    month = F.trunc("date_week", "month").alias("month")
    dated = subs.where(F.col("date_week").isNotNull())
    events = dated.groupBy(month).agg(F.count_if(F.col("action") == "Churn").alias("churn_events"))
    firsts = (churn.where(F.col("churn_week").isNotNull())
              .groupBy(F.trunc("churn_week", "month").alias("month")).agg(F.count("*").alias("first_churners")))
    active = (state_weeks(subs).where(F.col("date_week").isNotNull() & (F.col("subscription_status") == "Active"))
              .groupBy(month).agg(F.count_distinct("user_id").alias("active_users")))
    stacked = events.unionByName(firsts, allowMissingColumns=True).unionByName(active, allowMissingColumns=True)
    folded = stacked.groupBy("month").agg(
        F.max("churn_events").alias("churn_events"),
        F.coalesce(F.max("first_churners"), F.lit(0)).alias("first_churners"),
        F.coalesce(F.max("active_users"), F.lit(0)).alias("active_users"))
    return (folded.where(F.col("churn_events").isNotNull())
            .withColumn("churn_rate", rnd(safe_ratio("first_churners", "active_users"), 5)).orderBy("month"))


def weekly_engagement_by_status(subs: DataFrame, engagement_weeks: DataFrame) -> DataFrame:
    """Weekly mean engagement split by the user's deduplicated status that week.

    `engagement_weeks` is the per (user, week) metric rollup, so the join meets
    two tables keyed by (user_id, date_week), each unique on that key.
    """
    st = state_weeks(subs).where(F.col("subscription_status").isNotNull() & F.col("date_week").isNotNull())
    j = engagement_weeks.where(F.col("date_week").isNotNull()).join(
        st.select("user_id", "date_week", "subscription_status"), ["user_id", "date_week"])
    return j.groupBy("date_week", "subscription_status").agg(
        F.sum("rows").alias("rows"), F.count_distinct("user_id").alias("users"),
        F.try_divide(F.sum("engaged_time_sum"), F.sum("engaged_time_n")).alias("engaged_time_avg"),
        F.try_divide(F.sum("pageviews_sum"), F.sum("pageviews_n")).alias("pageviews_avg"))


def late_arrivals(tables: dict[str, DataFrame], late_days: int = 14) -> DataFrame:
    """Per (table, week): rows, rows landing more than `late_days` after the week, and the largest delay."""
    out = None
    for name, df in tables.items():
        start = F.col("date_week").cast("timestamp_ntz")
        delay_us = F.timestamp_diff("MICROSECOND", start, F.col("loaded_at"))
        part = df.where(F.col("date_week").isNotNull()).groupBy("date_week").agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("loaded_at") > start + F.make_dt_interval(F.lit(late_days))).alias("late_rows"),
            F.max(F.floor(delay_us / F.lit(86_400_000_000))).cast("long").alias("max_delay_days"),
        ).select(F.lit(name).alias("table_name"), "date_week", "rows", "late_rows", "max_delay_days")
        out = part if out is None else out.unionByName(part)
    return out
