"""Engagement features: overall means, lookback bands before the exit and quartile tiers.

Metrics are first combined per (user, week) — sums, non-null counts and rows —
so the hot accounts shrink map-side, and every later step works on at most one
row per user-week. Means are recovered as sum / count, which equals the mean of
the raw rows with nulls (and NaN, made null on read) skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, ChurnConfig
from churnwise.functions.exprs import rnd, safe_ratio
from churnwise.operators.quantiles import exact_quantiles

# Metric column -> short output name.
METRICS = {
    "engaged_time_per_user": "engaged_time",
    "pageviews": "pageviews",
    "quality_reads_per_article_pageviews": "quality_read",
}


def engagement_user_weeks(engagement: DataFrame) -> DataFrame:
    """Per (user_id, date_week): rows, rows with pageviews > 0, and sum/count per metric."""
    aggs = [F.count("*").alias("rows"), F.count_if(F.col("pageviews") > 0).alias("active_rows")]
    for col, short in METRICS.items():
        aggs += [F.sum(col).alias(f"{short}_sum"), F.count(col).alias(f"{short}_n")]
    return engagement.groupBy("user_id", "date_week").agg(*aggs)


def weeks_before(ref_week="ref_week", week="date_week"):
    """Whole weeks from `week` to the reference week, rounded half to even; negative after it."""
    return F.rint(F.datediff(F.col(ref_week), F.col(week)) / F.lit(7.0)).cast("long")


def engagement_features(engagement: DataFrame, ref: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Overall and lookback-band engagement for the users in `ref` (user_id, ref_week).

    Overall figures use every metrics row of the user (repeats, null weeks and
    post-churn weeks included). Band figures use rows whose week offset from
    ref_week lies in the band, both ends included; an empty band gives nulls.
    """
    uw = engagement_user_weeks(engagement)
    joined = uw.join(ref.select("user_id", "ref_week"), "user_id", "inner").withColumn(
        "offset", weeks_before())
    aggs = [
        F.sum("rows").alias("_rows"),
        F.sum("active_rows").alias("weeks_with_any_pageview"),
        F.sum(F.when(F.col("date_week").isNotNull(), F.col("rows"))).alias("weeks_observed"),
    ]
    for short in METRICS.values():
        aggs.append(F.try_divide(F.sum(f"{short}_sum"), F.sum(f"{short}_n")).alias(f"{short}_avg"))
    for lo, hi, suffix in cfg.lookback_bands:
        band = F.col("offset").between(lo, hi)
        for short in METRICS.values():
            aggs.append(F.try_divide(F.sum(F.when(band, F.col(f"{short}_sum"))),
                                     F.sum(F.when(band, F.col(f"{short}_n")))).alias(f"{short}_{suffix}"))
        aggs.append(F.sum(F.when(band, F.col("rows"))).alias(f"weeks_with_data_{suffix}"))
    return joined.groupBy("user_id").agg(*aggs).drop("_rows")


def add_engagement_ratios(users: DataFrame) -> DataFrame:
    """Active-week rate and the change of engaged time between the two lookback bands."""
    last, prior = F.col("engaged_time_last4w"), F.col("engaged_time_prior4w")
    return (
        users.withColumn("active_week_rate", rnd(safe_ratio("weeks_with_any_pageview", "weeks_observed"), 3))
        .withColumn("engaged_time_delta", rnd(last - prior, 1))
        .withColumn("engaged_time_change_pct", F.when(prior > 0, rnd(F.try_divide(last, prior) - F.lit(1.0), 3)))
    )


def tier_edges(users: DataFrame, column: str = "engaged_time_avg", cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: users with a non-null mean, and the quartile edges q25, q50, q75."""
    edges = exact_quantiles(users, column, cfg.tier_probs, names=["q25", "q50", "q75"])
    return edges.withColumnRenamed("n", "users")


def tier_label(mean: str, edges: Row | None, cfg: ChurnConfig = DEFAULT_CONFIG) -> Column:
    """The lowest tier whose upper edge is at least `mean`; null for a null mean or without edges."""
    v, labels = F.col(mean), cfg.tier_labels
    if edges is None or edges["q25"] is None:
        return F.lit(None).cast("string")
    return (F.when(v <= F.lit(edges["q25"]), F.lit(labels[0]))
            .when(v <= F.lit(edges["q50"]), F.lit(labels[1]))
            .when(v <= F.lit(edges["q75"]), F.lit(labels[2]))
            .when(v.isNotNull(), F.lit(labels[3])))


def assign_tiers(users: DataFrame, edges: DataFrame, column: str = "engaged_time_avg",
                 out: str = "engagement_tier", cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label each user by the lowest tier whose upper edge is at least its mean.

    Equal means share a tier and tiers can be empty; a null mean stays null.
    The edge table is exactly one row of three numbers, so it is fetched once
    and applied as literals: no join and no per-row subquery.
    """
    return users.withColumn(out, tier_label(column, edges.select("q25", "q50", "q75").first(), cfg))


def tier_order(tier="engagement_tier", cfg: ChurnConfig = DEFAULT_CONFIG):
    """1..4 for the tier labels in order; null for a null tier."""
    t = F.col(tier) if isinstance(tier, str) else tier
    expr = None
    for i, label in enumerate(cfg.tier_labels, start=1):
        expr = F.when(t == label, F.lit(i)) if expr is None else expr.when(t == label, F.lit(i))
    return expr.cast("int")


def engagement_trajectory(engagement: DataFrame, users: DataFrame) -> DataFrame:
    """Mean engagement per (is_churned, weeks before the reference week), all offsets included.

    Telling users apart takes memory for each of their weeks, so the rows are dealt out by user once, into all of the
    session's shuffle partitions: fewer and larger ones would hold several times as much in one task.
    """
    parts = int(engagement.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dated = engagement.where(F.col("date_week").isNotNull()).select("user_id", "date_week", *METRICS)
    uw = engagement_user_weeks(dated.repartition(parts, "user_id"))
    j = uw.join(users.select("user_id", "ref_week", "is_churned"), "user_id").withColumn("off", weeks_before())
    return j.where(F.col("off").isNotNull()).groupBy("is_churned", F.col("off").alias("weeks_before_ref")).agg(
        F.sum("rows").alias("rows"), F.count_distinct("user_id").alias("users"),
        F.try_divide(F.sum("engaged_time_sum"), F.sum("engaged_time_n")).alias("engaged_time_avg"),
        F.try_divide(F.sum("pageviews_sum"), F.sum("pageviews_n")).alias("pageviews_avg"))


def user_week_panel(subs: DataFrame, engagement: DataFrame, cancellations: DataFrame) -> DataFrame:
    """One row per spine (user, week) with a subscription, metrics or funnel row.

    Three per-(user, week) rollups are stacked and folded by one aggregation on
    (user_id, date_week); spine membership is a semi-join on user_id.
    """
    from churnwise.operators.lifecycle import subscriber_user_weeks

    keys = F.col("user_id").isNotNull() & F.col("date_week").isNotNull()
    subs_uw = subscriber_user_weeks(subs).where(F.col("date_week").isNotNull()).select(
        "user_id", "date_week", F.col("state_status").alias("status"), F.col("event_rows").alias("events"),
        F.col("n_Churn").alias("churn_events"))
    met = engagement_user_weeks(engagement.where(keys)).select(
        "user_id", "date_week", F.col("rows").alias("metric_rows"), "engaged_time_sum", "engaged_time_n",
        "pageviews_sum", "pageviews_n")
    fun = cancellations.where(keys).groupBy("user_id", "date_week").agg(
        F.count_if(F.col("step_number").isNotNull()).alias("funnel_rows"), F.max("step_number").alias("max_step"),
        F.lit(1).alias("_f"))
    stacked = subs_uw.unionByName(met, allowMissingColumns=True).unionByName(fun, allowMissingColumns=True)
    folded = stacked.groupBy("user_id", "date_week").agg(
        F.max("status").alias("status"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("events"),
        F.coalesce(F.sum("churn_events"), F.lit(0)).cast("long").alias("churn_events"),
        F.coalesce(F.sum("metric_rows"), F.lit(0)).cast("long").alias("metric_rows"),
        F.try_divide(F.sum("engaged_time_sum"), F.sum("engaged_time_n")).alias("engaged_time"),
        F.try_divide(F.sum("pageviews_sum"), F.sum("pageviews_n")).alias("pageviews"),
        F.coalesce(F.sum("funnel_rows"), F.lit(0)).cast("long").alias("funnel_rows"),
        F.max("max_step").alias("max_step"))
    spine = subs.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return folded.join(spine, "user_id", "left_semi")
