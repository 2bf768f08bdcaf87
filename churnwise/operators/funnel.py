"""Cancellation funnel and stated reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.exprs import by_week, latest, rnd, safe_ratio
from churnwise.functions.text import reason_form


def funnel_rows(cancellations: DataFrame) -> DataFrame:
    """Rows that record a funnel step."""
    return cancellations.where(F.col("step_number").isNotNull())


def reason_rows(cancellations: DataFrame) -> DataFrame:
    """Rows that record a stated reason, with or without a step."""
    return cancellations.where(F.col("cancel_reason").isNotNull())


def user_funnel_stats(cancellations: DataFrame) -> DataFrame:
    """Per non-null user: deepest step, step rows, first/last funnel week, last reason.

    The last reason is that of the user's last reason row by week (null weeks
    after dated ones, then export order); reason_step is the last non-null step
    among reason rows. One aggregation pass serves all of them.
    """
    step, week, reason = F.col("step_number"), F.col("date_week"), F.col("cancel_reason")
    in_funnel = step.isNotNull()
    return cancellations.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max(step).alias("max_funnel_step"),
        F.count_if(in_funnel).alias("n_funnel_entries"),
        F.min(F.when(in_funnel, week)).alias("first_funnel_week"),
        F.max(F.when(in_funnel, week)).alias("last_funnel_week"),
        latest(reason, by_week()).alias("cancel_reason"),
        F.max_by(step, F.when(reason.isNotNull() & step.isNotNull(), by_week())).alias("reason_step"),
    )


def with_funnel_flags(users: DataFrame) -> DataFrame:
    """entered_cancel_funnel, gave_reason and funnel_abandoner (entered, never churned)."""
    return (
        users.withColumn("n_funnel_entries", F.coalesce(F.col("n_funnel_entries"), F.lit(0)).cast("long"))
        .withColumn("entered_cancel_funnel", F.col("max_funnel_step").isNotNull())
        .withColumn("gave_reason", F.col("cancel_reason").isNotNull())
        .withColumn("funnel_abandoner", F.col("entered_cancel_funnel") & ~F.col("is_churned"))
    )


def funnel_steps(cancellations: DataFrame) -> DataFrame:
    """Per observed step: distinct non-null users and all rows at exactly that step."""
    return funnel_rows(cancellations).groupBy("step_number").agg(
        F.count_distinct("user_id").alias("users_reaching_step"),
        F.count("*").alias("total_entries"),
    )


def funnel_conversion(steps: DataFrame) -> DataFrame:
    """Share of the lowest observed step and drop-off from the previous step, per step row.

    The window runs over one row per distinct step, a table bounded by the
    number of steps, so an unpartitioned window is safe at any data size.
    """
    w = Window.orderBy("step_number")
    users = F.col("users_reaching_step")
    return (
        steps.withColumn("pct_of_step1", rnd(safe_ratio(users, F.first(users).over(
            w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))), 3))
        .withColumn("step_to_step_dropoff", rnd(-(safe_ratio(users, F.lag(users).over(w)) - F.lit(1.0)), 3))
        .select("step_number", "users_reaching_step", "total_entries", "pct_of_step1", "step_to_step_dropoff")
        .orderBy("step_number")
    )


def funnel_summary(cancellations: DataFrame) -> DataFrame:
    """Reach per step, share of the lowest step and drop-off from the previous step."""
    return funnel_conversion(funnel_steps(cancellations))


def reason_counts(cancellations: DataFrame) -> DataFrame:
    """Per exact reason string: mentions (all rows) and distinct non-null users."""
    return reason_rows(cancellations).groupBy("cancel_reason").agg(
        F.count("*").alias("n_mentions"), F.count_distinct("user_id").alias("n_users"))


def cancel_reasons_clean(cancellations: DataFrame) -> DataFrame:
    """Ranked reasons with an empty theme column for hand coding."""
    return (reason_counts(cancellations).withColumn("theme", F.lit(""))
            .orderBy(F.desc("n_users"), F.asc("cancel_reason")))


def latest_theme() -> Column:
    """Of a reason's codings with a theme, the theme of the latest (ties by highest code_id)."""
    return F.max_by("theme", F.struct("coded_at", "code_id"))


def latest_themes(themes: DataFrame) -> DataFrame:
    """Per coded reason: the theme of the latest non-null coding (ties by highest code_id)."""
    return themes.where(F.col("theme").isNotNull()).groupBy("cancel_reason").agg(latest_theme().alias("theme"))


def cancel_reasons_themed(cancellations: DataFrame, themes: DataFrame) -> DataFrame:
    """The ranked reason table with themes filled from the hand coding ('' when uncoded)."""
    return (
        reason_counts(cancellations)
        .join(latest_themes(themes), "cancel_reason", "left")
        .withColumn("theme", F.coalesce(F.col("theme"), F.lit("")))
        .select("cancel_reason", "n_mentions", "n_users", "theme")
        .orderBy(F.desc("n_users"), F.asc("cancel_reason"))
    )


def funnel_step_paths(cancellations: DataFrame) -> DataFrame:
    """Users per exact set of distinct steps reached (ascending list), showing skipped steps."""
    per_user = (funnel_rows(cancellations).where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.array_sort(F.collect_set("step_number")).alias("steps")))
    return per_user.groupBy("steps").agg(F.count("*").alias("users"))


def cumulative_funnel_reach(cancellations: DataFrame) -> DataFrame:
    """Users whose deepest step is at least each observed step, and their share of all entrants.

    Users are reduced to a histogram of deepest steps (one row per step), so
    the running sum runs over a table bounded by the number of steps.
    """
    rows = funnel_rows(cancellations)
    deepest = rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max("step_number").alias("s"))
    hist = deepest.groupBy(F.col("s").alias("step_number")).agg(F.count("*").alias("n"))
    steps = rows.select("step_number").distinct().withColumn("n", F.lit(0).cast("long"))
    both = hist.unionByName(steps).groupBy("step_number").agg(F.sum("n").alias("n"))
    down = Window.orderBy(F.desc("step_number")).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("n").over(Window.partitionBy())
    reach = both.withColumn("users_at_or_beyond", F.sum("n").over(down).cast("long")).withColumn("total", total)
    return (reach.select("step_number", "users_at_or_beyond",
                         rnd(safe_ratio("users_at_or_beyond", "total"), 3).alias("share_of_entrants"))
            .orderBy("step_number"))


def reason_by_funnel_step(cancellations: DataFrame) -> DataFrame:
    """Mentions and distinct users per (step, exact reason) where both are present."""
    return (cancellations.where(F.col("step_number").isNotNull() & F.col("cancel_reason").isNotNull())
            .groupBy("step_number", "cancel_reason")
            .agg(F.count("*").alias("mentions"), F.count_distinct("user_id").alias("users")))


def reason_variants(cancellations: DataFrame) -> DataFrame:
    """Reasons grouped by normalised form: raw variants, mentions and distinct users per form."""
    per_user = reason_rows(cancellations).groupBy("cancel_reason", "user_id").agg(F.count("*").alias("m"))
    forms = (reason_rows(cancellations).select("cancel_reason").distinct()
             .withColumn("reason_form", reason_form(F.col("cancel_reason"))))
    j = per_user.join(forms, "cancel_reason").where(F.col("reason_form") != "")
    return j.groupBy("reason_form").agg(
        F.count_distinct("cancel_reason").alias("variants"), F.sum("m").cast("long").alias("mentions"),
        F.count_distinct("user_id").alias("users"))


def reason_theme_coverage(cancellations: DataFrame, themes: DataFrame) -> DataFrame:
    """Distinct reasons, mentions and users per hand-coded theme ('' for uncoded reasons)."""
    coded = reason_rows(cancellations).join(latest_themes(themes), "cancel_reason", "left").withColumn(
        "theme", F.coalesce(F.col("theme"), F.lit("")))
    return coded.groupBy("theme").agg(
        F.count_distinct("cancel_reason").alias("distinct_reasons"), F.count("*").alias("mentions"),
        F.count_distinct("user_id").alias("users"))


def top_reasons(cancellations: DataFrame, k: int = 20) -> DataFrame:
    """The k most mentioned exact reasons with their mention counts and rank (a top-k report).

    Counts are combined map-side, and `orderBy().limit(k)` plans as a per-task
    top-k merged once, so only k rows per task move to the final step.
    """
    counts = reason_rows(cancellations).groupBy("cancel_reason").agg(F.count("*").alias("est_mentions"))
    top = counts.orderBy(F.desc("est_mentions"), F.asc("cancel_reason")).limit(k)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("est_mentions"), F.asc("cancel_reason"))).cast("int"))
