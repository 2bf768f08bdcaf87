"""Ordered per-user sequences: status spells and transitions, reading streaks, toggles, winbacks.

Windows partitioned by user run only over tables already reduced to at most
one row per (user, week), so a window group is bounded by the number of
calendar weeks, never by how many raw rows a hot account holds. The one
sequence over raw rows (auto-renew switches, repeats included) is cut into
range partitions first, so even a single account's rows spread over many
tasks; see `adjacent_changes`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, ChurnConfig
from churnwise.functions.exprs import by_week, parse_start, rnd, safe_ratio
from churnwise.operators.lifecycle import event_rows, state_rows, state_weeks


def dated_states(subs: DataFrame) -> DataFrame:
    """Deduplicated state rows with non-null user, week and status."""
    return state_weeks(subs).where(
        F.col("user_id").isNotNull() & F.col("date_week").isNotNull() & F.col("subscription_status").isNotNull())


def status_spells(subs: DataFrame) -> DataFrame:
    """Maximal runs of unchanged weekly status per user (gaps between weeks do not break a run)."""
    st = dated_states(subs)
    by_user = Window.partitionBy("user_id").orderBy("date_week")
    by_status = Window.partitionBy("user_id", "subscription_status").orderBy("date_week")
    runs = st.withColumn("island", F.row_number().over(by_user) - F.row_number().over(by_status))
    spells = runs.groupBy("user_id", "subscription_status", "island").agg(
        F.min("date_week").alias("first_week"), F.max("date_week").alias("last_week"),
        F.count("*").alias("weeks"))
    return spells.select(
        "user_id",
        F.row_number().over(Window.partitionBy("user_id").orderBy("first_week")).cast("int").alias("spell_no"),
        F.col("subscription_status").alias("status"), "first_week", "last_week", "weeks")


def status_transitions(subs: DataFrame) -> DataFrame:
    """Adjacent (earlier status, later status) pairs per user, in week order."""
    st = dated_states(subs)
    prev = F.lag("subscription_status").over(Window.partitionBy("user_id").orderBy("date_week"))
    return (st.select(prev.alias("from_status"), F.col("subscription_status").alias("to_status"))
            .where(F.col("from_status").isNotNull()))


def status_transition_matrix(subs: DataFrame) -> DataFrame:
    """Transition counts and shares out of each status; the share window spans the tiny pair table."""
    pairs = status_transitions(subs).groupBy("from_status", "to_status").agg(F.count("*").alias("transitions"))
    out_of = F.sum("transitions").over(Window.partitionBy("from_status"))
    return pairs.withColumn("share", rnd(safe_ratio(F.col("transitions"), out_of), 5))


def stationary_distribution(matrix: dict[str, dict[str, float]]) -> dict[str, float | None]:
    """pi with pi P = pi and sum 1 for a row-stochastic matrix over its row statuses.

    Returns None for every status when the solution is not unique.
    """
    states = sorted(matrix)
    k = len(states)
    if k == 0:
        return {}
    p = np.array([[matrix[a].get(b, 0.0) for b in states] for a in states], dtype=float)
    a = np.vstack([p.T - np.eye(k), np.ones((1, k))])
    b = np.zeros(k + 1)
    b[-1] = 1.0
    if np.linalg.matrix_rank(p.T - np.eye(k), tol=1e-10) != k - 1:
        return {s: None for s in states}
    pi, *_ = np.linalg.lstsq(a, b, rcond=None)
    pi = np.clip(pi, 0.0, None)
    pi = pi / pi.sum()
    return {s: float(v) for s, v in zip(states, pi)}


def steady_state_status(subs: DataFrame) -> DataFrame:
    """Long-run share of weeks per status implied by the transition shares.

    The transition table has one row per status pair, so only that k x k
    summary reaches the driver, where the k-state linear system is solved.
    """
    spark = subs.sparkSession
    pairs = status_transitions(subs).groupBy("from_status", "to_status").agg(F.count("*").alias("n"))
    rows = pairs.collect()
    totals: dict[str, int] = {}
    for r in rows:
        totals[r["from_status"]] = totals.get(r["from_status"], 0) + r["n"]
    matrix: dict[str, dict[str, float]] = {s: {} for s in totals}
    for r in rows:
        if r["to_status"] in totals:
            matrix[r["from_status"]][r["to_status"]] = r["n"] / totals[r["from_status"]]
    pi = stationary_distribution(matrix)
    return spark.createDataFrame([(s, v) for s, v in pi.items()], "status string, share double")


def active_week_streaks(engagement: DataFrame) -> DataFrame:
    """Runs of consecutive active reading weeks (each exactly 7 days after the previous) per user."""
    weeks = (engagement.where(F.col("date_week").isNotNull() & (F.col("pageviews") > 0)
                              & F.col("user_id").isNotNull())
             .select("user_id", "date_week").distinct())
    by_week = Window.partitionBy("user_id").orderBy("date_week")
    starts = F.coalesce(F.datediff("date_week", F.lag("date_week").over(by_week)) != 7, F.lit(True))
    runs = weeks.withColumn("starts", starts.cast("int")).withColumn("island", F.sum("starts").over(by_week))
    per_run = runs.groupBy("user_id", "island").agg(F.count("*").alias("n"), F.max("date_week").alias("last"))
    return per_run.groupBy("user_id").agg(
        F.sum("n").alias("active_weeks"), F.count("*").alias("streaks"), F.max("n").alias("longest_streak"),
        F.max("last").alias("last_active_week"))


def adjacent_changes(rows: DataFrame, key: str, order_cols: list[str], value: str,
                     partitions: int | None = None) -> DataFrame:
    """Per key: the number of adjacent row pairs (in `order_cols` order) whose `value` differs.

    Rows are range-partitioned on (key, order) so one key's rows may span
    several tasks; each (partition, key) segment counts its own changes and
    reports its first and last value, and segment boundaries are compared in a
    second, small step whose groups hold at most one row per partition.
    """
    spark = rows.sparkSession
    parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cols = [key, *order_cols]
    ranged = rows.select(*cols, value).repartitionByRange(parts, *cols).withColumn("pid", F.spark_partition_id())
    seg_order = Window.partitionBy("pid", key).orderBy(*order_cols)
    local = ranged.withColumn("prev", F.lag(value).over(seg_order))
    ord_struct = F.struct(*order_cols)
    segments = local.groupBy("pid", key).agg(
        F.count_if(F.col("prev").isNotNull() & (F.col("prev") != F.col(value))).alias("inner"),
        F.min_by(value, ord_struct).alias("first_v"), F.max_by(value, ord_struct).alias("last_v"))
    prev_last = F.lag("last_v").over(Window.partitionBy(key).orderBy("pid"))
    return (segments.withColumn("edge", F.when(prev_last.isNotNull() & (prev_last != F.col("first_v")), 1)
                                .otherwise(0))
            .groupBy(key).agg((F.sum("inner") + F.sum("edge")).cast("long").alias("flips")))


def autorenew_toggle_history(subs: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per user with a switch: switches, ons, offs, on/off flips in order, and the first off week."""
    on, off = cfg.autorenew_details
    toggles = event_rows(subs).where(F.col("user_id").isNotNull() & F.col("action_detail").isin(on, off))
    counts = toggles.groupBy("user_id").agg(
        F.count("*").alias("toggles"), F.count_if(F.col("action_detail") == on).alias("turned_on"),
        F.count_if(F.col("action_detail") == off).alias("turned_off"),
        F.min(F.when(F.col("action_detail") == off, F.col("date_week"))).alias("first_off_week"))
    ordered = toggles.select("user_id", F.col("date_week").isNull().alias("no_week"), "date_week", "row_seq",
                             "action_detail")
    flips = adjacent_changes(ordered, "user_id", ["no_week", "date_week", "row_seq"], "action_detail")
    return counts.join(flips, "user_id").select("user_id", "toggles", "turned_on", "turned_off", "flips",
                                                "first_off_week")


def churn_and_winback_weeks(subs: DataFrame) -> DataFrame:
    """Per (user, week) with a Churn or Winback event: how many of each."""
    ev = event_rows(subs).where(F.col("user_id").isNotNull() & F.col("date_week").isNotNull()
                                & F.col("action").isin("Churn", "Winback"))
    return ev.groupBy("user_id", "date_week").agg(
        F.count_if(F.col("action") == "Churn").alias("churns"),
        F.count_if(F.col("action") == "Winback").alias("winbacks"))


def repeat_churners(subs: DataFrame) -> DataFrame:
    """Users with churn events in two or more distinct weeks, and winbacks strictly between."""
    uw = churn_and_winback_weeks(subs)
    user = Window.partitionBy("user_id")
    churn_week = F.when(F.col("churns") > 0, F.col("date_week"))
    spans = (uw.withColumn("first_churn_week", F.min(churn_week).over(user))
             .withColumn("last_churn_week", F.max(churn_week).over(user)))
    between = (F.col("date_week") > F.col("first_churn_week")) & (F.col("date_week") < F.col("last_churn_week"))
    out = spans.groupBy("user_id").agg(
        F.count_if(F.col("churns") > 0).alias("churn_weeks"),
        F.first("first_churn_week").alias("first_churn_week"), F.first("last_churn_week").alias("last_churn_week"),
        F.coalesce(F.sum(F.when(between, F.col("winbacks"))), F.lit(0)).cast("long").alias("winbacks_between"))
    return out.where(F.col("churn_weeks") >= 2)


def winback_after_churn(churned: DataFrame, subs: DataFrame) -> DataFrame:
    """For users with a first churn week: the first winback strictly after it, and the days to it."""
    wb = churn_and_winback_weeks(subs).where(F.col("winbacks") > 0).select("user_id", F.col("date_week").alias("wb"))
    base = churned.where(F.col("churn_week").isNotNull()).select("user_id", "churn_week", "churn_type")
    first_wb = (base.join(wb, "user_id", "left")
                .groupBy("user_id", "churn_week", "churn_type")
                .agg(F.min(F.when(F.col("wb") > F.col("churn_week"), F.col("wb"))).alias("first_winback_week")))
    return first_wb.select(
        "user_id", "churn_week", "churn_type", F.col("first_winback_week").isNotNull().alias("won_back"),
        "first_winback_week",
        F.datediff("first_winback_week", "churn_week").cast("long").alias("days_to_winback"))


def winback_rate_by_churn_type(winbacks: DataFrame) -> DataFrame:
    """Share of churners won back and the median days to the winback, per churn type."""
    won = F.count_if(F.col("won_back"))
    return winbacks.groupBy("churn_type").agg(
        F.count("*").alias("churned_users"), won.alias("won_back_users"),
        rnd(safe_ratio(won, F.count("*")), 3).alias("winback_rate"),
        F.percentile(F.col("days_to_winback").cast("double"), 0.5).alias("median_days_to_winback"))


def segment_drift(subs: DataFrame) -> DataFrame:
    """Users whose audience segment takes two or more distinct values, with first and latest segment."""
    seg = F.col("audience_segment")
    rows = subs.where(F.col("user_id").isNotNull())
    distinct = (rows.where(seg.isNotNull()).groupBy("user_id", "audience_segment").agg(
        F.min(by_week()).alias("first_ord"), F.max(by_week()).alias("last_ord")))
    return distinct.groupBy("user_id").agg(
        F.count("*").alias("segments"),
        F.min_by("audience_segment", "first_ord").alias("first_segment"),
        F.max_by("audience_segment", "last_ord").alias("latest_segment"),
    ).where(F.col("segments") >= 2)


def start_date_conflicts(subs: DataFrame, profile: DataFrame) -> DataFrame:
    """Users with two or more distinct parsed starts, with the start the user table keeps."""
    rows = subs.where(F.col("user_id").isNotNull()).withColumn("start", parse_start("first_subscription_datetime"))
    bad = F.col("first_subscription_datetime").isNotNull() & F.col("start").isNull()
    per_start = rows.groupBy("user_id", "start").agg(F.count_if(bad).alias("bad"))
    per_user = per_start.groupBy("user_id").agg(
        F.count("start").alias("distinct_starts"), F.min("start").alias("min_start"),
        F.max("start").alias("max_start"), F.sum("bad").alias("unparsable_rows"))
    return (per_user.where(F.col("distinct_starts") >= 2)
            .join(profile.select("user_id", F.col("first_subscription_datetime").alias("chosen_start")), "user_id")
            .select("user_id", "distinct_starts", "min_start", "max_start", "chosen_start",
                    F.col("unparsable_rows").cast("long").alias("unparsable_rows")))


def conflicting_state_weeks(subs: DataFrame) -> DataFrame:
    """User-weeks whose state rows carry two or more distinct statuses, and the status kept."""
    st = state_rows(subs).where(F.col("user_id").isNotNull() & F.col("date_week").isNotNull())
    return (st.groupBy("user_id", "date_week").agg(
        F.count_distinct("subscription_status").alias("statuses"), F.count("*").alias("state_rows"),
        F.min_by("subscription_status", "row_seq").alias("kept_status"))
        .where(F.col("statuses") >= 2).drop("statuses"))

