"""Data-quality and QA reports over the exports and the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, ChurnConfig
from churnwise.functions.exprs import rnd, safe_ratio
from churnwise.operators.lifecycle import event_rows, state_weeks


def qa_scorecard(users: DataFrame) -> DataFrame:
    """One row of QA figures over the user table; shares divide by all users."""
    n = F.count("*")
    tbd = F.count_if(F.col("audience_segment") == "TBD")
    churned = F.count_if(F.col("is_churned"))
    return users.agg(
        n.alias("users"),
        churned.alias("churned_users"),
        safe_ratio(churned, n).alias("churned_share"),
        F.count_if(F.col("churn_type") == "Active Churn").alias("active_churn_users"),
        F.count_if(F.col("churn_type") == "Passive Churn").alias("passive_churn_users"),
        F.count_if(F.col("entered_cancel_funnel")).alias("funnel_entrants"),
        F.count_if(F.col("funnel_abandoner")).alias("funnel_abandoners"),
        F.count_if(F.col("has_promo")).alias("promo_holders"),
        F.count_if(F.col("dq_negative_tenure")).alias("negative_tenure_users"),
        F.count_if(F.col("first_subscription_datetime").isNull()).alias("missing_start_users"),
        tbd.alias("tbd_segment_users"),
        safe_ratio(tbd, n).alias("tbd_segment_share"),
    )


def churn_rate_by(users: DataFrame, *keys: str, places: int = 3) -> DataFrame:
    """Users, churned users and churn rate per key combination (null keys form a group)."""
    churned = F.count_if(F.col("is_churned"))
    return users.groupBy(*keys).agg(
        F.count("*").alias("users"), churned.alias("churned_users"),
        rnd(safe_ratio(churned, F.count("*")), places).alias("churn_rate"))


def churn_by_promo_family(users: DataFrame) -> DataFrame:
    """Users and churn rate per campaign family, most users first."""
    return (churn_rate_by(users, "promo_family").select("promo_family", "users", "churn_rate")
            .orderBy(F.desc("users"), F.asc("promo_family")))


def tenure_distribution(users: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Churned users per tenure bucket; all buckets in bin order, empty ones as 0.

    One aggregation with a conditional count per bucket, unpivoted with
    `explode`, so empty buckets need no join against a label table.
    """
    churned = users.where(F.col("is_churned"))
    labels = [label for _, label in cfg.tenure_buckets]
    counts = churned.agg(*[F.count_if(F.col("tenure_bucket_at_churn") == lab).alias(f"b{i}")
                           for i, lab in enumerate(labels)])
    rows = F.array(*[F.struct(F.lit(lab).alias("tenure_bucket_at_churn"), F.lit(i + 1).alias("bucket_order"),
                              F.col(f"b{i}").alias("churned_users")) for i, lab in enumerate(labels)])
    return counts.select(F.inline(rows)).orderBy("bucket_order")


def source_profile(subs: DataFrame, engagement: DataFrame, cancellations: DataFrame,
                   promos: DataFrame) -> DataFrame:
    """Rows and distinct non-null users per export, plus state (deduplicated) and event rows."""
    def prof(df, name):
        return df.agg(F.lit(name).alias("source"), F.count("*").alias("rows"),
                      F.count_distinct("user_id").alias("users"))
    parts = [prof(subs, "churners"), prof(engagement, "metrics"), prof(cancellations, "cancel_funnel"),
             prof(promos, "promo_codes"), prof(state_weeks(subs), "state_rows"),
             prof(event_rows(subs), "event_rows")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def event_taxonomy(subs: DataFrame) -> DataFrame:
    """Event rows per (action, detail) pair; events with a null detail are left out."""
    return (event_rows(subs).where(F.col("action_detail").isNotNull())
            .groupBy("action", "action_detail").agg(F.count("*").alias("n_rows")))


# Actions the lifecycle exports are expected to use.
KNOWN_ACTIONS = ("Churn", "New", "Renew", "Auto-renew", "Winback", "Reactivation", "Redeem", "Refund", "Migration")
KNOWN_STATUSES = ("Active", "Churn")


def _checks_to_rows(table: str, df: DataFrame, checks: dict) -> DataFrame:
    counts = df.agg(F.count("*").alias("total"), *[F.count_if(c).alias(n) for n, c in checks.items()])
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("check_name"),
                              F.col(n).alias("failing_rows"), F.col("total").alias("total_rows"))
                     for n in checks])
    return counts.select(F.inline(rows))


def _off_grid(week):
    return F.col(week).isNotNull() & (F.dayofweek(week) != 2)


def _missing(c):
    return F.col(c).isNull() | F.isnan(c)


def export_validation(subs: DataFrame, raw_metrics: DataFrame, cancellations: DataFrame,
                      promos: DataFrame) -> DataFrame:
    """Failing row counts per (table, check), computed before the churn tables are built.

    `raw_metrics` keeps NaN values (prefixes removed), so missing and repeated
    metric rows are judged on the values as delivered.
    """
    from churnwise.functions.exprs import parse_start

    action, status = F.col("action"), F.col("subscription_status")
    text = F.col("first_subscription_datetime")
    subs_checks = {
        "null_user": F.col("user_id").isNull(),
        "null_week": F.col("date_week").isNull(),
        "off_grid_week": _off_grid("date_week"),
        "bad_start": text.isNotNull() & parse_start(text).isNull(),
        "unknown_status": status.isNotNull() & ~status.isin(*KNOWN_STATUSES),
        "unknown_action": action.isNotNull() & ~action.isin(*KNOWN_ACTIONS),
    }
    metric_cols = ("engaged_time_per_user", "pageviews", "quality_reads_per_article_pageviews")
    missing = _missing(metric_cols[0]) | _missing(metric_cols[1]) | _missing(metric_cols[2])
    met = _checks_to_rows("metrics", raw_metrics, {"off_grid_week": _off_grid("date_week"),
                                                    "missing_metric": missing})
    repeats = (raw_metrics.groupBy(*raw_metrics.columns).agg(F.count("*").alias("n"))
               .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("failing_rows"),
                    F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"))
               .select(F.lit("metrics").alias("table_name"), F.lit("repeated_row").alias("check_name"),
                       "failing_rows", "total_rows"))
    parts = [
        _checks_to_rows("churners", subs, subs_checks), met, repeats,
        _checks_to_rows("cancel_funnel", cancellations, {
            "null_user": F.col("user_id").isNull(), "null_week": F.col("date_week").isNull(),
            "no_step_no_reason": F.col("step_number").isNull() & F.col("cancel_reason").isNull()}),
        _checks_to_rows("promo_codes", promos, {"null_code": F.col("promo_code").isNull()}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantined_rows(subs: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Rows lacking a subscriber or a week, with the reason, for audit."""
    def pick(df, name):
        bad = F.col("user_id").isNull() | F.col("date_week").isNull()
        return df.where(bad).select(
            F.lit(name).alias("source_table"), "row_seq",
            F.when(F.col("user_id").isNull(), F.lit("null_user")).otherwise(F.lit("null_week")).alias("reason"),
            "user_id", "date_week")
    return pick(subs, "churners").unionByName(pick(cancellations, "cancel_funnel"))


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, groups of rows identical apart from export order and load time, extra rows."""
    out = None
    for name, df in tables.items():
        cols = [c for c in df.columns if c not in ("row_seq", "loaded_at")]
        groups = df.groupBy(*cols).agg(F.count("*").alias("n"))
        part = groups.agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.count_if(F.col("n") >= 2).alias("duplicate_groups"),
            F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n") - 1)), F.lit(0)).cast("long").alias("extra_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def orphan_activity(subs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: distinct users unknown to the subscription export, and their rows."""
    known = subs.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    out = None
    for name, df in tables.items():
        per_user = df.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("*").alias("n"))
        orphans = per_user.join(known, "user_id", "left_anti")
        part = orphans.agg(F.lit(name).alias("table_name"), F.count("*").alias("orphan_users"),
                           F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"))
        out = part if out is None else out.unionByName(part)
    return out
