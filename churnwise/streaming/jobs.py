"""Streaming churn tables.

Each job reads the exports under `source_root/<table>/` as file streams with
declared schemas (new Parquet parts arrive as rows land), keeps its state in
`work_dir`, and returns the current table computed from that state. Running a
job again after a stop resumes from its checkpoint: no row is counted twice or
missed, because a micro-batch that wasn't committed is read again from the same
files and replaces what it had stored.

`files_per_batch` is how many new files of each export a micro-batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.exprs import rnd, safe_ratio
from churnwise.operators.funnel import funnel_conversion
from churnwise.sources.exports import EXPORT_SCHEMAS, clean_metrics, strip_prefixes
from churnwise.streaming.upserts import (Folds, compact, current_rows, latest_snapshot, read_stream, remove_replaced, run_to_end,
                                         start_upserts, stored_rows, write_batch_rows, write_snapshot)


def _stream(spark, source_root, name, files_per_batch):
    return strip_prefixes(read_stream(spark, f"{source_root.rstrip('/')}/{name}", EXPORT_SCHEMAS[name],
                                      files_per_batch))


def _paths(work_dir: str, name: str):
    w = work_dir.rstrip("/")
    return f"{w}/{name}/table", f"{w}/{name}/_progress"


def _keep(spark: SparkSession, rows: DataFrame, work_dir: str, name: str, after_batch=None, dealt_by=None) -> DataFrame:
    """Fold all new rows of a stream into its stored state; returns the whole state."""
    keys, schema, folds, _ = RESULTS[name]
    table, progress = _paths(work_dir, name)
    run_to_end(start_upserts(rows.select(*schema.fieldNames()), table, progress, name, keys, folds, after_batch,
                              dealt_by=dealt_by))
    return current_rows(spark, table, keys, schema, folds)


# ---------------------------------------------------------------- funnel summary

FUNNEL_STATE = T.StructType([T.StructField("step_number", T.IntegerType()), T.StructField("user_id", T.LongType()),
                             T.StructField("n", T.LongType())])
FUNNEL_FOLDS: Folds = {"n": F.sum}


def funnel_summary_stream(spark: SparkSession, source_root: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The funnel summary kept from the funnel export read as a stream; distinct users exact."""
    rows = _stream(spark, source_root, "cancel_funnel", files_per_batch).where(F.col("step_number").isNotNull())
    return funnel_from_state(_keep(spark, rows.withColumn("n", F.lit(1).cast("long")), work_dir, "funnel_summary_stream"))


def funnel_from_state(state: DataFrame) -> DataFrame:
    """Fold the funnel stream state into the funnel summary columns."""
    steps = state.groupBy("step_number").agg(F.count("user_id").alias("users_reaching_step"),
                                             F.sum("n").cast("long").alias("total_entries"))
    return funnel_conversion(steps)


# ---------------------------------------------------------------- weekly summary

WEEKLY_STATE = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("date_week", T.DateType()),
    T.StructField("user_key", T.LongType()),
    T.StructField("kept", T.StructType([T.StructField("row_seq", T.LongType()),
                                        T.StructField("status", T.StringType())])),
    T.StructField("churn", T.LongType()), T.StructField("rows", T.LongType()),
    T.StructField("et_sum", T.DoubleType()), T.StructField("et_n", T.LongType()),
])
WEEKLY_FOLDS: Folds = {"kept": F.min, "churn": F.sum, "rows": F.sum, "et_sum": F.sum, "et_n": F.sum}


def weekly_summary_stream(spark: SparkSession, source_root: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Weekly status counts, churn events, funnel users and engagement kept from three streams.

    The three streams are unioned into one shape and folded
    by (kind, week, user key): state rows keep the
    lowest row_seq per user-week even when it arrives later; events and metrics
    are counted per week; funnel rows per user-week give exact distinct users.
    """
    subs = _stream(spark, source_root, "churners", files_per_batch).where(F.col("date_week").isNotNull())
    met = clean_metrics(_stream(spark, source_root, "metrics", files_per_batch)).where(F.col("date_week").isNotNull())
    fun = _stream(spark, source_root, "cancel_funnel", files_per_batch).where(
        F.col("date_week").isNotNull() & F.col("step_number").isNotNull())
    none_l, none_s, none_d = F.lit(None).cast("long"), F.lit(None).cast("string"), F.lit(None).cast("double")
    shape = ["kind", "date_week", "user_key", "row_seq", "status", "is_churn", "et"]
    state_rows = subs.where(F.col("action").isNull()).select(
        F.lit("state").alias("kind"), "date_week", F.col("user_id").alias("user_key"), "row_seq",
        F.col("subscription_status").alias("status"), F.lit(False).alias("is_churn"), none_d.alias("et"))
    events = subs.where(F.col("action").isNotNull()).select(
        F.lit("event").alias("kind"), "date_week", none_l.alias("user_key"), none_l.alias("row_seq"),
        none_s.alias("status"), (F.col("action") == "Churn").alias("is_churn"), none_d.alias("et"))
    funnel = fun.select(F.lit("funnel").alias("kind"), "date_week", F.col("user_id").alias("user_key"),
                        none_l.alias("row_seq"), none_s.alias("status"), F.lit(False).alias("is_churn"),
                        none_d.alias("et"))
    metrics = met.select(F.lit("metric").alias("kind"), "date_week", none_l.alias("user_key"),
                         none_l.alias("row_seq"), none_s.alias("status"), F.lit(False).alias("is_churn"),
                         F.col("engaged_time_per_user").alias("et"))
    unioned = state_rows.select(*shape).unionByName(events.select(*shape)).unionByName(
        funnel.select(*shape)).unionByName(metrics.select(*shape))
    rows = unioned.select(
        "kind", "date_week", "user_key", F.when(F.col("kind") == "state", F.struct("row_seq", "status")).alias("kept"),
        F.col("is_churn").cast("long").alias("churn"), F.lit(1).cast("long").alias("rows"),
        F.col("et").alias("et_sum"), F.col("et").isNotNull().cast("long").alias("et_n"))
    return weekly_from_state(_keep(spark, rows, work_dir, "weekly_summary_stream"))


def weekly_from_state(state: DataFrame) -> DataFrame:
    """Fold the weekly stream state into the weekly summary columns."""
    kind, status = F.col("kind"), F.col("kept.status")
    per_week = state.groupBy("date_week").agg(
        F.count_if((kind == "state") & (status == "Active")).alias("users_active"),
        F.count_if((kind == "state") & (status == "Churn")).alias("users_in_churned_state"),
        F.coalesce(F.sum(F.when(kind == "event", F.col("churn"))), F.lit(0)).cast("long").alias("ev_Churn"),
        F.count_if((kind == "funnel") & F.col("user_key").isNotNull()).alias("funnel_users"),
        F.coalesce(F.try_divide(F.sum(F.when(kind == "metric", F.col("et_sum"))),
                                F.sum(F.when(kind == "metric", F.col("et_n")))), F.lit(0.0)).alias("engaged_time_avg"),
        F.max(((kind == "state") & status.isNotNull()) | (kind != "state")).alias("present"),
    )
    return (per_week.where(F.col("present")).drop("present")
            .withColumn("weekly_churn_rate", rnd(safe_ratio("ev_Churn", "users_active"), 5)).orderBy("date_week"))


# ---------------------------------------------------------------- current status per subscriber

USER_STATE = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("date_week", T.DateType()),
    T.StructField("kept", T.StructType([T.StructField("row_seq", T.LongType()),
                                        T.StructField("status", T.StringType())])),
    T.StructField("churn_rows", T.LongType()),
    T.StructField("last_ev", T.StructType([T.StructField("row_seq", T.LongType()),
                                           T.StructField("action", T.StringType())])),
])
USER_FOLDS: Folds = {"kept": F.min, "churn_rows": F.sum, "last_ev": F.max}


def user_churn_state_stream(spark: SparkSession, source_root: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Latest status, first churn and last action per subscriber, kept from the subscription stream."""
    subs = _stream(spark, source_root, "churners", files_per_batch).where(F.col("user_id").isNotNull())
    is_state = F.col("action").isNull()
    rows = subs.select(
        "user_id", "date_week",
        F.when(is_state, F.struct("row_seq", F.col("subscription_status").alias("status"))).alias("kept"),
        F.col("action").eqNullSafe("Churn").cast("long").alias("churn_rows"),
        F.when(~is_state, F.struct("row_seq", "action")).alias("last_ev"))
    return users_from_state(_keep(spark, rows, work_dir, "user_churn_state_stream", dealt_by=["user_id", "date_week"]))


def users_from_state(state: DataFrame) -> DataFrame:
    """Fold the states of a subscriber's weeks into one row per subscriber."""
    week = F.col("date_week")
    has_status = week.isNotNull() & F.col("kept.status").isNotNull()
    order = F.struct(week.isNull(), week, F.col("last_ev.row_seq"))
    return state.groupBy("user_id").agg(
        F.max(F.when(has_status, week)).alias("latest_week"),
        F.max_by(F.col("kept.status"), F.when(has_status, week)).alias("latest_status"),
        F.min(F.when(F.col("churn_rows") > 0, week)).alias("churn_week"),
        F.sum("churn_rows").cast("long").alias("n_churn_events"),
        F.max_by(F.col("last_ev.action"), F.when(F.col("last_ev").isNotNull(), order)).alias("last_action"))


# ---------------------------------------------------------------- watermarked weekly events

EVENT_COUNTS = T.StructType([
    T.StructField("date_week", T.DateType()), T.StructField("action", T.StringType()),
    T.StructField("events", T.LongType()), T.StructField("late_dropped", T.LongType()),
    T.StructField("newest_load", T.TimestampNTZType()),
])
EVENT_FOLDS: Folds = {"events": F.sum, "late_dropped": F.sum, "newest_load": F.max}


def close_weeks(counts: DataFrame, allowance_days: int = 35) -> DataFrame:
    """`closed` tells whether a week's counts are final: rows that landed after its allowance have been seen."""
    newest = counts.agg(F.max("newest_load").alias("newest"))
    ends = F.col("date_week").cast("timestamp_ntz") + F.make_dt_interval(F.lit(allowance_days))
    return counts.join(F.broadcast(newest)).select(
        "date_week", "action", "events", "late_dropped", (ends < F.col("newest")).alias("closed"))


def weekly_event_counts(spark: SparkSession, source_root: str, work_dir: str, allowance_days: int = 35,
                        files_per_batch: int = 1) -> DataFrame:
    """Weekly event counts per action that close a week `allowance_days` after it starts.

    A row is on time when it landed at most `allowance_days` after the week's Monday; later rows are counted as
    late_dropped and never as events, so a closed week's events don't change, whatever order files arrive in.
    The state is two counters per week and action, so no watermark has to drop rows to bound it.
    """
    ev = _stream(spark, source_root, "churners", files_per_batch).where(
        F.col("action").isNotNull() & F.col("date_week").isNotNull())
    on_time = F.col("loaded_at") <= F.col("date_week").cast("timestamp_ntz") + F.make_dt_interval(F.lit(allowance_days))
    rows = ev.select("date_week", "action", F.coalesce(on_time, F.lit(False)).cast("long").alias("events"),
                     F.coalesce(~on_time, F.lit(False)).cast("long").alias("late_dropped"), F.col("loaded_at").alias("newest_load"))
    return close_weeks(_keep(spark, rows, work_dir, "weekly_events_watermarked"), allowance_days)


def weekly_events_watermarked(spark: SparkSession, source_root: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The counts of `weekly_event_counts` so far."""
    return weekly_event_counts(spark, source_root, work_dir, files_per_batch=files_per_batch).drop("closed")


# ---------------------------------------------------------------- retention alerts

ALERT_STATE = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("date_week", T.DateType()),
    T.StructField("deep_step", T.IntegerType()), T.StructField("churns", T.LongType()),
])
ALERT_FOLDS: Folds = {"deep_step": F.max, "churns": F.sum}


ALERT = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("alert_week", T.DateType()),
                      T.StructField("deepest_step", T.IntegerType())])
SENT_FOLDS: Folds = {"alert_week": F.min, "deepest_step": F.max}


def _outbox(work_dir: str) -> str:
    return f"{work_dir.rstrip('/')}/churn_alerts_stream/outbox"


def alerts_from_state(state: DataFrame, min_step: int = 3) -> DataFrame:
    """Users whose first deep-funnel week comes before any dated churn."""
    per_user = state.groupBy("user_id").agg(
        F.min(F.when(F.col("deep_step").isNotNull(), F.col("date_week"))).alias("alert_week"),
        F.min(F.when(F.col("churns") > 0, F.col("date_week"))).alias("first_churn"))
    at_week = state.where(F.col("deep_step").isNotNull()).select("user_id", F.col("date_week").alias("alert_week"),
                                                              F.col("deep_step").alias("deepest_step"))
    return (per_user.where(F.col("alert_week").isNotNull()
                           & (F.col("first_churn").isNull() | (F.col("first_churn") > F.col("alert_week"))))
            .join(at_week, ["user_id", "alert_week"]).select("user_id", "alert_week", "deepest_step"))


def churn_alerts_stream(spark: SparkSession, source_root: str, work_dir: str, min_step: int = 3,
                        files_per_batch: int = 1) -> DataFrame:
    """Alert once per subscriber who reaches a deep funnel step before any churn.

    Each micro-batch also appends the alerts that became due in it to
    `<work_dir>/churn_alerts_stream/outbox/batch_id=<n>`, skipping users
    alerted in earlier batches, so outreach sees every alert exactly once.
    """
    fun = _stream(spark, source_root, "cancel_funnel", files_per_batch).where(
        F.col("user_id").isNotNull() & F.col("date_week").isNotNull() & (F.col("step_number") >= min_step))
    churn = _stream(spark, source_root, "churners", files_per_batch).where(
        F.col("user_id").isNotNull() & F.col("date_week").isNotNull() & (F.col("action") == "Churn"))
    rows = fun.select("user_id", "date_week", F.col("step_number").alias("deep_step"), F.lit(0).cast("long").alias("churns")).unionByName(
        churn.select("user_id", "date_week", F.lit(None).cast("int").alias("deep_step"), F.lit(1).cast("long").alias("churns")))
    name, outbox = "churn_alerts_stream", _outbox(work_dir)
    table, _ = _paths(work_dir, name)

    def send_due(batch_id: int) -> None:
        state = current_rows(spark, table, ["user_id", "date_week"], ALERT_STATE, ALERT_FOLDS)
        sent = stored_rows(spark, outbox, ALERT, batch_id - 1).select("user_id")
        write_batch_rows(alerts_from_state(state, min_step).join(sent, "user_id", "left_anti"), outbox, batch_id)

    return alerts_from_state(_keep(spark, rows, work_dir, name, send_due), min_step)


# ---------------------------------------------------------------- compaction

#: Per stream: the keys and columns of its stored state, how rows of a key are folded, and what makes its result of them.
RESULTS = {
    "weekly_summary_stream": (["kind", "date_week", "user_key"], WEEKLY_STATE, WEEKLY_FOLDS, weekly_from_state),
    "funnel_summary_stream": (["step_number", "user_id"], FUNNEL_STATE, FUNNEL_FOLDS, funnel_from_state),
    "user_churn_state_stream": (["user_id", "date_week"], USER_STATE, USER_FOLDS, users_from_state),
    "weekly_events_watermarked": (["date_week", "action"], EVENT_COUNTS, EVENT_FOLDS, lambda state: close_weeks(state).drop("closed")),
    "churn_alerts_stream": (["user_id", "date_week"], ALERT_STATE, ALERT_FOLDS, alerts_from_state),
}


def compact_stream_tables(spark: SparkSession, work_dir: str) -> DataFrame:
    """Replace the batches of every stream by one snapshot of its state and one of its result; returns the results' rows.

    Streams go on from there. The alerts already sent are merged as well, so none is sent again.
    """
    compact(spark, _outbox(work_dir), ["user_id"], ALERT, SENT_FOLDS)
    counts = []
    for name, (keys, schema, folds, result) in RESULTS.items():
        table, _ = _paths(work_dir, name)
        upto = compact(spark, table, keys, schema, folds)
        folder = f"{work_dir.rstrip('/')}/{name}/result"
        before, merged = latest_snapshot(spark, folder)
        if before is None or merged < upto:
            write_snapshot(result(current_rows(spark, table, keys, schema, folds)), folder, upto)
            remove_replaced(spark, [before])
        counts.append((name, read_result(spark, work_dir, name).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def read_result(spark: SparkSession, work_dir: str, name: str) -> DataFrame:
    """A stream's result as of the last compaction."""
    snapshot, _ = latest_snapshot(spark, f"{work_dir.rstrip('/')}/{name}/result")
    if snapshot is None:
        raise FileNotFoundError(f"{name} has not been compacted under {work_dir}")
    return spark.read.parquet(snapshot)
