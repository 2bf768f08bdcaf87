"""The batch run: validate the exports, then publish every churn table as one version.

Each run writes into a fresh folder `<root>/runs/<run_id>/`, one sub-folder per
output (headed CSV part files, as the spreadsheet users expect), plus the
validation report, the quarantined rows, weekly counts with a column for every
status, action and churn type that occurs and, under `_inputs`, the exports as
the run read them: each is scanned once, and every output is built from that
copy. A `_COMPLETE` marker is written last; readers take the newest run that has
one, so a stopped run is never visible and readers never see a mix of two runs. Reruns on the same inputs publish identical contents.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import funnel as fun_ops
from churnwise.operators import lifecycle as life_ops
from churnwise.operators import quality as qa_ops
from churnwise.operators import weekly as wk_ops
from churnwise.operators.quantiles import checkpointed, ensure_checkpoint_dir
from churnwise.plans import users as user_plans
from churnwise.sources.csv_exports import read_published_csv, write_csv
from churnwise.sources.exports import Exports, load_exports, strip_prefixes

INPUTS = ("churners", "metrics", "cancel_funnel", "promo_codes")
OUTPUTS = ("user_level", "weekly_summary", "funnel_summary", "cancel_reasons_clean", "qa_scorecard",
           "churn_by_promo_family", "tenure_distribution")
COMPLETE_MARKER = "_COMPLETE"


def default_output_root(spark: SparkSession) -> str:
    """`spark.churnwise.output.dir` if set, else a folder under the session's checkpoint folder."""
    configured = spark.conf.get("spark.churnwise.output.dir", None)
    return configured or f"{ensure_checkpoint_dir(spark).rstrip('/')}/churnwise-published"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _mark_complete(spark: SparkSession, run_dir: str, payload: str) -> None:
    fs, p = _fs(spark, f"{run_dir}/{COMPLETE_MARKER}")
    out = fs.create(p, True)
    out.write(bytearray(payload.encode("utf-8")))
    out.close()


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest complete run folder under `root`, or None."""
    fs, runs = _fs(spark, f"{root.rstrip('/')}/runs")
    if not fs.exists(runs):
        return None
    done = [s.getPath().toString() for s in fs.listStatus(runs)
            if s.isDirectory() and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                s.getPath(), COMPLETE_MARKER))]
    return max(done) if done else None


def read_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one output of the newest complete run, as text columns."""
    run = latest_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"no complete run under {root}")
    return read_published_csv(spark, f"{run}/{name}")


def publish_all(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Validate, build and publish all outputs; returns (output_name, rows_written) per output."""
    _, counts = publish_run(spark, load_exports(spark, base), root)
    return spark.createDataFrame(counts, "output_name string, rows_written bigint")


def publish_run(spark: SparkSession, delivered: Exports, root: str | None = None,
                reports: dict[str, DataFrame] | None = None) -> tuple[str, list[tuple[str, int]]]:
    """Publish all outputs over `delivered`, with further `reports`; returns the run's folder and the rows per output.

    The per-subscriber table is built once; the QA report, churn by campaign
    family and the tenure histogram are then computed from the published copy
    rather than by rebuilding it from the exports.
    """
    root = (root or default_output_root(spark)).rstrip("/")
    run_id = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
    run_dir = f"{root}/runs/{run_id}"
    for name in INPUTS:
        delivered.raw(name).write.parquet(f"{run_dir}/_inputs/{name}.parquet")
    ex = load_exports(spark, f"{run_dir}/_inputs")
    for name, report in (reports or {}).items():
        write_csv(report, f"{run_dir}/{name}")

    validation = qa_ops.export_validation(ex.subscriptions, strip_prefixes(ex.raw("metrics")), ex.cancellations,
                                          ex.promos)
    write_csv(validation, f"{run_dir}/_validation")
    write_csv(qa_ops.quarantined_rows(ex.subscriptions, ex.cancellations), f"{run_dir}/quarantined_rows")

    flags = life_ops.dated_state_flags(ex.subscriptions).persist(StorageLevel.DISK_ONLY)
    try:
        by_week = load_exports(spark, f"{run_dir}/_inputs")
        by_week.engagement = life_ops.dealt_by_week(ex.engagement.drop("loaded_at"))
        features = user_plans.user_features(by_week, flags=flags)
        write_csv(user_plans.publish_user_level(features), f"{run_dir}/user_level")
        weekly = wk_ops.weekly_summary(ex.subscriptions, ex.engagement, ex.cancellations, flags=flags)
        write_csv(weekly, f"{run_dir}/weekly_summary")
    finally:
        flags.unpersist()
    # The few counts are kept, as their columns have to be known before they can be laid out by week.
    observed = checkpointed(wk_ops.weekly_observed_values(ex.subscriptions, ex.engagement, ex.cancellations))
    write_csv(wk_ops.observed_values_by_column(observed), f"{run_dir}/weekly_observed_values")
    write_csv(fun_ops.funnel_summary(ex.cancellations), f"{run_dir}/funnel_summary")
    write_csv(fun_ops.cancel_reasons_clean(ex.cancellations), f"{run_dir}/cancel_reasons_clean")

    published = read_published_csv(spark, f"{run_dir}/user_level")
    users = published.select(
        F.col("is_churned").cast("boolean").alias("is_churned"), "churn_type",
        F.col("entered_cancel_funnel").cast("boolean").alias("entered_cancel_funnel"),
        F.col("funnel_abandoner").cast("boolean").alias("funnel_abandoner"),
        F.col("has_promo").cast("boolean").alias("has_promo"),
        F.col("dq_negative_tenure").cast("boolean").alias("dq_negative_tenure"),
        "first_subscription_datetime", "audience_segment", "promo_family", "tenure_bucket_at_churn")
    write_csv(qa_ops.qa_scorecard(users), f"{run_dir}/qa_scorecard")
    write_csv(qa_ops.churn_by_promo_family(users), f"{run_dir}/churn_by_promo_family")
    write_csv(qa_ops.tenure_distribution(users), f"{run_dir}/tenure_distribution")

    counts = [(name, read_published_csv(spark, f"{run_dir}/{name}").count()) for name in OUTPUTS]
    _mark_complete(spark, run_dir, "\n".join(f"{n}\t{c}" for n, c in counts))
    return run_dir, counts
