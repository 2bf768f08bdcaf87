"""Keep the per-subscriber table current by merging load batches instead of rebuilding it.

Rows of the subscription, metrics and funnel exports arrive in batches by
`loaded_at`; promotion codes are present from the start. Merging the batch
that ends at boundary T:

1. finds the users with a row loaded in (previous boundary, T] (in the first
   batch that is every user, so this step and the filter below are left out),
2. rebuilds only those users from the rows loaded up to T (raw rows of other
   users are filtered out before anything is grouped),
3. replaces them in the stored table (anti-join plus union on user_id),
4. re-derives the engagement tiers over all stored users, since a batch can
   move the quartile edges for users it does not touch.

Each merged state is written to a new folder under the version named after T,
with a `_COMPLETE` marker last. Readers take only marked folders, so a merge that
was stopped is never seen, and merging a batch again returns what is stored.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, ChurnConfig
from churnwise.operators.engagement import assign_tiers, tier_edges
from churnwise.operators.quantiles import checkpointed
from churnwise.plans.users import USER_LEVEL_COLUMNS, publish_user_level, user_features
from churnwise.sources.exports import Exports

LOADED_TABLES = ("churners", "metrics", "cancel_funnel")
COMPLETE = "_COMPLETE"


def load_time(t: _dt.datetime) -> Column:
    """A load time as the exports store it. A datetime literal would be taken for local time and moved."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass
class ExportsUpTo(Exports):
    """The exports as they stood at `upto`: rows loaded at or before it (promotions whole), or earlier than `before`.

    With `users` (distinct user_id) only the rows of those users are read. Load times carry no time zone, and neither
    do the boundaries, so the session's zone doesn't matter.
    """

    upto: _dt.datetime | None = None
    after: _dt.datetime | None = None
    before: _dt.datetime | None = None
    users: DataFrame | None = None

    def raw(self, name: str) -> DataFrame:
        df = super().raw(name)
        if name in LOADED_TABLES:
            if self.upto is not None:
                df = df.where(F.col("loaded_at") <= load_time(self.upto))
            if self.after is not None:
                df = df.where(F.col("loaded_at") > load_time(self.after))
            if self.before is not None:
                df = df.where(F.col("loaded_at") < load_time(self.before))
        if self.users is not None:
            user = next(c for c in df.columns if c.endswith("user_id"))
            df = df.join(self.users.withColumnRenamed("user_id", user), user, "left_semi")
        return df


def _version(t: _dt.datetime) -> str:
    return t.strftime("%Y%m%dT%H%M%S%f")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def version_path(store: str, t: _dt.datetime) -> str:
    return f"{store.rstrip('/')}/v={_version(t)}"


def stored_folder(spark: SparkSession, store: str, t: _dt.datetime) -> str | None:
    """The folder of the version merged up to `t`, or None if no merge up to there was completed."""
    fs, markers = _fs(spark, f"{version_path(store, t)}/*/{COMPLETE}")
    return min((s.getPath().getParent().toString() for s in fs.globStatus(markers) or []), default=None)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Make the version in `path` visible to readers."""
    fs, marker = _fs(spark, f"{path}/{COMPLETE}")
    fs.create(marker, False).close()


def stored_version(spark: SparkSession, store: str, t: _dt.datetime) -> DataFrame | None:
    """The stored table as merged up to `t`, or None if no merge up to there was completed."""
    folder = stored_folder(spark, store, t)
    return spark.read.parquet(folder) if folder else None


def read_version(spark: SparkSession, store: str, t: _dt.datetime) -> DataFrame:
    stored = stored_version(spark, store, t)
    if stored is None:
        raise FileNotFoundError(f"no complete version for {t} under {store}")
    return stored


def touched_users(spark: SparkSession, base: str, after: _dt.datetime | None, upto: _dt.datetime) -> DataFrame:
    """Distinct users with a subscription, metrics or funnel row loaded in (after, upto]."""
    batch = ExportsUpTo(spark, base, upto=upto, after=after)
    ids = [batch.subscriptions.select("user_id"), batch.engagement.select("user_id"),
           batch.cancellations.select("user_id")]
    out = ids[0]
    for d in ids[1:]:
        out = out.unionByName(d)
    return out.where(F.col("user_id").isNotNull()).distinct()


def merge_batch(spark: SparkSession, base: str, store: str, upto: _dt.datetime,
                previous: _dt.datetime | None = None, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge the batch (previous, upto] into the stored table; returns the new version.

    A batch that was merged before is left as it is stored.
    """
    stored = stored_version(spark, store, upto)
    if stored is not None:
        return stored
    # The first batch touches every user it holds, so there is nobody to look up or to keep.
    touched = None if previous is None else checkpointed(touched_users(spark, base, previous, upto))
    loaded = ExportsUpTo(spark, base, upto=upto, users=touched)
    if touched is not None:
        # Rolled up by user and by week: both take the rows of touched users from one read and one join.
        loaded.subscriptions = loaded.subscriptions.drop("loaded_at").persist(StorageLevel.DISK_ONLY)
    merged = publish_user_level(user_features(loaded, cfg, tiers=False))
    if touched is not None:
        kept = read_version(spark, store, previous).drop("engagement_tier").join(touched, "user_id", "left_anti")
        merged = kept.unionByName(merged)
    try:
        merged = checkpointed(merged)  # read for the tier edges and again for the tiers
    finally:
        loaded.subscriptions.unpersist()
    tiered = assign_tiers(merged, tier_edges(merged, cfg=cfg), cfg=cfg).select(
        *[F.col(f"`{c}`") for c in USER_LEVEL_COLUMNS])
    path = f"{version_path(store, upto)}/{uuid.uuid4().hex}"
    tiered.write.parquet(path)
    mark_complete(spark, path)
    return read_version(spark, store, upto)


def batch_boundaries(spark: SparkSession, base: str, batches: int) -> list[_dt.datetime]:
    """Evenly spaced load-time boundaries from the first to the last load (one-row aggregate)."""
    ex = Exports(spark, base)
    spans = [ex.raw(t).agg(F.min("loaded_at").alias("a"), F.max("loaded_at").alias("b")) for t in LOADED_TABLES]
    span = spans[0]
    for s in spans[1:]:
        span = span.unionByName(s)
    row = span.agg(F.min("a").alias("a"), F.max("b").alias("b")).first()
    lo, hi = row["a"], row["b"]
    if lo is None:
        return []
    step = (hi - lo) / batches
    return [lo + step * (i + 1) for i in range(batches - 1)] + [hi]


def maintain_user_level(spark: SparkSession, base: str, store: str, batches: int = 4,
                        cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge the exports batch by batch into `store`; returns the final stored table."""
    previous, current = None, None
    for t in batch_boundaries(spark, base, batches):
        current = merge_batch(spark, base, store, t, previous, cfg)
        previous = t
    return current
