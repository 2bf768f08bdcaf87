"""Engagement tier edges kept current month by month, as rows are loaded.

The store keeps one row per user: the sum and number of engaged-time values so far, and whether the subscription export
knows the user. A month's rows are added to it, so no earlier export row is read again. Edges move with every load, and
with them users who have no new rows; each month therefore also counts who changed tier.

A month lies in a folder `v=<its first moment>`, marked complete last. Merging a month again returns what is stored.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, ChurnConfig
from churnwise.operators.engagement import tier_edges, tier_label
from churnwise.plans.incremental import load_time, mark_complete, stored_folder, version_path
from churnwise.sources.exports import Exports

EDGES = "load_month date, users bigint, q25 double, q50 double, q75 double, moved_users bigint"


def load_months(ex: Exports) -> list[_dt.datetime]:
    """First moments of the months in which subscription or engagement rows were loaded, ascending."""
    loads = ex.subscriptions.select("loaded_at").unionByName(ex.engagement.select("loaded_at"))
    months = loads.where("loaded_at is not null").select(F.trunc("loaded_at", "month").alias("m")).distinct().collect()
    return sorted(_dt.datetime.combine(row["m"], _dt.time()) for row in months)


def merge_month(ex: Exports, store: str, month: _dt.datetime, previous: _dt.datetime | None = None,
                cfg: ChurnConfig = DEFAULT_CONFIG) -> str:
    """Merge the rows loaded in `month` into the state after `previous`; returns the folder of the new state.

    The folder holds `users` and, in one row, `edges`. Means of users whom the subscription export doesn't know yet are
    kept, but count only from the month of their first subscription row.
    """
    spark = ex.spark
    done = stored_folder(spark, store, month)
    if done:
        return done
    following = (month.replace(day=1) + _dt.timedelta(days=32)).replace(day=1)
    inside = (F.col("loaded_at") >= load_time(month)) & (F.col("loaded_at") < load_time(following)) & F.col("user_id").isNotNull()
    read = ex.engagement.where(inside).select("user_id", F.col("engaged_time_per_user").alias("total"),
                                              F.col("engaged_time_per_user").isNotNull().cast("long").alias("n"))
    users = read.unionByName(ex.subscriptions.where(inside).select("user_id", F.lit(True).alias("known")), allowMissingColumns=True)
    users = users.withColumn("mean_before", F.lit(None).cast("double"))
    before = None
    if previous is not None:
        folder = stored_folder(spark, store, previous)
        if folder is None:
            raise FileNotFoundError(f"{previous:%Y-%m} has not been merged into {store}")
        before = spark.read.schema(EDGES).parquet(f"{folder}/edges").first()
        users = users.unionByName(spark.read.parquet(f"{folder}/users").drop("mean_before").withColumnRenamed("mean", "mean_before"))
    merged = users.groupBy("user_id").agg(F.sum("total").alias("total"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                                          F.coalesce(F.max("known"), F.lit(False)).alias("known"),
                                          F.max("mean_before").alias("mean_before"))
    path = f"{version_path(store, month)}/{uuid.uuid4().hex}"
    merged.withColumn("mean", F.when(F.col("known"), F.try_divide("total", "n"))).write.parquet(f"{path}/users")

    state = spark.read.parquet(f"{path}/users")
    edges, moved = tier_edges(state, "mean", cfg).first(), 0
    if before is not None:
        changed = tier_label("mean", edges, cfg) != tier_label("mean_before", before, cfg)
        moved = state.agg(F.count_if(changed)).first()[0]
    row = (month.date(), edges["users"], edges["q25"], edges["q50"], edges["q75"], moved)
    spark.createDataFrame([row], EDGES).coalesce(1).write.parquet(f"{path}/edges")
    mark_complete(spark, path)
    return stored_folder(spark, store, month) or path


def maintain_tier_edges(ex: Exports, store: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge every load month that `store` lacks; returns the edges after each month and how many users changed tier."""
    folders, previous = [], None
    for month in load_months(ex):
        folders.append(merge_month(ex, store, month, previous, cfg))
        previous = month
    if not folders:
        return ex.spark.createDataFrame([], EDGES)
    return ex.spark.read.schema(EDGES).parquet(*[f"{folder}/edges" for folder in folders])
