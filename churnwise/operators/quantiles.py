"""Exact quantiles that scale past what one task can hold.

Spark's exact `percentile` merges every distinct value into one task. Here the
values are first reduced to a histogram (value, count), range-partitioned and
materialised to the checkpoint folder so partition ids are fixed. Per-partition
totals (one row per partition) give each partition's starting rank; only the
few partitions holding a wanted rank are then scanned with a window to find
the values, and the quantile is interpolated linearly at position p * (n - 1).
Nothing but the bounded per-partition totals is ever gathered into one task.
"""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster the folder must be configured (`spark.checkpoint.dir`); only a
    local session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before computing exact quantiles")
    folder = tempfile.mkdtemp(prefix="churnwise-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and written to the checkpoint folder, with its lineage cut.

    A reliable checkpoint recomputes its input to write it unless the input is
    cached, so the rows are persisted (memory, spilling to disk) for the
    duration of the write and released afterwards. The result keeps the
    partitioning of `df` and survives the loss of the executors that held the
    cache.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def exact_quantiles(values: DataFrame, column: str, probs, names=None, partitions: int | None = None) -> DataFrame:
    """One row: `n` (non-null values) and one column per probability.

    Linear interpolation between the values at ranks floor(p(n-1)) and the next
    one, as NumPy's default method. All quantiles are null when n is 0.
    """
    spark = values.sparkSession
    names = list(names or [f"q{int(round(p * 100)):02d}" for p in probs])
    parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    hist = (
        values.select(F.col(column).cast("double").alias("v"))
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
        .groupBy("v").agg(F.count("*").alias("c"))
    )
    ranged = checkpointed(hist.repartitionByRange(parts, "v").withColumn("pid", F.spark_partition_id()))
    totals = ranged.groupBy("pid").agg(F.sum("c").alias("pc"))

    # One row per range partition: its starting rank, the total n, and the wanted
    # zero-based ranks lo = floor(p(n-1)) and hi = min(lo + 1, n - 1) per probability.
    before = F.coalesce(
        F.sum("pc").over(Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = totals.withColumn("before", before).withColumn("n", F.sum("pc").over(Window.partitionBy()))
    wanted = F.lit(False)
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - F.lit(1))
        offsets = (offsets.withColumn(f"lo{i}", F.floor(pos))
                   .withColumn(f"hi{i}", F.least(F.col(f"lo{i}") + F.lit(1), F.col("n") - F.lit(1)))
                   .withColumn(f"t{i}", pos - F.col(f"lo{i}")))
        for r in (F.col(f"lo{i}"), F.col(f"hi{i}")):
            wanted = wanted | ((F.col("before") <= r) & (r < F.col("before") + F.col("pc")))
    needed = offsets.where(wanted).drop("pc")

    # Only the partitions holding a wanted rank are windowed; `needed` has at most
    # 2 * len(probs) rows, bounded by the request rather than the data.
    within = Window.partitionBy("pid").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    located = (
        ranged.join(F.broadcast(needed), "pid")
        .withColumn("last_rank", F.col("before") + F.sum("c").over(within) - F.lit(1))
        .withColumn("first_rank", F.col("last_rank") - F.col("c") + F.lit(1))
    )

    def value_at(rank):
        return F.max(F.when((F.col("first_rank") <= rank) & (rank <= F.col("last_rank")), F.col("v")))

    aggs = [F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("n")]
    for i, name in enumerate(names):
        v_lo, v_hi = value_at(F.col(f"lo{i}")), value_at(F.col(f"hi{i}"))
        aggs.append((v_lo + (v_hi - v_lo) * F.max(f"t{i}")).alias(name))
    return located.agg(*aggs)
