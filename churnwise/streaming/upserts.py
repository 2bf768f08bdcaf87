"""Keyed tables kept up to date by streams.

Each micro-batch is folded to one row per key, which goes to `<table>/batch_id=<n>/`,
overwritten if the batch is replayed, so a replay after a failure writes the same rows
again instead of adding them. The current table folds the rows of all batches once more.
The stored batches are the whole state, so no executor has to hold or rewrite the keys
that a batch doesn't touch.

`compact` merges the batches so far into one snapshot. Readers switch to it the
moment its marker exists, and from then on read it and later batches only, so
reading doesn't get slower with time. A replay of a merged batch is ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


COMPLETE = "_COMPLETE"
#: Stored bytes that one task folds, about, while the session has enough shuffle partitions.
PART_BYTES = 4 << 20
#: Per value column, the aggregate that folds the rows of a key. Folding folded rows again must give the same.
Folds = dict[str, Callable[[str], Column]]
#: Folders that this process wrote. Only these are removed once a snapshot replaces them.
_written: set[str] = set()


def file_system(spark: SparkSession, path: str):
    """The file system of `path` and the path as it knows it."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def write_batch_rows(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Store the rows of one micro-batch; a replay replaces them."""
    path = f"{table_dir}/batch_id={batch_id}"
    _written.add(path)
    batch.write.mode("overwrite").parquet(path)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = 1) -> DataFrame:
    """A file stream of Parquet parts under `path`, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def folded(rows: DataFrame, keys: list[str], folds: Folds, dealt_by: list[str] | None = None) -> DataFrame:
    """One row per key.

    `dealt_by`, some or all of the keys, is for rows that hardly repeat a key. They are dealt out by these columns before
    they are folded: folding what each task reads first would sort all of it and leave nearly as many rows.
    """
    if dealt_by:
        rows = rows.repartition(*dealt_by)
    return rows.groupBy(*keys).agg(*[fold(c).alias(c) for c, fold in folds.items()])


def folded_batches(spark: SparkSession, table_dir: str, keys: list[str], schema: T.StructType, folds: Folds,
                   upto: int | None = None) -> DataFrame:
    """One row per key of the stored rows, which hold a key once for each batch at most.

    Their number of parts grows with the stored bytes, so a task sorts a bounded share of them. All rows of a user come
    to one task, so what is made of them per user needs no further shuffle.
    """
    fs, table = file_system(spark, table_dir)
    size = fs.getContentSummary(table).getLength() if fs.exists(table) else 0
    parts = min(1 + size // PART_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = stored_rows(spark, table_dir, schema, upto).repartition(parts, *(["user_id"] if "user_id" in keys else keys))
    return folded(rows, keys, folds)


def start_upserts(rows: DataFrame, table_dir: str, checkpoint_dir: str, name: str, keys: list[str], folds: Folds,
                  after_batch: Callable[[int], None] | None = None, available_now: bool = True,
                  dealt_by: list[str] | None = None) -> StreamingQuery:
    """Start folding a stream of rows into a keyed table; `after_batch` runs once a batch is stored.

    `dealt_by` is that of `folded`.
    """
    table_dir = table_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_rows(folded(batch, keys, folds, dealt_by), table_dir, batch_id)
        if after_batch:
            after_batch(batch_id)

    writer = rows.writeStream.queryName(name).option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def latest_snapshot(spark: SparkSession, folder: str) -> tuple[str | None, int]:
    """The newest complete snapshot under `folder` and the last batch in it; None and -1 if there is none."""
    fs, markers = file_system(spark, f"{folder}/*/{COMPLETE}")
    name = max((s.getPath().getParent().getName() for s in fs.globStatus(markers) or []), default=None)
    return (f"{folder}/{name}", int(name.split("-")[0]) - 1) if name else (None, -1)


def write_snapshot(rows: DataFrame, folder: str, upto: int) -> str:
    """Store `rows` as the snapshot of everything up to batch `upto` and make it the one that readers take."""
    path = f"{folder}/{upto + 1:020d}-{uuid.uuid4().hex}"
    _written.add(path)
    rows.write.parquet(path)
    fs, marker = file_system(rows.sparkSession, f"{path}/{COMPLETE}")
    fs.create(marker, False).close()
    return path


def _batches(spark: SparkSession, table_dir: str, marker: str = "") -> list[int]:
    fs, folders = file_system(spark, f"{table_dir}/batch_id=*{marker}")
    names = [s.getPath().getParent().getName() if marker else s.getPath().getName() for s in fs.globStatus(folders) or []]
    return sorted(int(name.split("=")[1]) for name in names)


def stored_rows(spark: SparkSession, table_dir: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """The stored rows of the newest snapshot and all later batches; with `upto`, of batches up to that."""
    table_dir = table_dir.rstrip("/")
    snapshot, merged = latest_snapshot(spark, f"{table_dir}/_snapshots")
    later = [f"{table_dir}/batch_id={n}" for n in _batches(spark, table_dir) if n > merged and (upto is None or n <= upto)]
    rows = spark.read.schema(schema).parquet(snapshot) if snapshot else spark.createDataFrame([], schema)
    if later:
        batches = spark.read.schema(schema).parquet(*later)
        rows = rows.unionByName(batches) if snapshot else batches
    return rows


def current_rows(spark: SparkSession, table_dir: str, keys: list[str], schema: T.StructType, folds: Folds) -> DataFrame:
    """The current row per key of a keyed table (empty with `schema` when nothing was written)."""
    return folded_batches(spark, table_dir, keys, schema, folds)


def compact(spark: SparkSession, table_dir: str, keys: list[str], schema: T.StructType, folds: Folds) -> int:
    """Merge the completely written batches into one snapshot that holds each key once; returns the last batch in it.

    What the snapshot replaces is removed if this process wrote it; folders of earlier processes are no longer read.
    A reader that had begun before stops with a missing file and can start again; it never sees a mix. Without new
    batches nothing changes.
    """
    table_dir = table_dir.rstrip("/")
    folder = f"{table_dir}/_snapshots"
    before, merged = latest_snapshot(spark, folder)
    upto = max(_batches(spark, table_dir, "/_SUCCESS"), default=-1)
    if upto <= merged:
        return merged
    write_snapshot(folded_batches(spark, table_dir, keys, schema, folds, upto), folder, upto)
    remove_replaced(spark, [f"{table_dir}/batch_id={n}" for n in _batches(spark, table_dir) if n <= upto] + [before])
    return upto


def remove_replaced(spark: SparkSession, paths: list[str | None]) -> None:
    """Remove those of `paths` that this process wrote."""
    for path in _written.intersection(paths):
        fs, p = file_system(spark, path)
        fs.delete(p, True)
        _written.discard(path)
