"""From crawled documents to token ids: the stages of a corpus build, each written out before the next reads it."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.decontamination import find_benchmark_items, without_passages
from churnwise.llm.language import language_samples, with_language
from churnwise.llm.near_copies import near_copy_groups, small
from churnwise.llm.quality import judged, measured
from churnwise.llm.sentencepiece_codec import encode
from churnwise.llm.tables import read, tokenizer_dir
from churnwise.operators.quantiles import checkpointed, ensure_checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear, with `lang` set to it; texts without letters go."""
    found = with_language(docs, language_samples(docs)).where("lang_accepted")
    return found.select(*[F.col("lang_pred").alias("lang") if c == "lang" else c for c in docs.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the word rules and lie in the fertility bands of their language.

    A verdict depends on text and language alone. Only the measures are kept for the bands and the verdicts; texts stay
    where they are and lose the rows that fail.
    """
    model_file = os.path.join(tokenizer_dir(), "piece_bpe_32k.model")
    keyed = docs.withColumn("_row", F.xxhash64("lang", "text"))
    found = measured(keyed.select("_row", "lang", "text"), model_file).drop("text")
    failed = checkpointed(judged(checkpointed(found)).where(~F.col("kept")).select("_row").distinct())
    return keyed.join(small(failed), "_row", "left_anti").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies. Rows are told apart by id and text, so repeated rows leave one."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = checkpointed(near_copy_groups(keyed, "_row").groupBy(F.col("id").alias("_row"), "component_id").count())
    others, repeated = groups.where("_row <> component_id"), groups.where("_row = component_id and count > 1")
    # Texts stay where they are, but for the few rows that repeat one that is kept.
    once = keyed.join(small(others.unionByName(repeated).select("_row")), "_row", "left_anti")
    again = keyed.join(small(repeated.select("_row")), "_row", "left_semi").dropDuplicates(["_row"])
    return once.unionByName(again).select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items share; those that hold nothing else go."""
    hits = find_benchmark_items(docs, read(spark, sf_dir, "benchmark", "item_id", "text"))
    hits = hits.where((F.size("benchmark_hits.hit_words") == 0) | (F.size("benchmark_hits.hit_words") < F.col("benchmark_hits.n_words")))
    return without_passages(hits).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as token ids between begin and end."""
    model_file = os.path.join(tokenizer_dir(), "piece_bpe_32k.model")
    return encode(docs, model_file).select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_text),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`.

    Every stage is written to a new folder under the session's checkpoint folder; what a stage has read is
    removed once its own result is complete.
    """
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            old = spark._jvm.org.apache.hadoop.fs.Path(before)
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        before = path
    return docs
