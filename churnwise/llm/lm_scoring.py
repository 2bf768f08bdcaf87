"""Language-model scoring of documents by prediction by partial matching, with a word model beside it.

The byte-context trie is counted over all training documents and stays a distributed table. Every gram
that occurs anywhere gets its log probability once, in groups that hold whole branches of the trie, so
scoring a text is a sum of known values. The values of the most frequent grams and words, a bounded
number, are sent to every task and settle nearly all symbols on the spot; the rare rest is joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import ppm
from churnwise.llm.tables import read, release_memory, remainder
from churnwise.operators.quantiles import checkpointed

WORD, GRAM, DOCUMENT = 0, 1, 2
#: Frequent words, and as many grams, whose values every task holds.
FREQUENT = 1 << 20
#: Bytes of text that a task turns into grams at once, and distinct keys it gathers before it passes them on.
CHUNK, GATHERED = 1 << 20, 1 << 19
_END_OF_TEXT = xxhash.xxh3_64_intdigest(b"")


def word_keys(text: bytes) -> np.ndarray:
    """A stable key of 63 bits for each lower-cased word, then one for the end of the text."""
    keys = [*map(xxhash.xxh3_64_intdigest, text.lower().split()), _END_OF_TEXT]
    return (np.array(keys, np.uint64) >> 1).view(np.int64)


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as bytes in runs of about `CHUNK` bytes, each with the position of its first text."""
    start, size, chunk = 0, 0, []
    for i, text in enumerate(scalar.as_py() for scalar in texts):
        chunk.append(text.encode() if text else b"")
        size += len(chunk[-1])
        if size >= CHUNK:
            yield start, chunk
            start, size, chunk = i + 1, 0, []
    if chunk:
        yield start, chunk


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and grams, of training texts and of all, summed within the task."""
    gathered: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {WORD: [], GRAM: []}

    def shrink(kind: int) -> int:
        gathered[kind] = [ppm.summed(*(np.concatenate(x) for x in zip(*gathered[kind])))]
        return len(gathered[kind][0][0])

    def passed_on(kind: int) -> pa.RecordBatch:
        keys, counts = gathered[kind].pop()
        training, seen = counts.T
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(training),
                                           pa.array(seen)], names=["kind", "key", "training", "seen"])

    for batch in batches:
        training = np.array(batch.column("training").to_pylist(), bool)
        for start, chunk in _chunks(batch.column("text")):
            words = [word_keys(t) for t in chunk]
            for kind, keys, sizes in ((WORD, np.concatenate(words), [len(w) for w in words]),
                                      (GRAM, ppm.grams(chunk), [len(t) + 1 for t in chunk])):
                gathered[kind].append(ppm.counted(keys, np.repeat(training[start : start + len(chunk)], sizes)))
                if sum(len(keys) for keys, _ in gathered[kind]) > 2 * GATHERED and shrink(kind) > GATHERED:
                    yield passed_on(kind)
    for kind in (WORD, GRAM):
        if gathered[kind]:
            shrink(kind)
            yield passed_on(kind)
    release_memory()


def _branch_values(pairs: tuple[np.ndarray, np.ndarray]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def values(branch: pd.DataFrame) -> pd.DataFrame:
        known = branch[branch["training"] > 0]
        trie = ppm.levels(known["key"].to_numpy(), known["training"].to_numpy(), pairs)
        value = ppm.log10_probabilities(trie, branch["key"].to_numpy())
        return pd.DataFrame({"kind": np.int32(GRAM), "key": branch["key"], "value": value, "seen": branch["seen"]})

    return values


def _sorted_table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order and their values, from a table of bounded size; it travels as Arrow columns, not as rows."""
    keys, values = (column.to_numpy() for column in rows.toArrow().columns)
    order = np.argsort(keys)
    return keys[order], values[order]


def _frequent(values: DataFrame, kind: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The least number of occurrences that at most `FREQUENT` keys have, a power of two, and those keys with values."""
    own = values.where(F.col("kind") == kind)
    sizes = own.groupBy(F.floor(F.log2("seen")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, total = 63, 0
    for row in sizes:
        total += row["count"]
        if total > FREQUENT:
            break
        least = row["power"]
    return 2**least, *_sorted_table(own.where(F.col("seen") >= F.lit(2**least)).select("key", "value"))


def _score(shared, unseen: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row of sums per document and a row per rarer word or gram in it, with how often it occurs there."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 33
        tables = {kind: (ppm.Lookup(keys), value) for kind, (keys, value) in shared.value.items()}
        for batch in batches:
            ids = batch.column("id")
            for start, chunk in _chunks(batch.column("text")):
                n = len(chunk)
                rows = place + np.arange(n)
                place += n
                sums, parts = {}, []
                words = [word_keys(t) for t in chunk]
                for kind, keys, sizes in ((WORD, np.concatenate(words), [len(w) for w in words]),
                                          (GRAM, ppm.grams(chunk), [len(t) + 1 for t in chunk])):
                    table, value = tables[kind]
                    at, known = table.found(keys)
                    owner = np.repeat(np.arange(n), sizes)
                    own = np.where(known, value[at] if len(value) else 0.0, 0.0)
                    sums[kind] = np.bincount(owner, own, n)
                    if kind == WORD:
                        tokens, hits = np.array(sizes), np.bincount(owner, known & (own > unseen), n).astype(np.int64)
                    rare = pd.DataFrame({"row": rows[owner[~known]], "key": keys[~known]}).value_counts(sort=False).reset_index()
                    parts.append((rare["row"], np.full(len(rare), kind), rare["key"], rare["count"]))
                parts.append((rows, np.full(n, DOCUMENT), rows, np.ones(n, np.int64)))
                row, kind, key, count = (np.concatenate(x).astype(np.int64) for x in zip(*parts))
                blank = len(row) - n
                own = [pa.concat_arrays([pa.nulls(blank, kind_), pa.array(x, kind_)]) for kind_, x in (
                    (ids.type, ids.slice(start, n)), (pa.int64(), tokens), (pa.int64(), hits),
                    (pa.float64(), sums[WORD]), (pa.float64(), sums[GRAM]))]
                yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(kind.astype(np.int32)), pa.array(key), pa.array(count), *own],
                                                 names=["row", "kind", "key", "n", "id", "tokens", "hits", "words", "grams"])
        tables.clear()
        release_memory()

    return score


def scored_documents(docs: DataFrame, training: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every row of `docs` after learning from those where the boolean column `training` is true.

    Returns `id`, `n_tokens` (words and one end), `n_known` (those that occur in training), `train_tokens`,
    `base_score` (log10 probability under word frequencies with one added to each count) and `score` (log10
    probability of the lower-cased text and its end under the byte model). Null texts count as empty. Without
    training rows all symbols are equally likely.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = docs.select("training", "text").mapInArrow(_count, "kind int, key long, training long, seen long")
    counts = checkpointed(counts.groupBy("kind", "key").agg(F.sum("training").alias("training"), F.sum("seen").alias("seen")))

    of_words = F.col("kind") == WORD
    tokens, distinct = counts.where(of_words & (F.col("training") > 0)).agg(F.coalesce(F.sum("training"), F.lit(0)), F.count("*")).first()
    unseen = -float(np.log10(tokens + distinct + 1))
    words = counts.where(of_words).select("kind", "key", (F.log10(F.col("training") + 1) + F.lit(unseen)).alias("value"), "seen")

    trie = counts.where(F.col("kind") == GRAM)
    symbols = F.lit((1 << 2 * ppm.BITS) - 1)
    pairs = _sorted_table(trie.where("training > 0").groupBy(F.col("key").bitwiseAND(symbols).alias("key"))
                          .agg(F.sum("training").alias("n")))  # at most the square of the alphabet
    branch = F.pmod(F.xxhash64(F.shiftright("key", ppm.BITS).bitwiseAND(symbols)), F.lit(1021))
    grams = trie.groupBy(branch.alias("branch")).applyInPandas(
        _branch_values(pairs), "kind int, key long, value double, seen long")
    values = checkpointed(words.unionByName(grams))

    least, frequent = {}, {}
    for kind in (WORD, GRAM):
        least[kind], *frequent[kind] = _frequent(values, kind)
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    parts = docs.select("id", "text").mapInArrow(
        _score(shared, unseen + 1e-9),
        f"row long, kind int, key long, n long, id {docs.schema['id'].dataType.simpleString()}, tokens long, hits long, words double, grams double")
    rare = values.where(F.col("seen") < F.when(of_words, F.lit(least[WORD])).otherwise(F.lit(least[GRAM]))).drop("seen")
    joined = parts.join(rare, ["kind", "key"], "left")

    def total(kind: int, own: str):
        return F.sum(F.coalesce(own, F.when(F.col("kind") == kind, F.col("n") * F.col("value")), F.lit(0.0)))

    known = F.when(of_words & (F.col("value") > unseen + 1e-9), F.col("n"))
    return joined.groupBy("row").agg(
        F.max("id").alias("id"), F.max("tokens").alias("n_tokens"), F.sum(F.coalesce("hits", known, F.lit(0))).alias("n_known"),
        total(WORD, "words").alias("base_score"), total(GRAM, "grams").alias("score"),
    ).select("id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per document: word and byte-model scores, learnt from the six sevenths of documents that aren't held out."""
    docs = read(spark, base, "documents", "doc_id", "text").withColumn("learn", remainder("doc_id", 7) != 2)
    scores = scored_documents(docs, "learn").withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", (remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
