"""Ranked lexical search: the documents that match a set of queries best, by exact whole-number scores.

Each task turns its documents into postings of the queries' terms and answers the queries term at a time, with an
accumulator for each document that has gained a score. Terms come rarest first. Once all terms that are left could
not lift a new document to the k-th best partial score, no accumulator is added any more; those that exist go on to
their exact scores. A task keeps the k best documents of each query, and the best of all tasks are ranked at the end.

Queries live in every task, so they are dealt into blocks of a checked size, each with a pass of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.decontamination import folded_words
from churnwise.llm.tables import read

#: Characters of text that a task turns into postings at a time.
CHUNK = 4 << 20


@dataclass
class Collection:
    """What scores depend on beside the document: documents with a term, terms of all of them, documents per term."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        """A term's weight in thousandths, higher for rarer terms."""
        n = 2 * self.documents + 2
        return np.array([math.floor(1000 * math.log(n / (2 * df + 1))) for df in self.holding.tolist()], np.int64)

    def lengths(self, n_terms: np.ndarray) -> np.ndarray:
        """A document's length norm: 100 at the mean length, half of it fixed."""
        return 50 + 50 * n_terms * self.documents // max(1, self.terms)


class Postings:
    """The postings of known terms in a run of texts, ordered by term and then by place of the text."""

    def __init__(self, texts: list[str | None], terms: dict[bytes, int]):
        words = [folded_words(t) for t in texts]
        self.n_terms = np.array([len(w) for w in words], np.int64)
        code, unknown = terms.get, len(terms)
        codes = np.fromiter((code(w, unknown) for ws in words for w in ws), np.int64, self.n_terms.sum())
        keys = codes * len(texts) + np.repeat(np.arange(len(texts)), self.n_terms)
        keys, self.times = np.unique(keys[codes < unknown], return_counts=True)
        self.term, self.text = np.divmod(keys, max(1, len(texts)))
        self.bounds = np.searchsorted(self.term, np.arange(len(terms) + 1))

    def impacts(self, collection: Collection) -> np.ndarray:
        """What each posting adds to the score of its text."""
        norm = collection.lengths(self.n_terms)[self.text]
        return collection.weights()[self.term] * (1_000_000_000 * self.times // (1000 * self.times + 20 * norm))


def partial_scores(terms: list[int], postings: Postings, impacts: np.ndarray, most: np.ndarray, k: int, least: int) -> np.ndarray:
    """The score of each text for the terms, given rarest first. Texts that can't reach the k best, or `least`, may have less.

    `most` is the largest impact of each term.
    """
    scores = np.zeros(len(postings.n_terms), np.int64)
    left = np.cumsum(most[terms][::-1])[::-1]
    adding = True
    for term, bound in zip(terms, left):
        if adding:
            kth = np.partition(scores, -k)[-k] if len(scores) >= k else 0
            adding = bound >= max(kth, least)  # a new text may still tie, and win by its id
        held = slice(postings.bounds[term], postings.bounds[term + 1])
        texts, gained = postings.text[held], impacts[held]
        if not adding:
            has = scores[texts] > 0
            texts, gained = texts[has], gained[has]
        scores[texts] += gained
    return scores


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows with a column `text` in runs of about `CHUNK` characters, across batches."""
    held, chars = [], 0
    for batch in batches:
        ends = (chars + batch["text"].str.len().fillna(0).cumsum()) // CHUNK
        for run, part in batch.groupby(ends.to_numpy(), sort=True):
            if run and held:
                yield pd.concat(held)
                held, chars = [], 0
            held.append(part)
            chars += int(part["text"].str.len().fillna(0).sum())
    if held:
        yield pd.concat(held)


def _measured(docs: DataFrame, terms: dict[bytes, int]) -> Collection:
    """Counts over all documents, with those per term for `terms` alone."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n_documents, n_terms, holding = 0, 0, np.zeros(len(shared.value), np.int64)
        for chunk in _chunks(batches):
            postings = Postings(chunk["text"].tolist(), shared.value)
            n_documents += int((postings.n_terms > 0).sum())
            n_terms += int(postings.n_terms.sum())
            holding += np.diff(postings.bounds)
        held = np.flatnonzero(holding)
        yield pd.DataFrame({"term": np.r_[-2, -1, held], "n": np.r_[n_documents, n_terms, holding[held]]})

    counts = dict(docs.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n")).collect())
    return Collection(counts.get(-2, 0), counts.get(-1, 0), np.array([counts.get(t, 0) for t in range(len(terms))], np.int64))


def _search_block(docs: DataFrame, queries: list[list[bytes]], k: int) -> DataFrame:
    """`query` (its place in the list), `id` and `score` of the best documents of each task."""
    terms = {term: n for n, term in enumerate(sorted({t for q in queries for t in q}))}
    collection = _measured(docs, terms)
    rarest_first = [sorted((terms[t] for t in q), key=lambda t: (collection.holding[t], t)) for q in queries]
    shared = docs.sparkSession.sparkContext.broadcast((terms, collection, rarest_first))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, collection, queries = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]  # scores and ids, best first
        for chunk in _chunks(batches):
            postings = Postings(chunk["text"].tolist(), terms)
            ids, impacts = chunk["id"].to_numpy(np.int64), postings.impacts(collection)
            most = np.array([impacts[a:b].max(initial=0) for a, b in zip(postings.bounds, postings.bounds[1:])], np.int64)
            for n, query in enumerate(queries):
                least = best[n][0][-1] if len(best[n][0]) == k else 1
                scores = partial_scores(query, postings, impacts, most, k, least) if query else impacts[:0]
                found = np.flatnonzero(scores >= least)
                if len(found):
                    scores, found = np.r_[best[n][0], scores[found]], np.r_[best[n][1], ids[found]]
                    order = np.lexsort((found, -scores))[:k]
                    best[n] = scores[order], found[order]
        for n, (scores, ids) in enumerate(best):
            if len(ids):
                yield pd.DataFrame({"query": n, "id": ids, "score": scores})

    return docs.where("id is not null").mapInPandas(search, "query int, id long, score long")


def best_matches(docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text",
                 query_id: str = "item_id", query_text: str = "text", block_bytes: int = 8 << 20) -> DataFrame:
    """`query_id`, `rank` (from 1), `doc_id` and `score` of the `k` best documents above 0 for each query.

    Words are runs of ASCII letters and digits and of anything beyond ASCII, with A-Z lower-cased. A query's terms
    count once each; equal scores rank by ascending document id, which is a whole number.

    Null and empty texts have no terms: such queries find nothing, such documents are never found. Queries that
    repeat an id, or have none, are one query with the terms of all. Documents without an id count as part of the
    collection but aren't returned; repeated documents are returned one by one. Empty tables give no rows.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    queries = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text"))
    spark, kind = docs.sparkSession, queries.schema["id"].dataType.simpleString()
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks, out = size // block_bytes + 1, None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block) if blocks > 1 else queries
        terms: dict[object, set[bytes]] = {}
        for name, words in part.collect():
            terms.setdefault(name, set()).update(folded_words(words))
        names = spark.createDataFrame(list(enumerate(terms)), f"query int, {query_id} {kind}")
        found = _search_block(docs, [sorted(t) for t in terms.values()], k).join(F.broadcast(names), "query")
        out = found if out is None else out.unionByName(found)
    best = Window.partitionBy(query_id).orderBy(F.desc("score"), "id")
    ranked = out.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(query_id, "rank", F.col("id").alias(doc_id), "score")


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """Per benchmark item the 50 documents that match it best, to look for copies and answers in other words."""
    return best_matches(read(spark, base, "documents", "doc_id", "text"), read(spark, base, "benchmark", "item_id", "text"))
