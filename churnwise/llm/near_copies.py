"""Near copies: an exact Jaccard self-join of documents on their five-word shingles.

Two documents link when they share 75 % of the shingles of both together. Finding all
documents that share at least T shingles with a given one is a T-occurrence search over
inverted lists: short lists are merged by counting, the long ones are only probed by binary
search for what the merge brought up often enough (DivideSkip).

The search runs on groups of documents that can link at all, found exactly and without
pairs of documents:

1. equal sets count once;
2. of each set, a sample by hash order is compared across the corpus; whoever has too few
   shingles in common with others there cannot reach T, which settles most documents;
3. among the rest, two documents that link must share one of their rarest shingles, so
   hanging every holder of such a shingle on its smallest holder joins all that can link.

A group is searched in blocks of bounded size, each pair of blocks once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.components import components
from churnwise.llm.tables import evaluated_once, read, windows
from churnwise.operators.quantiles import checkpointed

WORDS = 5
#: Shingles of one group in a block, of which a task searches two together, and sets whose ids may be sent to every task.
BLOCK, BROADCAST = 1 << 19, 1_000_000
#: Documents whose shingles a worker holds at a time.
ROWS = 256
#: Share of its shingles, rounded up, by which a set's sample exceeds the least one that could prove anything.
#: Rounded down, a set of three would show one shingle, where a set of four that links to it looks for two.
SURPLUS = 4


def least_overlap(size):
    """What a set of `size` must share, at least, with any other to link."""
    return (3 * size + 3) // 4


#: The same of a column `n`.
LEAST_OVERLAP = "(3 * n + 3) div 4"


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit codes; all words together if there are fewer than five."""
    words = text.encode().lower().split() if text else []
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(windows(codes, min(WORDS, len(words))).view(np.int64)) if words else np.zeros(0, np.int64)


def _shingled(docs: DataFrame, part: str) -> DataFrame:
    """`id`, `n` (shingles), `set` (a digest of all of them) and `codes`: none, the sample by hash order, or all."""

    @evaluated_once
    @F.pandas_udf("n long, set binary, codes array<long>")
    def shingle(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in (batch[i : i + ROWS] for batch in batches for i in range(0, len(batch), ROWS)):
            rows = []
            for codes in map(shingles, texts):
                n = len(codes)
                size = {"none": 0, "sample": n - least_overlap(n) + 1 - (-n // SURPLUS), "all": n}[part]
                rows.append((n, xxhash.xxh3_128_digest(codes.tobytes()), codes[:size]))
            yield pd.DataFrame(rows, columns=["n", "set", "codes"])

    return docs.select("id", shingle("text").alias("s")).select("id", "s.*")


class OverlapSearch:
    """T-occurrence search over the inverted lists of a block of sets, joining those that link."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        codes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(codes, kind="stable")
        codes, self.owners = codes[order], owners[order]
        first = np.r_[True, codes[1:] != codes[:-1]]
        starts = np.flatnonzero(first)[np.cumsum(first) - 1]
        #: Lists one after another, each in the order of its documents, so one binary search finds a document in any list.
        self.entries = starts * len(sets) + self.owners
        #: For each shingle of each set: where its list starts, and the set's own place in it.
        self.start, self.place = np.empty_like(order), np.empty_like(order)
        self.start[order], self.place[order] = starts, np.arange(len(order))
        self.group = np.arange(len(sets))

    def links(self, a: int, b: int, overlap: int) -> bool:
        return 100 * overlap >= 75 * (self.sizes[a] + self.sizes[b] - overlap)

    def join(self, a: int, b: int) -> None:
        low, high = sorted((self.group[a], self.group[b]))
        self.group[self.group == high] = low

    def search(self, query: int) -> None:
        """Join the query with every earlier set that it links to, unless they are joined already."""
        own = slice(self.ends[query] - self.sizes[query], self.ends[query])
        start, length = self.start[own], self.place[own] - self.start[own]  # of the lists up to the query
        needed = int(least_overlap(self.sizes[query]))
        if np.count_nonzero(length) < needed:
            return
        order = np.argsort(length, kind="stable")
        order = order[np.searchsorted(length[order], 1) :]
        start, length = start[order], length[order]
        first = int(self.owners[start[0]])  # most copies link to the first of their kind, which spares the search among the others
        if self.links(query, first, len(np.intersect1d(self.sets[query], self.sets[first], assume_unique=True))):
            self.join(query, first)
        long = needed // len(self.sets).bit_length()  # a probe costs more than an entry to merge, the more so the longer the lists
        short = len(start) - long
        ends = np.cumsum(length[:short])
        merged = self.owners[np.arange(ends[-1]) + np.repeat(start[:short] - ends + length[:short], length[:short])]
        overlap = np.bincount(merged)
        overlap[self.group[: len(overlap)] == self.group[query]] = 0
        docs = np.flatnonzero(overlap >= needed - long)
        if not len(docs):
            return
        probes = start[short:, None] * len(self.sets) + docs
        overlap = overlap[docs] + (self.entries[np.searchsorted(self.entries, probes) % len(self.entries)] == probes).sum(axis=0)
        for doc in docs[self.links(query, docs, overlap)]:
            if self.group[doc] != self.group[query]:
                self.join(query, doc)


def _search_block(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("id", kind="stable")
    search = OverlapSearch(block["codes"].tolist())
    for query in range(1, len(block)):
        search.search(query)
    ids = block["id"].to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[search.group]})


def small(rows: DataFrame) -> DataFrame:
    """`rows`, to be sent to every task if there are few; a join with more is left to shuffle."""
    return F.broadcast(rows) if rows.count() <= BROADCAST else rows


def _can_link(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """`id` of the documents, but for `copies` of equal sets, that may reach the overlap they need with another one."""
    sets = _shingled(docs, "sample").where("n > 0").join(small(copies), ["id", "set"], "left_anti")
    needed = F.size("codes") - (F.col("n") - F.expr(LEAST_OVERLAP))
    held = sets.select("id", needed.alias("needed"), F.explode("codes").alias("code"))
    shared = held.withColumn("holders", F.count("*").over(Window.partitionBy("code"))).where("holders > 1")
    return shared.groupBy("id", "needed").count().where("count >= needed").select("id").distinct()


def _groups(sets: DataFrame) -> DataFrame:
    """`id` and `component`: documents joined through the rarest shingles that a link cannot do without."""
    held = sets.select("id", "n", F.explode("codes").alias("code"))
    shared = held.withColumn("holders", F.count("*").over(Window.partitionBy("code"))).where("holders > 1")
    rare = shared.groupBy("id", "n").agg(F.sort_array(F.collect_set(F.struct("holders", "code"))).alias("codes"))
    spare = F.size("codes") - F.expr(LEAST_OVERLAP).cast("int") + 1
    rare = rare.where(spare > 0).select("id", F.explode(F.slice("codes", F.lit(1), spare)).alias("c")).select("id", "c.code")
    rare = checkpointed(rare)
    first = rare.groupBy("code").agg(F.min("id").alias("b"))
    return components(rare.join(first, "code").select(F.col("id").alias("a"), "b"))


def near_copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`id`, `n_shingles` and `component_id` (the smallest id in reach through links, its own included) per row.

    Null texts and texts without words have no shingles and link with nothing. Equal texts always link. Rows that
    repeat an id count as one document that has the links of all of them. An empty table gives no rows.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    digests = checkpointed(_shingled(docs, "none").drop("codes"))
    firsts = digests.where("n > 0").groupBy("set").agg(F.min("id").alias("first"))

    copies = digests.join(firsts, "set").where("id <> first").select("id", "set").distinct()
    may = checkpointed(_can_link(docs, copies))
    sets = checkpointed(_shingled(docs.join(small(may), "id", "left_semi"), "all").drop("set"))
    groups = _groups(sets)
    groups = groups.unionByName(groups.select(F.col("component").alias("id"), "component").distinct())

    blocks = F.ceil(F.sum("n") / BLOCK).alias("blocks")
    members = groups.join(sets.select("id", "n").join(groups, "id").groupBy("component").agg(blocks), "component")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: (other != own) | (F.col("blocks") == 1))
    pairs = F.transform(others, lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    placed = sets.join(members.select("component", "id", pairs.alias("pairs")), "id")
    placed = placed.select("component", "id", "codes", F.explode("pairs").alias("pair"))
    links = placed.groupBy("component", "pair").applyInPandas(_search_block, "a long, b long")

    found = components(links)
    named = digests.join(firsts, "set", "left").join(found.withColumnRenamed("id", "first"), "first", "left")
    return named.select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"))


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its number of distinct shingles and the smallest document in its group of near copies."""
    return near_copy_groups(read(spark, base, "documents", "doc_id", "text")).withColumnRenamed("id", "doc_id")
