"""Benchmark decontamination: find test questions and answers inside training text.

Every run of ten consecutive words of a benchmark item is a pattern of one
Aho-Corasick automaton; shorter items are one pattern as a whole. A document is
normalised to its lower-cased words and scanned once, whatever the number of
patterns, and each hit is mapped back to character offsets of the original text.

The automaton lives in every Python worker, so its size is checked: items are
dealt into blocks of at most `block_bytes` of text, each with an automaton and a
scan of its own, and later scans add to the hits of earlier ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import evaluated_once, read

#: Words are runs of ASCII letters and digits and of anything beyond ASCII.
ORIGINAL_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_FOLD = bytes(ord(c.lower()) if (c := chr(i)).isascii() and c.isalnum() else i if i > 127 else 32 for i in range(256))

HITS = "n_words long, hit_words array<int>, items array<string>"


def folded_words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased; a null has none."""
    return text.encode().translate(_FOLD).split() if text else []


def _line(words: list[bytes]) -> str:
    """Words between single spaces, one character for each byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


class ItemScanner:
    """The automaton over the word windows of benchmark items (id, text)."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.automaton = ahocorasick.Automaton()
        self.ids = [item for item, _ in items]
        self.owners: list[tuple[int, list[int]]] = []
        known: dict[str, int] = {}
        for n, (_, text) in enumerate(items):
            words = folded_words(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                part = words[i : i + window]
                at = known.setdefault(_line(part), len(self.owners))
                if at == len(self.owners):
                    self.owners.append((len(part), []))
                    self.automaton.add_word(_line(part), at)
                self.owners[at][1].append(n)
        if known:
            self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, indexes of the words inside occurring windows, and the items they belong to."""
        words = folded_words(text)
        if not words or not self.owners:
            return len(words), np.zeros(0, np.int32), set()
        line = _line(words)
        found = list(self.automaton.iter(line))
        if not found:
            return len(words), np.zeros(0, np.int32), set()
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        after = np.searchsorted(spaces, [end for end, _ in found])
        hit = np.zeros(len(words) + 1, np.int32)
        np.add.at(hit, after - [self.owners[at][0] for _, at in found], 1)
        np.add.at(hit, after, -1)
        items = {self.ids[n] for at in {at for _, at in found} for n in self.owners[at][1]}
        return len(words), np.flatnonzero(np.cumsum(hit[:-1]) > 0).astype(np.int32), items - {None}


def _scan_block(spark: SparkSession, items: list[tuple[str | None, str | None]], window: int):
    shared = spark.sparkContext.broadcast(items)

    @evaluated_once
    @F.pandas_udf(HITS)
    def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        scanner = ItemScanner(shared.value, window)
        for texts, hits, names in batches:
            rows = []
            for text, hit, name in zip(texts, hits, names):
                n, more, items = scanner.scan(text)
                rows.append((n, np.union1d(hit, more).astype(np.int32) if len(hit) else more, sorted({*name, *items})))
            yield pd.DataFrame(rows, columns=["n_words", "hit_words", "items"])

    return scan


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                         item_text: str = "text", window: int = 10, block_bytes: int = 32 << 20) -> DataFrame:
    """`docs` with a struct column `benchmark_hits`: `n_words`, `hit_words` (indexes of the words inside an
    occurring window) and `items` (their item ids as sorted strings).

    Null and empty texts have no words and no hits; null and empty items match nothing; equal items are all
    reported, repeated ids once; an item without an id marks words but isn't listed. An existing column
    `benchmark_hits` is replaced, all others are kept. An empty benchmark gives no hits.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    found = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hit_words"),
                     F.array().cast("array<string>").alias("items"))
    out = docs.withColumn("benchmark_hits", found)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else items
        scan = _scan_block(docs.sparkSession, [tuple(r) for r in part.collect()], window)
        out = out.withColumn("benchmark_hits", scan(text, "benchmark_hits.hit_words", "benchmark_hits.items"))
    return out


def hit_passages(text: str, hit_words: list[int]) -> list[tuple[int, int]]:
    """Start and end character in the original text of each unbroken run of hit words."""
    spans = [m.span() for m in ORIGINAL_WORD.finditer(text or "")]
    runs = np.split(np.asarray(hit_words, int), np.flatnonzero(np.diff(hit_words) > 1) + 1) if len(hit_words) else []
    return [(spans[run[0]][0], spans[run[-1]][1]) for run in runs]


def without_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` of `find_benchmark_items` with the passages that hold benchmark items cut from their texts."""

    @evaluated_once
    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        out = []
        for value, hit in zip(texts, hits):
            for start, end in reversed(hit_passages(value, hit) if len(hit) else []):
                value = value[:start] + value[end:]
            out.append(value)
        return pd.Series(out, dtype=object)

    dirty = F.size("benchmark_hits.hit_words") > 0
    return docs.withColumn(text, F.when(dirty, cut(F.when(dirty, F.col(text)), "benchmark_hits.hit_words"))
                           .otherwise(F.col(text)))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, how many lie inside benchmark passages, and a digest of the items found."""
    hits = find_benchmark_items(read(spark, base, "documents", "doc_id", "text"),
                                read(spark, base, "benchmark", "item_id", "text"))
    n_hit = F.size("benchmark_hits.hit_words").cast("long")
    return hits.select(
        "doc_id", "benchmark_hits.n_words", n_hit.alias("n_hit"),
        F.size("benchmark_hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_hits.items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
