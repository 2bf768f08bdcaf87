"""URL filters as a sort-merge range join.

A rule names a host, with all its subdomains, and a path prefix. With the labels of a
host reversed, a domain and its subdomains are one interval of keys. URLs are sorted by
that key within their partition, rules are sorted too, and one sweep over both keeps a
stack of the nested domains whose intervals are open. No URL is shuffled, so a host with
a large share of all pages needs no special care.

Rules are sent to every task, so they come in blocks of at most `block_rules`; each block
is one more sweep, which improves on the rule found so far.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.llm.tables import others, read

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LETTERS = "abcdefghijklmnopqrstuvwxyz"

#: Rules for the crawled pages: host, path prefix and what to do with pages they fit.
PAGE_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block"))


def host_key(host: str) -> str:
    """Labels in reversed order, each closed by a dot, so that a domain is a prefix of its subdomains."""
    return ".".join(reversed(host.split("."))) + "."


class RuleSweep:
    """The open intervals while keys arrive in ascending order."""

    def __init__(self, rules: list[tuple[str, str, str]]):
        domains: dict[str, dict[str, tuple[str, str, str]]] = defaultdict(dict)
        for host, path, verdict in sorted(rules, reverse=True):  # of equal rules the first verdict stays
            domains[host_key(host)][path] = (host, path, verdict)
        self.domains = [(key, sorted({*map(len, paths)}, reverse=True), paths) for key, paths in sorted(domains.items())]
        self.next, self.stack = 0, []

    def fitting(self, key: str, path: str) -> tuple[int, str, str] | None:
        """Length, rule and verdict of the longest rule that fits, or None. Of equally long ones, the closer host wins."""
        while self.next < len(self.domains) and self.domains[self.next][0] <= key:
            domain = self.domains[self.next]
            while self.stack and not domain[0].startswith(self.stack[-1][0]):
                self.stack.pop()
            self.stack.append(domain)
            self.next += 1
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()
        best = None
        for _, lengths, paths in reversed(self.stack):
            rule = next((paths[path[:n]] for n in lengths if n <= len(path) and path[:n] in paths), None)
            if rule and (best is None or len(rule[0]) + len(rule[1]) > best[0]):
                best = (len(rule[0]) + len(rule[1]), rule[0] + rule[1], rule[2])
        return best


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """`pages` with `host` (A-Z lower-cased) and `path`; both are empty for null and for anything without `://`."""
    plain = F.coalesce(F.col(url), F.lit(""))
    return pages.withColumns({"host": F.translate(F.regexp_extract(plain, URL, 1), LETTERS.upper(), LETTERS),
                              "path": F.regexp_extract(plain, URL, 2)})


def judged_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
                block_rules: int = 500_000) -> DataFrame:
    """`pages` with `host`, `path`, `rule` (host and path prefix of the longest rule that fits, or null) and `verdict`.

    `rules` has the columns host, path and verdict; rows with a null are ignored. Pages without a fitting rule
    get the `default` verdict. Existing columns of these names are replaced.
    """
    # The caller's columns travel in one struct, so no name of theirs can meet one of the sweep's.
    kept = others(pages.columns, ("host", "path", "rule", "verdict"))
    found = with_url_parts(pages.select(F.struct(*pages.columns).alias("page"), F.col(url).alias("url"))).drop("url")
    labels = F.split("host", r"\.")
    found = found.withColumns({"_key": F.concat(F.array_join(F.reverse(labels), "."), F.lit(".")),
                               "_length": F.lit(0), "rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    rules = rules.select("host", "path", "verdict").dropna()
    blocks = rules.count() // block_rules + 1
    found = found.sortWithinPartitions("_key")
    for block in range(blocks):
        part = rules.where(F.pmod(F.xxhash64("host", "path"), F.lit(blocks)) == block) if blocks > 1 else rules
        shared = pages.sparkSession.sparkContext.broadcast([tuple(r) for r in part.collect()])
        found = found.mapInArrow(_sweep(shared), T.StructType([T.StructField(f.name, f.dataType) for f in found.schema]))
    return found.select(*[F.col("page")[c].alias(c) for c in kept], "host", "path", "rule", "verdict")


def _sweep(shared):
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = RuleSweep(shared.value)
        for batch in batches:
            rows = [batch.column(c).to_pylist() for c in ("_key", "path", "_length", "rule", "verdict")]
            new = [best if (best := own.fitting(key, path)) and best[0] > length else (length, rule, verdict)
                   for key, path, length, rule, verdict in zip(*rows)]
            columns = dict(zip(batch.schema.names, batch.columns))
            for i, (name, kind) in enumerate((("_length", pa.int32()), ("rule", pa.string()), ("verdict", pa.string()))):
                columns[name] = pa.array([r[i] for r in new], kind)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return sweep


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Per page: host, path, the rule that decides and the verdict."""
    rules = spark.createDataFrame(list(PAGE_RULES), "host string, path string, verdict string")
    return judged_urls(read(spark, base, "pages", "page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
