"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.quantiles import checkpointed


def _to_smallest(links: DataFrame, seen_from: DataFrame, *keep: DataFrame) -> DataFrame:
    """Replace each link's lower end by the smallest node that its upper or shared end knows."""
    joined = links.join(seen_from, "a").select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
    for other in keep:
        joined = joined.unionByName(other)
    return joined.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """`id` and `component`, the smallest id in reach, for every node of `links` (a, b) but the smallest themselves.

    Alternates two steps that hang nodes on ever smaller neighbours until every component is a star. The number of
    links never grows, so a node with very many neighbours costs no more than its links, and the joins on it can be
    split. Each round is written to the checkpoint folder. No links give no rows.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = checkpointed(links), None
    while True:
        state = links.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b") % (1 << 31)), F.lit(0))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        links = _to_smallest(both.where("b > a"), least)
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = checkpointed(_to_smallest(links, least, least.withColumnRenamed("least", "b")))
