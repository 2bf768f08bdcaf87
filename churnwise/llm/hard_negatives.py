"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are inner products. A search for the largest ones becomes a search for the nearest ones when each vector gets
one more component that lifts it onto a common sphere; queries get a zero there. A cover tree over the lifted vectors
bounds every score below a node from the angle between query and centre and the node's covering radius. The search
takes the node with the highest bound first, skips nodes whose scores all lie outside the wanted windows or behind
what was found, and computes the scores in leaves exactly.

Candidates are dealt into blocks of bounded size with a tree each, and the anchors stream past every block. The best
rows of all blocks are then ranked together, first for the positives, then for the negatives.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of components, eight each, that a task holds as one block.
BLOCK_BYTES = 64 << 20
#: Points from which a node is split, and children of a node.
LEAF, CHILDREN = 1024, 8
#: Share of the largest possible score by which bounds are widened for rounding.
SLACK = 1e-6


class CoverTree:
    """A tree over the rows of a matrix. A node's children are centres, found by always taking the point furthest from
    those before, so they lie further apart than the radius with which they cover the node. Radii are kept as cosines."""

    def __init__(self, points: np.ndarray):
        squares = np.einsum("ij,ij->i", points, points)
        self.radius = float(np.sqrt(squares.max()))
        lifted = np.c_[points, np.sqrt(np.maximum(0, squares.max() - squares))] / (self.radius or 1)
        self.order = np.arange(len(points))
        centres, self.cover, self.span, self.children = [0], [], [(0, len(points))], []
        while len(self.children) < len(centres):
            (start, end), centre = self.span[len(self.children)], centres[len(self.children)]
            rows = self.order[start:end]
            near = lifted[rows] @ lifted[centre]
            self.cover.append(float(min(1.0, near.min())))
            first = len(centres)
            if end - start > LEAF and near.min() < 1 - 1e-12:
                owner = np.zeros(len(rows), int)
                chosen = [centre]
                while len(chosen) < CHILDREN and near.min() < 1 - 1e-12:
                    chosen.append(int(rows[near.argmin()]))
                    to = lifted[rows] @ lifted[chosen[-1]]
                    owner[to > near] = len(chosen) - 1
                    near = np.maximum(near, to)
                self.order[start:end] = rows[np.argsort(owner, kind="stable")]
                bounds = start + np.r_[0, np.cumsum(np.bincount(owner, minlength=len(chosen)))]
                for c, a, b in zip(chosen, bounds.tolist(), bounds[1:].tolist()):
                    if b > a:
                        centres.append(c)
                        self.span.append((a, b))
            self.children.append((first, len(centres)))
        self.points = points[self.order]
        self.centres = lifted[centres, :-1]
        self.cover = np.array(self.cover)

    def bounds(self, query: np.ndarray, length: float, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest score that points of the nodes `first` to `last` can have."""
        most = length * self.radius
        to, cover = np.clip(self.centres[first:last] @ query / (length or 1), -1, 1), self.cover[first:last]
        along, across = to * cover, np.sqrt((1 - to * to) * np.maximum(0, 1 - cover * cover))
        low = np.where(to <= -cover, -1, along - across)
        high = np.where(to >= cover, 1, along + across)
        return (low - SLACK) * most, (high + SLACK) * most

    def search(self, query: np.ndarray, ids: np.ndarray, fits: np.ndarray, windows: np.ndarray,
               k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, both ends included, the ids and scores of the `k` best points among those that
        fit, equal scores by id. `ids` and `fits` are in the tree's order."""
        low, top = windows.T.astype(float)
        least = low.copy()  # what a point must reach to be among the best of a window
        names, scores = ids[:0], np.zeros(0)  # points found so far, best first
        begins = np.zeros(len(low), int)
        length = float(np.sqrt(query @ query))
        heap = [(-np.inf, -np.inf, 0)]
        while heap:
            highest, lowest, node = heapq.heappop(heap)
            open_ = (least <= np.minimum(-highest, top)) & (lowest <= top)
            if not open_.any():
                continue
            first, last = self.children[node]
            if first < last:
                lows, highs = self.bounds(query, length, first, last)
                for entry in zip((-highs).tolist(), lows.tolist(), range(first, last)):
                    heapq.heappush(heap, entry)
                continue
            start, end = self.span[node]
            more = self.points[start:end] @ query
            found = np.flatnonzero((more >= least[open_].min()) & (more <= top[open_].max()) & fits[start:end])
            if len(found):
                names, scores = np.r_[names, ids[start:end][found]], np.r_[scores, more[found]]
                order = np.lexsort((names, -scores))
                names, scores = names[order], scores[order]
                begins = np.searchsorted(-scores, -top)
                full = begins + k <= len(scores)
                least[full] = np.maximum(low[full], scores[begins[full] + k - 1])
        ends = np.minimum(begins + k, np.searchsorted(-scores, -low, "right"))
        return [(names[a:b], scores[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]


class Block:
    """The candidates of one block. Of rows that repeat an id, the one with the least label and vector counts."""

    def __init__(self, rows: pd.DataFrame):
        if rows["id"].duplicated().any():
            rows = rows.assign(parts=rows["vector"].map(tuple)).sort_values(["id", "label", "parts"]).drop_duplicates("id")
        self.tree = CoverTree(np.stack(rows["vector"].to_numpy()).astype(float))
        self.ids = rows["id"].to_numpy()[self.tree.order]
        self.labels, names = pd.factorize(rows["label"].to_numpy()[self.tree.order])
        self.label_codes = {name: n for n, name in enumerate(names)}

    def has_label(self, label: str) -> np.ndarray:
        return self.labels == self.label_codes.get(label, -1)


Found = Callable[[Block, pd.DataFrame], pd.DataFrame]


def _past_blocks(candidates: DataFrame, anchors: DataFrame, blocks: int, found: Found, schema: str) -> DataFrame:
    """What `found` gives for every block of candidates and the anchors, which pass it in batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[pd.DataFrame] = []
        block = None
        for batch in batches:
            is_anchor = batch["anchor"].to_numpy()
            if not is_anchor.all():
                rows.append(batch[~is_anchor])
            if is_anchor.any() and rows:
                block, rows = Block(pd.concat(rows)), []
            if is_anchor.any() and block is not None:
                yield found(block, batch[is_anchor])

    own = candidates.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    copies = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    both = own.withColumn("anchor", F.lit(False)).unionByName(copies.withColumn("anchor", F.lit(True)), allowMissingColumns=True)
    dealt = both.repartitionById(blocks, F.col("block")).sortWithinPartitions("anchor")
    return dealt.mapInPandas(run, schema)


def _positives(k: int) -> Found:
    def found(block: Block, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        for anchor, label, vector in zip(anchors["id"], anchors["label"], anchors["vector"]):
            fits = block.has_label(label) & (block.ids != anchor)
            if fits.any():
                [(ids, scores)] = block.tree.search(np.asarray(vector, float), block.ids, fits, np.array([[-np.inf, np.inf]]), k)
                out += [(anchor, i, s) for i, s in zip(ids.tolist(), scores.tolist())]
        return pd.DataFrame(out, columns=["id", "positive_id", "positive_score"])

    return found


def _negatives(k: int, band: tuple[int, int]) -> Found:
    def found(block: Block, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        for anchor, label, vector, *pairs in anchors[["id", "label", "vector", "positives", "scores"]].itertuples(index=False):
            pairs = [(p, int(score)) for p, score in zip(*pairs)]
            windows = np.array([(-(-band[0] * score // 100), band[1] * score // 100) for _, score in pairs])
            best = block.tree.search(np.asarray(vector, float), block.ids, ~block.has_label(label), windows, k)
            out += [(anchor, p, score, i, s) for (p, score), (ids, scores) in zip(pairs, best)
                    for i, s in zip(ids.tolist(), scores.tolist())]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return found


def _first(rows: DataFrame, keys: list[str], score: str, name: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, row_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90)) -> DataFrame:
    """`anchor_id`, `positive_id`, `rank`, `negative_id` and both scores, for the rows where `anchors` holds.

    Components become whole numbers, `scale` times their value rounded down, and a score is the inner product with the
    anchor. An anchor's positives are the other rows of its label with the highest scores. For each, the negatives are
    the best rows of other labels whose scores lie within `band`, in percent of the positive's score. Equal scores rank
    by ascending id. A positive without a negative in its band gives no row, so none below 0 does.

    Rows without an id, a label or a vector, or with a component that is null or not finite, take no part. Shorter
    vectors count as if filled up with zeros. Of rows that repeat an id, the one with the least label and vector counts.
    Scores are exact below 2^53. An empty table, or one without anchors, gives no rows.
    """
    part = F.col(vector)
    usable = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(part, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    valid = rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & part.isNotNull() & usable)
    valid = valid.select(F.col(row_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                         whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    n, width = valid.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    valid = valid.withColumn("vector", filled)
    blocks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n * 8 * width // BLOCK_BYTES))

    candidates = valid.drop("asks")
    asking = valid.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")
    found = _past_blocks(candidates, asking, blocks, _positives(positives), "id long, positive_id long, positive_score double")
    best = _first(found, ["id"], "positive_score", "positive_id", positives)
    best = best.groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("best"))
    best = best.select("id", F.col("best.positive_id").alias("positives"), F.col("best.positive_score").alias("scores"))
    found = _past_blocks(candidates, asking.join(best, "id"), blocks, _negatives(negatives, band),
                         "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
