"""Hard negatives for contrastive training: rows of another label that score almost as high as an anchor's positives.

Rows are searched for the largest inner products with cover trees. Vectors get one more component that brings all of them
to the same length, so that a larger inner product with an anchor means a smaller angle. A tree's nodes cover their rows
within an angle that about halves from level to level; the angle between anchor and node, less or more that of the node,
bounds the products of all rows below. The search goes to the best node first, leaves out nodes wholly outside the wanted
window of scores, checks leaves exactly, and stops once no open node can beat what it has. Rows that do not cluster stay
together in one leaf, where a single product with all of them costs least.

Rows are dealt evenly into blocks of bounded size, each with trees of its own, and anchors likewise; every block of anchors
meets every block of rows once, and each such meeting hands on only its best few rows. One pass finds the anchors' positives
and with them the windows, a second one the negatives.

Defined cases: rows with a null label or vector, or a component that is null or not finite, take no part. Vectors are
compared with those of their own length only. Rows that share an id never meet each other. Fewer rows than asked for are
returned where there are no more. Components are scaled and rounded down, so scores are whole numbers and ties are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.operators.shared import materialize

BLOCK_ROWS = 8_192
BLOCK_ANCHORS = 8_192
LEAF_ROWS = 64
SLACK = 1e-7  # of the largest possible product, for rounding


class CoverTree:
    """Cover tree over the rows of a matrix of whole numbers; ``ids`` ascend and decide ties."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray):
        self.rows, self.ids = rows, ids
        squares = np.einsum("ij,ij->i", rows, rows)
        self.length = float(np.sqrt(squares.max())) or 1.0
        self.points = np.column_stack([rows, np.sqrt(np.maximum(self.length**2 - squares, 0))]) / self.length
        self.centres, self.angles, self.members, self.children = [], [], [], []
        self._add(np.arange(len(rows)))
        work = [0]
        while work:
            node = work.pop()
            for part in self._split(node):
                self.children[node].append(self._add(part))
            work.extend(self.children[node])
        self.centres, self.angles = np.array(self.centres), np.array(self.angles)

    def _angle(self, members: np.ndarray, centre: int) -> np.ndarray:
        return np.arccos(np.clip(self.points[members] @ self.points[centre], -1, 1))

    def _add(self, members: np.ndarray) -> int:
        self.centres.append(self.points[members[0]])
        self.angles.append(self._angle(members, members[0]).max())
        self.members.append(members)
        self.children.append([])
        return len(self.members) - 1

    def _split(self, node: int) -> list[np.ndarray]:
        """The node's rows by centres that cover them within half its angle; none if that takes too many centres."""
        rest, parts, most = self.members[node], [], len(self.members[node]) // LEAF_ROWS
        while len(rest) and most > 1:
            near = self._angle(rest, rest[0]) <= self.angles[node] / 2
            near[0] = True
            parts.append(rest[near])
            rest = rest[~near]
            if len(parts) > most:
                return []
        return parts if len(parts) > 1 else []

    def bounds(self, anchor: np.ndarray, nodes: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest product that rows below each node can have with the anchor."""
        size = float(np.sqrt(anchor @ anchor))
        away = np.arccos(np.clip(self.centres[nodes][:, :-1] @ anchor / (size or 1.0), -1, 1))
        reach, slack = size * self.length, SLACK * size * self.length + 0.5
        return (reach * np.cos(np.minimum(away + self.angles[nodes], np.pi)) - slack,
                reach * np.cos(np.maximum(away - self.angles[nodes], 0)) + slack)

    def best(self, anchor: np.ndarray, wanted: np.ndarray, count: int, low: float = -np.inf, high: float = np.inf,
             seen: dict | None = None) -> list[tuple[int, int]]:
        """The first ``count`` wanted rows with scores from ``low`` to ``high``, as (-score, id) in order.

        ``seen`` keeps the scores of leaves for further windows of the same anchor.
        """
        seen = {} if seen is None else seen
        found: list[tuple[int, int]] = []
        least, most = self.bounds(anchor, [0])
        queue = [(-min(most[0], high), 0)] if most[0] >= low and least[0] <= high else []
        while queue and (len(found) < count or -queue[0][0] >= -found[-1][0]):
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                least, most = self.bounds(anchor, children)
                for k in np.flatnonzero((most >= low) & (least <= high)):
                    heapq.heappush(queue, (-min(most[k], high), children[k]))
                continue
            members = self.members[node]
            if node not in seen:
                seen[node] = self.rows[members] @ anchor
            scores = seen[node]
            inside = np.flatnonzero((scores >= low) & (scores <= high) & wanted[members])
            if len(inside) > count:
                inside = inside[scores[inside] >= np.partition(scores[inside], -count)[-count]]
            first = inside[np.argsort(-scores[inside], kind="stable")[:count]]
            found = sorted(found + [(-int(scores[i]), int(self.ids[members[i]])) for i in first])[:count]
        return found


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, with components as whole numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))


def _meet(anchors: DataFrame, rows: DataFrame, search, result: str) -> DataFrame:
    """Give ``search`` every block of rows with every block of anchors whose vectors are as long."""
    blocks = -(-rows.count() // BLOCK_ROWS) or 1
    groups = -(-anchors.count() // BLOCK_ANCHORS) or 1
    size = F.size("vector").alias("size")
    dealt = rows.select("*", size, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    asked = anchors.select("*", size, F.pmod(F.xxhash64("anchor"), F.lit(groups)).cast("int").alias("group"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.sort_values("vec_id", ignore_index=True)
        found = search(left, right, np.stack(right["vector"])) if len(left) and len(right) else []
        return pd.DataFrame(found, columns=[c.split()[0] for c in result.split(", ")])

    keys = ["size", "block", "group"]
    return asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(meet, result)


def _find_positives(count: int):
    def search(anchors: pd.DataFrame, rows: pd.DataFrame, vectors: np.ndarray) -> Iterator[tuple]:
        ids = rows["vec_id"].to_numpy()
        for label, asked in anchors.groupby("label"):
            same = np.flatnonzero(rows["label"].to_numpy() == label)
            if len(same):
                tree = CoverTree(vectors[same], ids[same])
                for anchor, own, vector in zip(asked["anchor"], asked["vec_id"], asked["vector"]):
                    for score, other in tree.best(vector, tree.ids != own, count):
                        yield anchor, other, -score
    return lambda *parts: list(search(*parts))


def _find_negatives(count: int, low: int, high: int):
    def search(anchors: pd.DataFrame, rows: pd.DataFrame, vectors: np.ndarray) -> Iterator[tuple]:
        tree = CoverTree(vectors, rows["vec_id"].to_numpy())
        labels = rows["label"].to_numpy()
        for anchor, own, label, vector, positives in zip(*(anchors[c] for c in (
                "anchor", "vec_id", "label", "vector", "positives"))):
            wanted, seen = (labels != label) & (tree.ids != own), {}
            for positive in positives:
                score = int(positive["positive_score"])
                window = -(-low * score // 100), high * score // 100
                for negative, other in tree.best(vector, wanted, count, *window, seen):
                    yield anchor, positive["positive_id"], score, other, -negative
    return lambda *parts: list(search(*parts))


def _first(rows: DataFrame, keys: list[str], score: str, row_id: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   scale: int = 256) -> DataFrame:
    """For each anchor and positive the first rows of other labels that score ``low`` to ``high`` percent of the positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. Anchors are the rows whose id is divisible by ``every``; an
    anchor's positives are its best rows of the same label. Higher scores come first, ties by smaller id.
    """
    rows = materialize(whole_vectors(vectors, scale))
    anchors = materialize(rows.filter(F.col("vec_id") % every == 0).withColumn("anchor", F.monotonically_increasing_id()))
    near = _meet(anchors, rows, _find_positives(positives), "anchor long, positive_id long, positive_score long")
    near = _first(near, ["anchor"], "positive_score", "positive_id", positives)
    asked = materialize(anchors.join(near.groupBy("anchor").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "anchor"))
    hard = _meet(asked, rows, _find_negatives(negatives, low, high),
                 "anchor long, positive_id long, positive_score long, negative_id long, negative_score long")
    hard = _first(hard, ["anchor", "positive_id"], "negative_score", "negative_id", negatives)
    return hard.join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
