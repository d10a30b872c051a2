"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Blocks of anchors meet blocks of candidates, and every block of candidates
becomes a cover tree. One more component gives all its vectors the same length,
so that the distance to an anchor decides the inner product. A node knows how
far its rows reach from its centre, level by level; that bounds their scores.
The search opens the most promising node first, skips those outside the wanted
scores, computes exact scores in the leaves, and ends when no node left can do
better than what it has.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflex.llm.tables import kept
from gridflex.llm.whole_vectors import matrix

# Components in a block of candidates, and anchors in one.
CANDIDATES, ANCHORS = 1 << 20, 2_048

# How much less far the children of a node reach, how many there may be, and the rows each must have on average.
SHRINK, BALLS, LEAF = 1.2, 64, 16

# Beyond all scores.
ANY = 1 << 62

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


@dataclass
class Node:
    """A ball around a vector: either other balls, by their centres and reaches, or rows that lie side by side."""

    reach: float
    rows: np.ndarray
    children: range = range(0)
    centres: np.ndarray | None = None
    reaches: np.ndarray | None = None
    start: int = 0


class CoverTree:
    """The vectors of a block by nested balls. Their products are exact as floating-point numbers."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        length = (vectors**2).sum(axis=1)
        self.longest = length.max()
        points = np.column_stack([vectors, np.sqrt(self.longest - length)])
        self.nodes = [self.node(points, np.arange(len(ids)))]
        for node in self.nodes:
            self.split(node, points)
        leaves = [x for x in self.nodes if not x.children]
        for node, end in zip(leaves, np.cumsum([len(x.rows) for x in leaves])):
            node.start = int(end) - len(node.rows)
        order = np.concatenate([x.rows for x in leaves])
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]

    def apart(self, points: np.ndarray, centre: int) -> np.ndarray:
        """Distances from one of the points in the lengthened space, where all squared lengths are ``longest``."""
        return np.sqrt(np.maximum(0, 2 * (self.longest - points @ points[centre])))

    def node(self, points: np.ndarray, rows: np.ndarray) -> Node:
        return Node(float(self.apart(points[rows], 0).max()), rows)

    def split(self, node: Node, points: np.ndarray) -> None:
        """Cover the node's rows with smaller balls whose centres lie outside each other.

        A few balls must cover at least half of the rows; the rest forms one
        more. Rows that lie too far apart for that stay together.
        """
        own, free, groups = points[node.rows], np.ones(len(node.rows), dtype=bool), []
        while node.reach and free.any() and len(groups) < BALLS:
            centre = int(free.argmax())
            near = free & (self.apart(own, centre) <= node.reach / SHRINK)
            near[centre] = True
            groups.append(node.rows[near])
            free &= ~near
        if free.any():
            groups.append(node.rows[free])
        if 2 * free.sum() <= len(free) and 1 < len(groups) <= len(free) / LEAF:
            node.children = range(len(self.nodes), len(self.nodes) + len(groups))
            self.nodes += [self.node(points, rows) for rows in groups]
            node.centres = points[[rows[0] for rows in groups], :-1]
            node.reaches = np.array([self.nodes[x].reach for x in node.children])

    def best(self, wanted: np.ndarray, allowed: np.ndarray, k: int, low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
        """For every range from ``low`` to ``high``, rows and scores of its ``k`` best ``allowed`` rows; ties to smaller ids."""
        length, low = wanted @ wanted, low.copy()
        # Bounds are rounded; this much wider they hold for the exact scores too.
        spare = 1 + 1e-9 * (length + self.longest)
        found = [np.empty((2, 0)) for _ in low]
        queue = [(-np.inf, 0, -np.inf)]
        while queue and -queue[0][0] >= low.min():
            most, number, least = heapq.heappop(queue)
            node = self.nodes[number]
            if not ((-most >= low) & (least <= high)).any():
                continue
            if node.children:
                distance = np.sqrt(np.maximum(0, length + self.longest - 2 * (node.centres @ wanted)))
                most = (length + self.longest - np.maximum(0, distance - node.reaches) ** 2) / 2 + spare
                least = (length + self.longest - (distance + node.reaches) ** 2) / 2 - spare
                for i in np.flatnonzero((most >= low.min()) & (least <= high.max())):
                    heapq.heappush(queue, (-most[i], node.children[i], least[i]))
                continue
            rows = slice(node.start, node.start + len(node.rows))
            scores = self.vectors[rows] @ wanted
            near = np.flatnonzero((scores >= low.min()) & (scores <= high.max()) & allowed[rows])
            more = np.stack([near + node.start, scores[near]])
            for i in range(len(low)):
                inside = more[:, (more[1] >= low[i]) & (more[1] <= high[i])]
                if inside.size:
                    both = np.hstack([found[i], inside])
                    found[i] = both[:, np.lexsort((self.ids[both[0].astype(int)], -both[1]))[:k]]
                    if found[i].shape[1] == k:
                        low[i] = max(low[i], found[i][1, -1])
        return found


def _search(k: int, same: bool):
    """Finds the best rows of one block of candidates, of the anchor's label or of all others, for a block of anchors."""

    def found(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        rows = []
        if len(anchors) and len(candidates):
            vectors = matrix(candidates["point"]).astype(np.float64)
            tree = CoverTree(candidates["id"].to_numpy(), candidates["mark"].to_numpy(), vectors)
            wanted = matrix(anchors["vector"]).astype(np.float64)
            for vector, x in zip(wanted, anchors.select(["anchor_id", "label", "ranges"]).to_pylist()):
                allowed = ((tree.labels == x["label"]) == same) & (tree.ids != x["anchor_id"])
                low, high = (np.array([r[side] for r in x["ranges"]], dtype=np.float64) for side in ("low", "high"))
                for r, (places, scores) in zip(x["ranges"], tree.best(vector, allowed, k, low, high)):
                    ids = tree.ids[places.astype(int)].tolist()
                    rows += [(x["anchor_id"], r["positive_id"], r["high"], i, int(score)) for i, score in zip(ids, scores)]
        names = [x.split()[0] for x in FOUND.split(", ")]
        return pa.table([pa.array([row[i] for row in rows], pa.int64()) for i in range(len(names))], names)

    return found


def _best(anchors: DataFrame, candidates: DataFrame, k: int, same: bool) -> DataFrame:
    """The ``k`` best rows for every range of every anchor in all blocks of candidates, with their ``rank``."""
    size = candidates.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("size")).first()
    blocks = max(1, -(-size["n"] * (size["size"] or 0) // CANDIDATES))
    groups = max(1, -(-anchors.count() // ANCHORS))

    def dealt(df: DataFrame, key: str, vector: str, own: str, n: int, other: str, others: int) -> DataFrame:
        """Each row once for every block of the other side."""
        return df.withColumns({
            "size": F.size(vector), own: F.pmod(F.xxhash64(key), F.lit(n)).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.lit(others - 1))),
        }).groupBy("size", "anchor_block", "candidate_block")

    left = dealt(anchors, "anchor_id", "vector", "anchor_block", groups, "candidate_block", blocks)
    # Both sides come from one table; under new names a cogroup can tell their columns apart.
    named = candidates.toDF("id", "mark", "point")
    right = dealt(named, "id", "point", "candidate_block", blocks, "anchor_block", groups)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    found = left.cogroup(right).applyInArrow(_search(k, same), FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """Hard negatives for every row of ``vectors`` (``vec_id``, ``label``, ``vector`` of whole numbers) that is an anchor.

    An anchor's positives are its ``positives`` best other rows of the same
    label by inner product. For each of them, the result has the ``negatives``
    best rows of other labels that score no more than the positive, and at least
    ``least`` percent of it: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``. Ties go to the
    smaller id, and there are fewer rows if there are fewer vectors; below a
    score of 0 no row can fit. Rows without a label take no part. Only vectors of
    one length are compared, and of rows with the same id one counts.
    """
    known = vectors.where(F.col("label").isNotNull()).groupBy("vec_id")
    one = F.struct(F.col("label").cast("long").alias("label"), "vector")
    rows = kept(known.agg(F.min(one).alias("one")).select("vec_id", "one.*"))
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    every = F.struct(F.lit(None).cast("long").alias("positive_id"), F.lit(-ANY).alias("low"), F.lit(ANY).alias("high"))
    near = _best(anchors.withColumn("ranges", F.array(every)), rows, positives, same=True)
    # The smallest whole score of at least the given share.
    low = F.ceil(F.col("score") * least / F.lit(100).cast("decimal(3,0)")).cast("long").alias("low")
    ranges = near.groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("vec_id").alias("positive_id"), low, F.col("score").alias("high"))).alias("ranges")
    )
    windows = kept(anchors.join(ranges, "anchor_id"))
    return _best(windows, rows, negatives, same=False).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
