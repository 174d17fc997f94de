"""Hard negatives for contrastive training, found with packed R-trees.

A hard negative looks much like its anchor but has another label: its score lies in
a window below that of one of the anchor's positives. Each shard of rows is packed
into an R-tree once. The bounding box of a node gives an interval of inner products
for every coordinate of an anchor, and their sums bound all scores below the node.
"""

from __future__ import annotations

import heapq
import pickle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jerarca.llm.tables import saved

POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these shares of the positive's, in hundredths.
WINDOW = (30, 90)
SHARD_ROWS, BLOCK_ANCHORS = 10_000, 2_000
LEAF_ROWS, NODE_CHILDREN = 64, 16
#: Steps of one unit into which components are cut before they are multiplied.
STEPS = 256
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class Level(NamedTuple):
    """Bounding boxes of one level of the tree; node i holds children 16i to 16i + 15 of the level below."""
    low: np.ndarray
    high: np.ndarray


class PackedTree:
    """An R-tree packed by sorting rows into tiles, one coordinate after another."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.concatenate(self._tiles(np.arange(len(ids)), vectors, np.argsort(-np.ptp(vectors, axis=0))))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(ids), LEAF_ROWS)
        self.levels = [Level(np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts))]
        while len(self.levels[-1].low) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), NODE_CHILDREN)
            self.levels.append(Level(np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def _tiles(self, rows: np.ndarray, vectors: np.ndarray, axes: np.ndarray) -> list[np.ndarray]:
        """``rows`` in runs of whole leaves: slabs along the first axis, each tiled along the others."""
        leaves = -(-len(rows) // LEAF_ROWS)
        if leaves == 1 or not len(axes):
            return [rows]
        slabs = int(np.ceil(leaves ** (1 / len(axes))))
        size = -(-leaves // slabs) * LEAF_ROWS
        rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
        return [tile for start in range(0, len(rows), size)
                for tile in self._tiles(rows[start:start + size], vectors, axes[1:])]

    def search(self, anchor: int, label: int, vector: np.ndarray, same_label: bool, windows: np.ndarray,
               k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (least, most) the ids and scores of its ``k`` best rows, best first.

        Only rows of the anchor's label count, or only those of others, and never the
        anchor. A queue yields the node with the highest possible score first. Nodes
        wholly outside all windows, or strictly below the k-th score found, are left.
        """
        positive, negative = np.maximum(vector, 0), np.minimum(vector, 0)
        least, most = windows[:, 0].copy(), windows[:, 1]
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
        queue: list[tuple[int, int, int]] = []

        def offer(level: int, first: int, last: int) -> None:
            low, high = (side[first:last] for side in self.levels[level])
            lowest, highest = low @ positive + high @ negative, high @ positive + low @ negative
            useful = ((highest[:, None] >= least) & (lowest[:, None] <= most)).any(1)
            for i in np.flatnonzero(useful):
                heapq.heappush(queue, (-int(highest[i]), level, first + int(i)))

        offer(len(self.levels) - 1, 0, 1)
        while queue and -queue[0][0] >= least.min():
            _, level, node = heapq.heappop(queue)
            if level:
                offer(level - 1, node * NODE_CHILDREN, (node + 1) * NODE_CHILDREN)
                continue
            rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            scores = self.vectors[rows] @ vector
            counts = ((self.labels[rows] == label) == same_label) & (self.ids[rows] != anchor)
            for i in np.flatnonzero((scores.max() >= least) & (scores.min() <= most)):
                fit = counts & (scores >= least[i]) & (scores <= most[i])
                if fit.any():
                    ids, best = np.append(found[i][0], self.ids[rows][fit]), np.append(found[i][1], scores[fit])
                    order = np.lexsort((ids, -best))[:k]
                    found[i] = ids[order], best[order]
                    if len(order) == k:
                        least[i] = best[order[-1]]
        return found


def _usable(rows: DataFrame) -> DataFrame:
    """``id, label, vector``, with components cut to whole steps; rows that take no part are left out."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
                       & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                    F.transform(vector, lambda x: F.floor(x * STEPS).cast("long")).alias("vector")))


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _shard_trees(rows: DataFrame, shards: int) -> DataFrame:
    """One packed tree for each shard of rows with vectors of equal length: ``size, shard, tree``."""
    def packed(shard: pa.Table) -> pa.Table:
        shard = shard.take(pa.array(np.unique(shard.column("id").to_numpy(), return_index=True)[1]))
        tree = PackedTree(shard.column("id").to_numpy(), shard.column("label").to_numpy(), _matrix(shard))
        return pa.table({"size": shard.column("size")[:1], "shard": shard.column("shard")[:1],
                         "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    return (rows.withColumn("size", F.size("vector"))
            .withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
            .groupBy("size", "shard").applyInArrow(packed, "size int, shard int, tree binary"))


def _best(trees: DataFrame, shards: int, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows in each window of each anchor, over all ``shards``.

    ``anchors`` has ``id, label, vector`` and ``windows``, an array of (positive, score,
    least, most) whose first two fields are handed on.
    """
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    asked = (anchors.withColumn("size", F.size("vector"))
             .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", every(shards)))
    copies = trees.withColumn("block", every(blocks))
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]

    def search(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        out: list[np.ndarray] = [np.empty((0, len(names)), np.int64)]
        if len(mine) and len(theirs):
            tree = pickle.loads(mine.column("tree")[0].as_py())
            ids, labels = theirs.column("id").to_pylist(), theirs.column("label").to_pylist()
            for anchor, label, vector, windows in zip(ids, labels, _matrix(theirs),
                                                      theirs.column("windows").to_pylist(), strict=True):
                limits = np.array([(w["least"], w["most"]) for w in windows])
                found = tree.search(anchor, label, vector, same_label, limits, k)
                out += [np.column_stack([np.tile([anchor, w["positive"], w["score"]], (len(own), 1)), own, scores])
                        for w, (own, scores) in zip(windows, found, strict=True)]
        return pa.table(dict(zip(names, np.concatenate(out).T, strict=True)))

    keys = ["size", "shard", "block"]
    found = copies.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, ", ".join(f"{name} long" for name in names))
    best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within the window.

    Both tables have ``vec_id``, ``embedding`` and ``label``. Components become
    floor(256 x), and a score is the whole inner product with the anchor. An anchor's
    positives are its ``positives`` best rows of the same label. Of the rows with other
    labels whose score lies between the given hundredths of the positive's, the best
    ``negatives`` are returned as ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``. Equal scores go by ascending id.

    Rows without an id or label, and vectors that are NULL, empty or hold a NULL or a
    number that isn't finite, take no part. Vectors meet only those of their own
    length. Of rows with the same id one counts. Scores must fit in 64 bits.
    """
    usable = _usable(rows)
    shards = max(1, -(-usable.count() // SHARD_ROWS))
    trees = saved(_shard_trees(usable, shards), "shard_trees")
    asked = _usable(anchors).dropDuplicates(["id"])
    everything = F.struct(F.lit(0).cast("long").alias("positive"), F.lit(0).cast("long").alias("score"),
                          F.lit(int(_LEAST)).alias("least"), F.lit(int(_MOST)).alias("most"))
    alike = _best(trees, shards, asked.withColumn("windows", F.array(everything)), True, positives)
    low, high = window
    # Whole bounds of 100 n >= low p and 100 n <= high p; ``div`` cuts towards zero.
    share = lambda part, up: F.expr(f"({part} * score - pmod({part} * score, 100L)) div 100L"
                                    + (f" + if(pmod({part} * score, 100L) > 0, 1L, 0L)" if up else ""))
    windows = (alike.withColumns({"least": share(low, True), "most": share(high, False)}).where("least <= most")
               .groupBy(F.col("anchor_id").alias("id"))
               .agg(F.collect_list(F.struct(F.col("id").alias("positive"), "score", "least", "most")).alias("windows")))
    found = _best(trees, shards, asked.join(saved(windows, "positives"), "id"), False, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
