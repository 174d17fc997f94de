"""Nearest vectors by inner product with vantage-point trees, one tree per shard of rows."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jerarca.llm.tables import read

NEIGHBOURS = 20
QUERY_EVERY = 20
SHARD_ROWS = 20_000
QUERY_ROWS = 4_000
LEAF_ROWS = 128
#: Divides the distance within which a subtree must be searched; 1 searches exactly.
RELAXATION = 1.0
_ROUNDING = 1e-9


class Node(NamedTuple):
    """Rows split at ``radius`` from a vantage row: the nearer half inside, the others outside."""
    vantage: int
    radius: float
    inside: Node | np.ndarray
    outside: Node | np.ndarray


@dataclass
class VantageTree:
    """Searches the largest inner products as the least distances.

    A further coordinate lifts every vector onto a sphere of radius ``norm``, on
    which distances fall as inner products with a query rise, so the triangle
    inequality holds and can rule out subtrees.
    """
    ids: np.ndarray
    vectors: np.ndarray
    norm: float
    lifted: np.ndarray = field(init=False)
    root: Node | np.ndarray = field(init=False)

    def __post_init__(self):
        squares = np.einsum("nd,nd->n", self.vectors, self.vectors)
        self.lifted = np.sqrt(np.maximum(self.norm ** 2 - squares, 0))
        self.root = self._split(np.arange(len(self.ids)))

    def _split(self, rows: np.ndarray) -> Node | np.ndarray:
        if len(rows) <= LEAF_ROWS:
            return rows
        vantage, others = rows[0], rows[1:]
        product = self.vectors[others] @ self.vectors[vantage] + self.lifted[others] * self.lifted[vantage]
        distance = np.sqrt(np.maximum(2 * self.norm ** 2 - 2 * product, 0))
        half = len(others) // 2
        order = np.argpartition(distance, half)
        return Node(int(vantage), float(distance[order[half]]),
                    self._split(others[order[:half]]), self._split(others[order[half:]]))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int,
               relaxation: float = RELAXATION) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of each query's ``k`` nearest, other than itself; id -1 fills up."""
        everyone = np.arange(len(queries))
        reach = np.einsum("qd,qd->q", queries, queries) + self.norm ** 2
        bound = np.full(len(queries), -np.inf)

        def nothing() -> _Found:
            return _Found(np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf))

        def offer(found: _Found, rows: np.ndarray, asked: np.ndarray) -> np.ndarray:
            scores = np.einsum("qd,nd->qn", queries[asked], self.vectors[rows])
            own = query_ids[asked][:, None] == self.ids[rows]
            found.merge(asked, self.ids[rows], np.where(own, -np.inf, scores))
            return scores

        def visit(found: _Found, node: Node | np.ndarray, asked: np.ndarray, once: bool) -> None:
            """Search below ``node``: all that may hold a nearer row or, ``once``, the nearer half."""
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                offer(found, node, asked)
                return
            product = offer(found, np.array([node.vantage]), asked)[:, 0]
            gap = np.sqrt(np.maximum(reach[asked] - 2 * product, 0)) - node.radius
            if once:
                visit(found, node.inside, asked[gap <= 0], once)
                visit(found, node.outside, asked[gap > 0], once)
                return
            for child, beyond in ((node.inside, gap), (node.outside, -gap)):
                least = np.maximum(found.scores[asked, -1], bound[asked])
                farthest = np.sqrt(np.maximum(reach[asked] - 2 * least, 0)) + _ROUNDING * self.norm
                visit(found, child, asked[beyond * relaxation <= farthest], once)

        first = nothing()
        visit(first, self.root, everyone, True)
        bound = first.scores[:, -1]  # from here on, only rows at least as near count
        found = nothing()
        visit(found, self.root, everyone, False)
        return found.ids, found.scores


class _Found(NamedTuple):
    """The nearest so far of each query, in order."""
    ids: np.ndarray
    scores: np.ndarray

    def merge(self, asked: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        better = (scores >= self.scores[asked, -1:]) & (scores > -np.inf)
        some = better.any(1)
        if not some.any():
            return
        asked, k = asked[some], self.ids.shape[1]
        all_scores = np.hstack([self.scores[asked], scores[some]])
        all_ids = np.hstack([self.ids[asked], np.broadcast_to(ids, (len(asked), len(ids)))])
        order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        self.scores[asked] = np.take_along_axis(all_scores, order, 1)
        self.ids[asked] = np.take_along_axis(all_ids, order, 1)


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten().to_numpy()
    return flat.reshape(len(table), -1).astype(np.float64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS,
            relaxation: float = RELAXATION) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``. Result: ``query_id, rank, vec_id,
    score``, ties in order of ``vec_id``. Rows without an id, and vectors that are
    NULL, empty, all zero or hold a NULL or a number that isn't finite, take no
    part. A query meets only vectors of its own length and not its own id. Every
    shard of rows meets every block of queries in a task of bounded size.
    """
    rows, asked = _usable(vectors), _usable(queries)
    number, norm = rows.agg(F.count(F.lit(1)), F.max(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x * x))).first()
    shards, blocks = max(1, -(-number // SHARD_ROWS)), max(1, -(-asked.count() // QUERY_ROWS))
    norm = float(norm or 0) ** 0.5
    keys = ["shard", "block", "size"]
    spread = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = rows.withColumn("shard", spread(shards)).withColumn("block", every(blocks))
    right = asked.withColumn("block", spread(blocks)).withColumn("shard", every(shards))

    def search(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        if not len(mine) or not len(theirs):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        tree = VantageTree(mine.column("vec_id").to_numpy(), _matrix(mine), norm)
        query_ids = theirs.column("vec_id").to_numpy()
        ids, scores = tree.search(query_ids, _matrix(theirs), k, relaxation)
        full = scores > -np.inf
        return pa.table({"query_id": np.repeat(query_ids, full.sum(1)), "vec_id": ids[full],
                         "score": scores[full]})

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    by_query = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _usable(table: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
                   & F.exists("vector", lambda x: x != 0))
            .withColumn("size", F.size("vector")))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose id is divisible by 20."""
    rows = read(spark, base_dir, "embeddings")
    return nearest(rows, rows.where(F.col("vec_id") % QUERY_EVERY == 0))
