"""Ranked lexical search with tries of documents and branch and bound.

Documents keep only the terms that some item asks for, the most frequent first, so
that vectors with the same beginning share a path of a trie. Every node knows the
largest term frequencies and the least length weight below it. Both bound the score
of any document there, so a branch ends where no item can gain from it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jerarca.llm.tables import read, saved, slices, text_or_empty

BEST = 10
#: Documents of one trie, and of a leaf whose documents are scored together.
SHARD_DOCUMENTS, LEAF_DOCUMENTS = 4_000, 32
#: Items searched together.
BLOCK_ITEMS = 1_000
_UNIT = 1_000_000_000
#: Turns every ASCII byte other than a digit or letter into a space, and A-Z into a-z.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Stands among a text's terms for all of them, as no term is empty.
_ALL = b""


def _terms(rows: DataFrame, key: str) -> DataFrame:
    """``key, part, n, term, tf``: the distinct terms of each text, and one empty term with ``tf = n``.

    ``n`` counts all terms of the text; ``part`` tells rows with the same key apart.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [Counter(text.translate(_TERM_BYTES).split()) for text in batch.column("text").to_pylist()]
            for own in found:
                own[_ALL] = own.total()
            sizes = np.array([len(own) if own[_ALL] else 0 for own in found])
            places = pa.array(np.repeat(np.arange(len(found)), sizes))
            full = [own for own in found if own[_ALL]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(places), batch.column("part").take(places),
                 pa.array(np.repeat([own[_ALL] for own in found], sizes), pa.int64()),
                 pa.array([term for own in full for term in own], pa.binary()),
                 pa.array([tf for own in full for tf in own.values()], pa.int64())],
                [key, "part", "n", "term", "tf"])

    return rows.select(F.col(key).cast("long").alias(key), F.monotonically_increasing_id().alias("part"),
                       text_or_empty().cast("binary").alias("text")).mapInArrow(
        counted, f"{key} long, part long, n long, term binary, tf long")


class Items(NamedTuple):
    """Items laid end to end: where each one starts, and its term numbers and their weights."""
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def totals(self, asked: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Weighted sums of ``values`` (a row per term) over the terms of each item ``asked``."""
        sizes = np.diff(self.starts)[asked]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.starts[asked] - ends + sizes, sizes)
        weighted = values[self.terms[places]] * self.weights[places][:, None]
        return np.add.reduceat(weighted, ends - sizes, axis=0)


class Node(NamedTuple):
    """Documents ``first`` to ``last`` of the sorted ones, which share a path, and what bounds them."""
    first: int
    last: int
    terms: np.ndarray
    most: np.ndarray
    least_m: int
    children: list[Node]


class DocumentTrie:
    """Documents sorted by their terms, most frequent first, and the trie over their shared beginnings."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]]):
        """``vectors`` has the ascending term numbers and the term frequencies of each document."""
        paths = [terms.astype(">u4").tobytes() for terms, _ in vectors]
        order = sorted(range(len(ids)), key=paths.__getitem__)
        self.ids, self.m = ids[order], m[order]
        self.vectors = [vectors[i] for i in order]
        self.root = self._grown()

    def _shared(self, a: int) -> int:
        """How many first terms documents ``a`` and ``a + 1`` have in common."""
        one, other = self.vectors[a][0], self.vectors[a + 1][0]
        size = min(len(one), len(other))
        differ = np.flatnonzero(one[:size] != other[:size])
        return int(differ[0]) if len(differ) else size

    def _grown(self) -> Node:
        """The root. Leaves are runs of documents; a node closes where fewer terms are shared."""
        open_nodes: list[tuple[int, list[Node]]] = []  # shared terms, and children so far
        for first in range(0, len(self.ids), LEAF_DOCUMENTS):
            last = min(first + LEAF_DOCUMENTS, len(self.ids))
            node = self._node([], first, last)
            depth = self._shared(last - 1) if last < len(self.ids) else -1
            while open_nodes and open_nodes[-1][0] > depth:
                node = self._node([*open_nodes.pop()[1], node], first, last)
            if open_nodes and open_nodes[-1][0] == depth:
                open_nodes[-1][1].append(node)
            else:
                open_nodes.append((depth, [node]))
        return open_nodes[0][1][0]

    def _node(self, children: list[Node], first: int, last: int) -> Node:
        if children:
            first, last = children[0].first, children[-1].last
            vectors = [(child.terms, child.most) for child in children]
        else:
            vectors = self.vectors[first:last]
        terms, places = np.unique(np.concatenate([terms for terms, _ in vectors]), return_inverse=True)
        most = np.zeros(len(terms), np.int64)
        np.maximum.at(most, places, np.concatenate([tf for _, tf in vectors]))
        return Node(first, last, terms, most, int(self.m[first:last].min()), children)

    def search(self, items: Items, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of each item's ``k`` best documents; a score of 0 stands for none."""
        size = len(items.starts) - 1
        best_ids, best = np.full((size, k), np.iinfo(np.int64).max), np.zeros((size, k), np.int64)
        values = np.zeros((1 + max(items.terms.max(), self.root.terms[-1]), LEAF_DOCUMENTS), np.int64)
        stack = [(self.root, np.arange(size))]
        while stack:
            node, asked = stack.pop()
            bound = values[:, :1]
            bound[node.terms, 0] = node.most * _UNIT // (1000 * node.most + 8 * node.least_m)
            reach = items.totals(asked, bound)[:, 0]
            bound[node.terms] = 0
            asked = asked[(reach > 0) & (reach >= best[asked, -1])]
            if not len(asked):
                continue
            if node.children:
                stack.extend((child, asked) for child in reversed(node.children))
                continue
            for i, (terms, tf) in enumerate(self.vectors[node.first:node.last]):
                values[terms, i] = tf * _UNIT // (1000 * tf + 8 * self.m[node.first + i])
            scores = items.totals(asked, values[:, :node.last - node.first])
            values[node.terms] = 0
            better = (scores > 0) & (scores >= best[asked, -1:])
            asked, scores = asked[better.any(1)], scores[better.any(1)]
            all_scores = np.hstack([best[asked], scores])
            all_ids = np.hstack([best_ids[asked], np.broadcast_to(self.ids[node.first:node.last], scores.shape)])
            order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            best[asked] = np.take_along_axis(all_scores, order, 1)
            best_ids[asked] = np.take_along_axis(all_ids, order, 1)
        return best_ids, best


def _trie(postings: pa.Table, documents: int, total: int) -> DocumentTrie:
    """The trie of documents given as one row per document and term."""
    part, number, tf, n, ids = (postings.column(name).to_numpy() for name in ("part", "number", "tf", "n", "doc_id"))
    order = np.lexsort((number, part))
    starts = np.flatnonzero(np.diff(part[order], prepend=-1))
    vectors = zip(np.split(number[order], starts[1:]), np.split(tf[order], starts[1:]), strict=True)
    firsts = order[starts]
    return DocumentTrie(ids[firsts], 25 + 75 * n[firsts] * documents // total, list(vectors))


def search_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII digits and letters and all characters beyond ASCII; only
    A-Z are lower-cased. With N documents that hold a term and L terms in all of them,
    a term in df documents weighs w = floor(1000 ln((2N + 2) / (2df + 1))). A document
    of n terms has m = 25 + 75nN div L, and a term that it holds tf times adds
    w (10^9 tf div (1000 tf + 8m)), once for each time that the item has it.

    Equal scores go by ascending ``doc_id``. Rows with the same id count as documents,
    or items, of their own. Texts that are NULL or without a term, rows without an id
    and documents that score 0 don't appear. Other columns are left out.
    """
    spark = docs.sparkSession
    items, docs = items.where("item_id is not null"), docs.where("doc_id is not null")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    asked = saved(_terms(items, "item_id").withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks))),
                  "item_terms")
    found = _terms(docs, "doc_id")
    counts = saved(found.join(asked.select("term").distinct(), "term").groupBy("term")
                   .agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total")), "term_counts")
    whole = counts.where(F.col("term") == F.lit(_ALL)).first()
    if whole is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    documents, total = whole["df"], whole["total"]

    weight = F.floor(1000 * F.log((2 * documents + 2) / (2 * F.col("df") + 1))).cast("long")
    by_frequency = Window.partitionBy("block").orderBy(F.col("df").desc(), "term")
    wanted = saved(asked.where(F.col("term") != F.lit(_ALL)).select("block", "term").distinct().join(counts, "term")
                   .select("block", "term", weight.alias("weight"),
                           (F.row_number().over(by_frequency) - 1).alias("number")), "wanted_terms")
    shards = -(-documents // SHARD_DOCUMENTS)
    queries = (asked.join(wanted, ["block", "term"]).groupBy("block", "item_id", F.col("part").alias("item"))
               .agg(F.collect_list(F.struct("number", (F.col("tf") * F.col("weight")).alias("weight"))).alias("terms"))
               .select("block", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "item_id", "item",
                       F.col("terms.number").alias("numbers"), F.col("terms.weight").alias("weights")))
    postings = (found.join(wanted.select("block", "term", "number"), "term")
                .select("block", F.pmod(F.xxhash64("doc_id", "n"), F.lit(shards)).cast("int").alias("shard"),
                        "doc_id", "part", "n", "number", "tf"))

    def search(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        names, found = ["item_id", "item", "doc_id", "score"], [np.empty(0, np.int64)] * 4
        if len(mine) and len(theirs):
            numbers, weights = (theirs.column(name).combine_chunks() for name in ("numbers", "weights"))
            items = Items(numbers.offsets.to_numpy(), numbers.values.to_numpy(), weights.values.to_numpy())
            ids, scores = _trie(mine, documents, total).search(items, k)
            full = scores > 0
            found = [*(np.repeat(theirs.column(name).to_numpy(), full.sum(1)) for name in names[:2]),
                     ids[full], scores[full]]
        return pa.table(dict(zip(names, found, strict=True)))

    near = (postings.groupBy("block", "shard").cogroup(queries.groupBy("block", "shard"))
            .applyInArrow(search, "item_id long, item long, doc_id long, score long"))
    best_first = Window.partitionBy("item_id", "item").orderBy(F.col("score").desc(), "doc_id")
    return (near.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, to look for leaked passages."""
    return search_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
