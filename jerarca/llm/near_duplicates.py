"""Near-duplicate documents by a multi-index search over MinHash signatures.

A signature has 50 symbols of 16 bits in 10 chunks of 5. Two signatures that differ
in at most 19 symbols differ in at most one symbol of some chunk. So each chunk is
looked up under five keys, each of which leaves out one symbol, and no such pair is
missed. Sets alike to 80 % differ in 10 symbols on average, and fail to share a key
about twice in a million pairs. Links are confirmed on the full sets of shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.llm.components import connected_components
from jerarca.llm.shingles import shingle_set, signature
from jerarca.llm.tables import read, saved

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
CHUNKS = 10
CHUNK_SYMBOLS = 5
#: Sets of a neighbourhood that are compared in one task meet in two blocks of about this size.
BLOCK_SETS = 1_000


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, signature`` of every text; without words, set_id is NULL."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, signatures = [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text or "", words)
                sizes.append(len(shingles))
                ids.append(_set_id(shingles) if len(shingles) else None)
                signatures.append(signature(shingles, CHUNKS * CHUNK_SYMBOLS) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(signatures, pa.list_(pa.int32()))], ["doc_id", "n_shingles", "set_id", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketched, "doc_id long, n_shingles long, set_id long, signature array<int>")


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _full_sets(docs: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """``set_id, shingles`` of each of ``classes``, from the text of its first document."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text or "", words) for text in batch.column(1).to_pylist()]
            # Where an id is repeated with other texts, only the right one counts.
            right = np.array([_set_id(found) == wanted for found, wanted
                              in zip(sets, batch.column(0).to_pylist(), strict=True)], bool)
            kept = pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([found.view(np.int64) for found in sets], pa.list_(pa.int64()))],
                ["set_id", "shingles"])
            yield kept.filter(pa.array(right))

    texts = docs.select(F.col("doc_id").cast("long").alias("first_id"), "text").join(classes, "first_id")
    return (texts.select("set_id", "text").mapInArrow(listed, "set_id long, shingles array<long>")
            .dropDuplicates(["set_id"]))


def index_keys(symbols: Column) -> Column:
    """The keys of a signature: for each chunk, the chunk without each of its symbols in turn."""
    keys = []
    for chunk in range(CHUNKS):
        places = range(chunk * CHUNK_SYMBOLS, (chunk + 1) * CHUNK_SYMBOLS)
        keys += [F.xxhash64(F.lit(left_out), *(symbols[i] for i in places if i != left_out)) for left_out in places]
    return F.array(*keys)


class Overlaps:
    """Finds which of its sets are similar to one of them, through an index of their shingles."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(found) for found in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owners = shingles[order], np.repeat(np.arange(len(sets)), self.sizes)[order]

    def similar(self, to: int) -> np.ndarray:
        first = np.searchsorted(self.shingles, self.sets[to], "left")
        number = np.searchsorted(self.shingles, self.sets[to], "right") - first
        places = np.arange(number.sum()) + np.repeat(first - np.cumsum(number) + number, number)
        common = np.bincount(self.owners[places], minlength=len(self.sets))
        together = self.sizes + self.sizes[to] - common
        return np.flatnonzero(100 * common >= SIMILAR_PERCENT * together)


def spanning_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets that chains of similar sets connect.

    One set after another outside the largest component so far is compared with
    all others. When only the largest is left, its members need no comparison
    among themselves, so a large group of copies takes few steps.
    """
    index, component = Overlaps(sets), np.arange(len(sets))
    sizes, asked, links = np.ones(len(sets), np.int64), np.zeros(len(sets), bool), []
    while True:
        waiting = np.flatnonzero(~asked & (component != sizes.argmax()))
        if not len(waiting):
            return links
        one = int(waiting[0])
        asked[one] = True
        found = index.similar(one)
        others, firsts = np.unique(component[found], return_index=True)
        for other, first in zip(others, found[firsts], strict=True):
            if other != component[one]:
                links.append((one, int(first)))
                component[component == other] = component[one]
                sizes[component[one]] += sizes[other]
                sizes[other] = 0


def link_sets(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, root`` of all linked sets, from the rows ``key, set_id`` of keys that sets share.

    Sets that chains of shared keys connect form a neighbourhood, within which all
    links are found. A large one is cut into blocks, and every two blocks meet in
    a task of bounded size. Tasks return only the links that connect, so no pair
    of similar sets becomes a row for its own sake.
    """
    least = buckets.groupBy("key").agg(F.min("set_id").alias("b"))
    mates = buckets.join(least, "key").select(F.col("set_id").alias("a"), "b").distinct()
    nearby = connected_components(mates).select(F.col("node").alias("set_id"), "root")
    blocks = nearby.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != F.col("own")) | (F.col("blocks") == 1))
    meeting = (nearby.join(blocks, "root").withColumn("own", own).withColumn("other", F.explode(others))
               .select("set_id", "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def linked(group: pa.Table) -> pa.Table:
        ids = group.column("set_id").to_numpy()
        links = spanning_links([np.asarray(found, np.int64) for found in group.column("shingles").to_numpy()])
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    links = meeting.join(sets, "set_id").groupBy("root", "i", "j").applyInArrow(linked, "a long, b long")
    return connected_components(links)


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when their sets of distinct shingles of ``words`` words
    overlap to 80 % or more; ``component_id`` is the least id that links lead to,
    and the document with that id is kept. A text with fewer words is one shingle.
    Texts that are NULL or hold no word are linked with nothing. Rows without an
    id are kept unless linked to a document with one. Repeated rows get equal
    results. Other columns are left out.
    """
    sketches = saved(sketch(docs, words), "sketches")
    classes = (sketches.where("set_id is not null").groupBy("set_id")
               .agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature")))
    keys = classes.where("first_id is not null").select("set_id", F.explode(index_keys(F.col("signature"))).alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("key")
    buckets = saved(keys.join(shared, "key"), "buckets")
    paired = classes.join(buckets.select("set_id").distinct(), "set_id")
    sets = saved(_full_sets(docs, paired, words), "sets")

    roots = link_sets(buckets, sets).withColumnRenamed("node", "set_id")
    placed = classes.join(roots, "set_id", "left").select(
        "set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    firsts = placed.groupBy("root").agg(F.min("first_id").alias("component"))
    components = placed.join(firsts, "root").select("set_id", "component")
    component = F.coalesce("component", "doc_id")
    return (sketches.join(components, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicates among all documents, on shingles of two words."""
    return near_duplicates(read(spark, base_dir, "documents"), words=2)
