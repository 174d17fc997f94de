"""Shards by a hierarchical weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.llm.tables import number_within, read, text_or_empty

#: region -> rack -> shard -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

SHARDS = 16
SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2


def even_tree(shards: int, per_rack: int = SHARDS_PER_RACK,
              per_region: int = RACKS_PER_REGION) -> Tree:
    """A tree of equal shards, filled in order of their numbers."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // per_rack
        region = tree.setdefault(f"region{rack // per_region}", {})
        region.setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def grown(tree: Tree, shard: int) -> Tree:
    """The tree with one more shard, in a region of its own, so that keys move only into it."""
    return {**tree, f"region of {shard}": {f"rack of {shard}": {shard: 1.0}}}


def _draw(key: Column, path: str, weight: float) -> Column:
    """An exponential waiting time with rate ``weight``, drawn from a hash of key and path."""
    unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11) + 0.5) / float(1 << 53)
    return -F.ln(unit) / F.lit(float(weight))


def _least(key: Column, above: str, weights: Mapping[str, float]) -> Column:
    """The child with the least draw, which each child is in proportion to its weight."""
    draws = [F.struct(_draw(key, f"{above}/{child}", weight).alias("draw"), F.lit(child).alias("child"))
             for child, weight in weights.items() if weight > 0]
    return F.array_min(F.array(*draws))["child"]


def _below(parent: Column, choices: Mapping[str, Column]) -> Column:
    """The choice made under the ``parent`` that a key has reached; the others are not drawn."""
    return F.coalesce(*(F.when(parent == name, choice) for name, choice in choices.items()))


def place(rows: DataFrame, key: str, tree: Tree) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` to ``rows`` by a descent of the tree.

    A key draws among the regions, then among the racks of its region, then among
    the shards of its rack. A child's weight is the sum of the weights beneath it,
    and a draw depends on nothing but the key and the child's path. So a changed
    weight moves keys only into or out of the subtrees that hold it. Shards of weight
    0 or less get no keys; NULL is a key like any other.
    """
    racks = {region: {rack: sum(max(weight, 0) for weight in shards.values()) for rack, shards in below.items()}
             for region, below in tree.items()}
    regions = {region: sum(below.values()) for region, below in racks.items() if sum(below.values()) > 0}
    if not regions:
        raise ValueError("the tree holds no shard with a weight above 0")
    in_region = {region: _least(F.col(key), region, racks[region]) for region in regions}
    in_rack = {f"{region}/{rack}": _least(F.col(key), f"{region}/{rack}", {str(n): w for n, w in shards.items()})
               for region in regions for rack, shards in tree[region].items() if racks[region][rack] > 0}
    return (rows.withColumn("region", _least(F.col(key), "", regions))
            .withColumn("rack", _below(F.col("region"), in_region))
            .withColumn("shard", _below(F.concat_ws("/", "region", "rack"), in_rack).cast("int")))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give each document a shard and a slot in it, and its shard after one more is added.

    Only ``doc_id`` and the number of shards decide, so rows with the same id
    stay together. ``slot`` runs from 0 without gaps in each shard. ``size`` is
    the text's bytes plus 1 and ``text_crc32`` its checksum; a NULL text counts
    as empty. Other columns of the input are left out.
    """
    text, tree = text_or_empty(), even_tree(shards)
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    after = place(sized, "doc_id", grown(tree, shards)).withColumnRenamed("shard", "grown_shard")
    placed = place(after, "doc_id", tree).drop("region", "rack")
    return number_within(placed, "shard", "slot", "shards").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards."""
    return shard_documents(read(spark, base_dir, "documents"))
