"""Item revisions and superseding-item chains.

The history view stacks current items (revision 0) on their enriched
revisions. Chains of superseding items are followed with pointer jumping:
every round doubles the distance each unresolved item has covered, so a chain
of length L resolves in about log2(L) distributed joins, and only unresolved
items take part in later rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jerarca.runtime import reliable_checkpoint
from jerarca.sources.tables import ITEM_COLUMNS

# Revision fields that replace the item's own: the revision's code, name,
# editor, time and verification flag; the type falls back to the item's.
_FROM_REVISION = {"cod_item": "cod_item", "nomb_item": "nomb_item",
                  "id_per_registra": "id_per_modifica", "sys_fech_registro": "sys_fech_registro",
                  "verificado": "verificado"}


def enrich_revisions(items: DataFrame, history: DataFrame) -> DataFrame:
    """Full item rows for each revision of an existing item (orphans drop out)."""
    h = history.alias("h")
    i = items.alias("i")
    joined = h.join(i, F.col("h.id_item") == F.col("i.id_item"), "inner")
    cols = []
    for c in ITEM_COLUMNS:
        if c == "id_item":
            cols.append(F.col("h.id_item").alias(c))
            cols.append(F.col("h.id_corr_historial").alias("id_corr_historial"))
        elif c in _FROM_REVISION:
            cols.append(F.col(f"h.{_FROM_REVISION[c]}").alias(c))
        elif c == "tipo_bien_pat":
            cols.append(F.coalesce(F.col("h.tipo_bien_pat"), F.col("i.tipo_bien_pat")).alias(c))
        else:
            cols.append(F.col(f"i.{c}").alias(c))
    return joined.select(*cols)


def history_view(items: DataFrame, history: DataFrame) -> DataFrame:
    """Current items as revision 0 stacked on their enriched revisions."""
    current = items.select("id_item", F.lit(0).cast("int").alias("id_corr_historial"),
                           *[c for c in ITEM_COLUMNS if c != "id_item"])
    return current.unionByName(enrich_revisions(items, history))


def revision_counts(items: DataFrame, history: DataFrame) -> DataFrame:
    """Per item: revisions, first and last revision time and highest revision number."""
    per_item = history.groupBy("id_item").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.min("sys_fech_registro").alias("first_at"),
        F.max("sys_fech_registro").alias("last_at"),
        F.max("id_corr_historial").alias("max_corr"))
    return (items.select("id_item").join(per_item, "id_item", "left")
            .select("id_item", F.coalesce("revisions", F.lit(0)).cast("long").alias("revisions"),
                    "first_at", "last_at", "max_corr"))


def resolve_roots(items: DataFrame) -> DataFrame:
    """Follow ``id_item -> id_item_sup`` links to the last item of each chain.

    Returns id_item, root_id, depth, broken (the chain ends at a link to a
    missing item) and cyclic (the chain revisits an item; root and depth NULL).
    """
    links = items.select("id_item", "id_item_sup")
    known = links.select(F.col("id_item").alias("_known"), F.lit(True).alias("_exists"))
    # Most items have no link; they are settled without a join.
    linked = links.where(F.col("id_item_sup").isNotNull())
    start = reliable_checkpoint(
        linked.join(known, linked["id_item_sup"] == known["_known"], "left")
        .select("id_item", "id_item_sup", F.coalesce("_exists", F.lit(False)).alias("_exists")))
    ends = links.where(F.col("id_item_sup").isNull()).select("id_item", F.lit(False).alias("broken"))
    missing = start.where(~F.col("_exists")).select("id_item", F.lit(True).alias("broken"))
    resolved = ends.unionByName(missing).select(
        "id_item", F.col("id_item").alias("root_id"), F.lit(0).alias("depth"), "broken")
    frontier = start.where(F.col("_exists")).select(
        "id_item", F.col("id_item_sup").alias("_ptr"), F.lit(1).alias("_dist"))
    while not frontier.isEmpty():
        r = resolved.select(F.col("id_item").alias("_r_id"), F.col("root_id").alias("_r_root"),
                            F.col("depth").alias("_r_depth"), F.col("broken").alias("_r_broken"))
        # Inner join: the frontier shrinks every round, so adaptive execution can
        # broadcast it and stream the resolved table instead of shuffling it.
        hits = frontier.join(r, frontier["_ptr"] == r["_r_id"], "inner")
        newly = hits.select(
            "id_item", F.col("_r_root").alias("root_id"),
            (F.col("_dist") + F.col("_r_depth")).alias("depth"), F.col("_r_broken").alias("broken"))
        newly = reliable_checkpoint(newly)
        if newly.isEmpty():
            break  # a chain that ends has an item one step from a settled one: the rest are cycles
        pending = frontier.join(newly.select(F.col("id_item").alias("_done")),
                                frontier["id_item"] == F.col("_done"), "left_anti")
        nxt = frontier.select(F.col("id_item").alias("_n_id"), F.col("_ptr").alias("_n_ptr"),
                              F.col("_dist").alias("_n_dist"))
        jumped = (pending.join(nxt, pending["_ptr"] == nxt["_n_id"], "inner")
                  .select("id_item", F.col("_n_ptr").alias("_ptr"),
                          (F.col("_dist") + F.col("_n_dist")).alias("_dist")))
        frontier = reliable_checkpoint(jumped)
        # Each piece is checkpointed, so the union's lineage stays one level deep.
        resolved = resolved.unionByName(newly)
    out = resolved.select("id_item", "root_id", F.col("depth").cast("int").alias("depth"), "broken",
                          F.lit(False).alias("cyclic"))
    cyclic = frontier.select("id_item", F.lit(None).cast("long").alias("root_id"),
                             F.lit(None).cast("int").alias("depth"),
                             F.lit(False).alias("broken"),
                             F.lit(True).alias("cyclic"))
    return out.unionByName(cyclic)
