"""Item jobs: revision history, revision counts and superseding-item chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jerarca.operators import items as IT
from jerarca.sources.tables import ITEM_COLUMNS, read_table


def item_history_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current items as revision 0 plus their enriched revisions."""
    return IT.history_view(read_table(spark, base_dir, "item_master"),
                           read_table(spark, base_dir, "item_historial"))


def item_revision_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each revision of an existing item completed with the item's other fields."""
    return IT.enrich_revisions(read_table(spark, base_dir, "item_master"),
                               read_table(spark, base_dir, "item_historial"))


def item_revision_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revisions per item with the first and last revision time."""
    return IT.revision_counts(read_table(spark, base_dir, "item_master"),
                              read_table(spark, base_dir, "item_historial"))


def item_root_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last item of each item's superseding chain, its depth and chain flags."""
    return IT.resolve_roots(read_table(spark, base_dir, "item_master"))


# ---------------------------------------------------------------- reference SQL

_REVISION_COLS = ", ".join(
    ["h.id_item", "h.id_corr_historial"]
    + [{"cod_item": "h.cod_item", "nomb_item": "h.nomb_item",
        "id_per_registra": "h.id_per_modifica AS id_per_registra",
        "sys_fech_registro": "h.sys_fech_registro", "verificado": "h.verificado",
        "tipo_bien_pat": "coalesce(h.tipo_bien_pat, i.tipo_bien_pat) AS tipo_bien_pat"}.get(c, f"i.{c}")
       for c in ITEM_COLUMNS if c != "id_item"])

ITEM_REVISION_ENRICHMENT_SQL = (
    f"SELECT {_REVISION_COLS} FROM item_historial h JOIN item_master i ON h.id_item = i.id_item")

ITEM_HISTORY_VIEW_SQL = (
    "SELECT id_item, 0 AS id_corr_historial, "
    + ", ".join(c for c in ITEM_COLUMNS if c != "id_item")
    + " FROM item_master\nUNION ALL\n" + ITEM_REVISION_ENRICHMENT_SQL)

ITEM_REVISION_COUNTS_SQL = """
SELECT i.id_item, count(h.id_item) AS revisions, min(h.sys_fech_registro) AS first_at,
       max(h.sys_fech_registro) AS last_at, max(h.id_corr_historial) AS max_corr
FROM item_master i LEFT JOIN item_historial h ON h.id_item = i.id_item
GROUP BY i.id_item
"""

ITEM_ROOT_RESOLUTION_SQL = """
WITH RECURSIVE walk(id_item, cur, depth, path, stop) AS (
  SELECT id_item, id_item, 0, [id_item], false FROM item_master
  UNION ALL
  SELECT w.id_item, m.id_item_sup, w.depth + 1, list_append(w.path, m.id_item_sup),
         list_contains(w.path, m.id_item_sup)
  FROM walk w JOIN item_master m ON m.id_item = w.cur
  JOIN item_master n ON n.id_item = m.id_item_sup
  WHERE NOT w.stop
),
last_step AS (
  SELECT id_item, arg_max(cur, depth) AS cur, max(depth) AS depth, bool_or(stop) AS cyclic
  FROM walk GROUP BY id_item
)
SELECT l.id_item, CASE WHEN l.cyclic THEN NULL ELSE l.cur END AS root_id,
       CAST(CASE WHEN l.cyclic THEN NULL ELSE l.depth END AS INTEGER) AS depth,
       CASE WHEN l.cyclic THEN false ELSE m.id_item_sup IS NOT NULL END AS broken,
       l.cyclic AS cyclic
FROM last_step l JOIN item_master m ON m.id_item = l.cur
"""
