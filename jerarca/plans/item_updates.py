"""Jobs that bring the item table up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.operators.hierarchy import assign_family_by_prefix
from jerarca.operators.item_sync import catalog_names, reactivate_items, sync_items
from jerarca.operators.lookup import resolve_codes
from jerarca.plans.activation import ITEM_ACTIVATION_SQL
from jerarca.plans.catalog import CATALOG_CLEAN_SQL
from jerarca.runtime import run_dir, write_table
from jerarca.sources.tables import read_catalog, read_table


def catalog_item_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the catalog's new items, take over changed names and keep the old ones as revisions.

    Writes the new item table, and the revision table with the replaced names added.
    """
    out, revisions = run_dir(spark, "catalog_item_sync"), read_table(spark, base_dir, "item_historial")
    names = write_table(catalog_names(read_catalog(spark, base_dir)), f"{out}/catalog_names")
    synced = sync_items(read_table(spark, base_dir, "item_master"), names, revisions)
    synced = write_table(assign_family_by_prefix(synced, read_table(spark, base_dir, "item_familia")), f"{out}/item")
    replaced = synced.where("status = 'renamed'").select(
        "id_item", F.col("revision").alias("id_corr_historial"), "cod_item", F.col("replaced_name").alias("nomb_item"),
        "tipo_bien_pat", F.current_timestamp().cast("timestamp_ntz").alias("sys_fech_registro"), "verificado")
    write_table(revisions.unionByName(replaced, allowMissingColumns=True), f"{out}/item_historial")
    return synced.select("id_item", "cod_item", "nomb_item", "id_familia", "status", "revision")


def item_reactivation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Switch the annulled items of the activation list back on, and write the item table."""
    items = read_table(spark, base_dir, "item_master")
    listed = resolve_codes(read_table(spark, base_dir, "item_activar"), items).where("id_item <> 0")
    out = write_table(reactivate_items(items, listed, read_table(spark, base_dir, "item_familia")),
                      f"{run_dir(spark, 'item_reactivation')}/item")
    return out.select("id_item", "activo_item", "sys_fech_anulcion", "motivo_anulacion", "id_per_anula", "reactivated",
                      "familia_activa")


# ---------------------------------------------------------------- reference SQL

CATALOG_ITEM_SYNC_SQL = "WITH " + CATALOG_CLEAN_SQL + """,
named AS (
  SELECT GRUPO_BIEN || CLASE_BIEN || FAMILIA_BIEN || ITEM_BIEN AS code, NOMBRE_ITEM AS name, row_seq FROM catalog
),
codes AS (
  SELECT code, arg_min(name, row_seq) FILTER (WHERE name IS NOT NULL) AS name,
         list(name) FILTER (WHERE name IS NOT NULL) AS names
  FROM named WHERE code IS NOT NULL GROUP BY code
),
known AS (
  SELECT i.id_item, i.cod_item, i.nomb_item, i.id_familia, c.name,
         CASE WHEN c.code IS NULL THEN 'absent'
              WHEN c.name IS NOT NULL AND NOT coalesce(list_contains(c.names, i.nomb_item), false) THEN 'renamed'
              ELSE 'same' END AS status
  FROM item_master i LEFT JOIN codes c ON c.code = i.cod_item
),
everything AS (
  SELECT id_item, cod_item, CASE WHEN status = 'renamed' THEN name ELSE nomb_item END AS nomb_item, id_familia, status,
         CASE WHEN status = 'renamed' THEN 1 + coalesce(
           (SELECT max(id_corr_historial) FROM item_historial h WHERE h.id_item = known.id_item), 0) END AS revision
  FROM known
  UNION ALL
  SELECT (SELECT coalesce(max(id_item), 1) FROM item_master) + row_number() OVER (ORDER BY code), code, name, NULL, 'new', NULL
  FROM codes WHERE code NOT IN (SELECT cod_item FROM item_master WHERE cod_item IS NOT NULL)
)
SELECT id_item, cod_item, nomb_item,
       CAST(CASE WHEN cod_item IS NULL THEN id_familia ELSE coalesce(
         (SELECT min(f.id_familia) FROM item_familia f
          WHERE length(cod_item) > 4 AND f.secuencia_familia = substr(cod_item, 1, length(cod_item) - 4)), 1) END AS INTEGER)
         AS id_familia, status, CAST(revision AS INTEGER) AS revision
FROM everything
"""

ITEM_REACTIVATION_SQL = f"""
WITH listed AS (SELECT DISTINCT id_item FROM ({ITEM_ACTIVATION_SQL})),
marked AS (
  SELECT i.*, i.id_item IN (SELECT id_item FROM listed) AND activo_item IS DISTINCT FROM 1 AS reactivated FROM item_master i
)
SELECT id_item, CASE WHEN reactivated THEN 1 ELSE activo_item END AS activo_item,
       CASE WHEN NOT reactivated THEN sys_fech_anulcion END AS sys_fech_anulcion,
       CASE WHEN NOT reactivated THEN motivo_anulacion END AS motivo_anulacion,
       CASE WHEN NOT reactivated THEN id_per_anula END AS id_per_anula, reactivated, f.activo AS familia_activa
FROM marked m LEFT JOIN item_familia f ON f.id_familia = m.id_familia
"""
