"""Cascade jobs: apply the dimension change feed with cascading deactivation,
annul items of switched-off families, cascade deletes, key rewrites and impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.operators import cascade as CS
from jerarca.operators.audit import audit_records, distinct_changes, image_json
from jerarca.operators.versions import net_changes
from jerarca.runtime import run_dir, write_table
from jerarca.sources.tables import read_table


def _start_tables(spark, base_dir):
    return (read_table(spark, base_dir, "item_grupo"), read_table(spark, base_dir, "item_clase"),
            read_table(spark, base_dir, "item_familia"))


def run_cascade(spark: SparkSession, groups: DataFrame, classes: DataFrame, families: DataFrame,
                items: DataFrame, changes: DataFrame, out_dir: str,
                fallback_user: str = "db_user") -> CS.CascadeResult:
    """Apply ``changes`` and write the new dimension tables, the annulled item
    table and the audit log (direct changes, then the cascaded updates)."""
    changes = distinct_changes(changes).persist()
    result = CS.apply_changes(groups, classes, families, changes, persist=True)
    for table, df in result.tables.items():
        result.tables[table] = write_table(df, f"{out_dir}/{table}")
    offs = write_table(result.family_offs, f"{out_dir}/family_offs")
    annulled = write_table(CS.annul_items(items, offs), f"{out_dir}/annulled_items")
    write_table(CS.apply_annulments(items, annulled), f"{out_dir}/item")
    audit_path = f"{out_dir}/items_grupos_auditoria_cambios"
    audit_records(changes, fallback_user).write.mode("append").parquet(audit_path)
    CS.cascade_audit_records(result, fallback_user).write.mode("append").parquet(f"{out_dir}/cascade_audit")
    result.family_offs = offs
    result.state = (result.tables["item_grupo"].select(F.lit("item_grupo").alias("table_name"),
                                                       F.col("id_grupo").alias("id"), "activo")
                    .unionByName(result.tables["item_clase"].select(
                        F.lit("item_clase").alias("table_name"), F.col("id_clase").alias("id"), "activo"))
                    .unionByName(result.tables["item_familia"].select(
                        F.lit("item_familia").alias("table_name"), F.col("id_familia").alias("id"),
                        "activo")))
    result.release()
    changes.unpersist()
    return result


def cascade_deactivation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final activity of every dimension row after the feed and its cascades."""
    groups, classes, families = _start_tables(spark, base_dir)
    result = run_cascade(spark, groups, classes, families, read_table(spark, base_dir, "item_master"),
                         read_table(spark, base_dir, "catalog_changes"),
                         run_dir(spark, "cascade_deactivation"))
    return result.state


def family_annulment_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items annulled because the feed or its cascades switched their family off."""
    groups, classes, families = _start_tables(spark, base_dir)
    items = read_table(spark, base_dir, "item_master")
    changes = distinct_changes(read_table(spark, base_dir, "catalog_changes")).persist()
    result = CS.apply_changes(groups, classes, families, changes, persist=True)
    annulled = CS.annul_items(items, result.family_offs)
    out = run_dir(spark, "family_annulment_items")
    annulled = write_table(annulled, f"{out}/annulled_items")
    result.release()
    changes.unpersist()
    write_table(CS.apply_annulments(items, annulled), f"{out}/item")
    return annulled


def dimension_net_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One change for each dimension row that the feed and its cascades leave different."""
    start = dict(zip(CS.LEVELS, _start_tables(spark, base_dir), strict=True))
    result = run_cascade(spark, *start.values(), read_table(spark, base_dir, "item_master"),
                         read_table(spark, base_dir, "catalog_changes"), run_dir(spark, "dimension_net_changes"))
    return net_changes(start, result.tables).select(
        F.col("table_name").alias("nombre_tabla"), F.col("id").alias("id_registro"), F.col("op").alias("operacion"),
        image_json("before").alias("valores_anteriores"), image_json("after").alias("valores_nuevos"))


def group_cascade_delete(spark: SparkSession, base_dir: str,
                         group_ids: list[int] | None = None) -> DataFrame:
    """Rows left after deleting groups (default: inactive ones) with their descendants."""
    groups, classes, families = _start_tables(spark, base_dir)
    if group_ids is None:
        gone = groups.where(F.col("activo") == F.lit(False)).select("id_grupo")
    else:
        gone = spark.createDataFrame([(int(g),) for g in group_ids], "id_grupo int")
    kept = CS.cascade_delete(groups, classes, families, gone)
    return (kept["item_grupo"].select(F.lit("item_grupo").alias("table_name"),
                                      F.col("id_grupo").alias("id"))
            .unionByName(kept["item_clase"].select(F.lit("item_clase").alias("table_name"),
                                                   F.col("id_clase").alias("id")))
            .unionByName(kept["item_familia"].select(F.lit("item_familia").alias("table_name"),
                                                     F.col("id_familia").alias("id"))))


def even_class_key_map(classes: DataFrame, shift: int = 100000) -> DataFrame:
    """Key map giving every even class id ``c`` the new id ``c + shift``."""
    return classes.select(
        F.col("id_clase").alias("old_id"),
        F.when(F.col("id_clase") % 2 == 0, F.col("id_clase") + shift)
        .otherwise(F.col("id_clase")).cast("int").alias("new_id"))


def class_key_rekey(spark: SparkSession, base_dir: str) -> DataFrame:
    """New class keys and the family references that follow them."""
    _, classes, families = _start_tables(spark, base_dir)
    key_map = even_class_key_map(classes)
    rekeyed = CS.cascade_key_update(families, "id_clase", key_map)
    return (key_map.select(F.lit("item_clase").alias("table_name"), F.col("old_id").alias("id"),
                           F.col("new_id").alias("new_ref"))
            .unionByName(rekeyed.select(F.lit("item_familia").alias("table_name"),
                                        F.col("id_familia").alias("id"),
                                        F.col("id_clase").cast("int").alias("new_ref"))))


def annulment_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group: classes, transitions and items that switching it off would annul."""
    groups, classes, families = _start_tables(spark, base_dir)
    return CS.annulment_impact(groups, classes, families, read_table(spark, base_dir, "item_master"))


# ---------------------------------------------------------------- reference SQL

GROUP_CASCADE_DELETE_SQL = """
WITH gone AS (SELECT id_grupo FROM item_grupo WHERE activo = false),
gone_cls AS (SELECT id_clase FROM item_clase WHERE id_grupo IN (SELECT id_grupo FROM gone))
SELECT 'item_grupo' AS table_name, id_grupo AS id FROM item_grupo
  WHERE id_grupo NOT IN (SELECT id_grupo FROM gone)
UNION ALL
SELECT 'item_clase', id_clase FROM item_clase
  WHERE id_grupo IS NULL OR id_grupo NOT IN (SELECT id_grupo FROM gone)
UNION ALL
SELECT 'item_familia', id_familia FROM item_familia
  WHERE id_clase IS NULL OR id_clase NOT IN (SELECT id_clase FROM gone_cls)
"""

CLASS_KEY_REKEY_SQL = """
WITH m AS (
  SELECT id_clase AS old_id, CAST(CASE WHEN id_clase % 2 = 0 THEN id_clase + 100000 ELSE id_clase END
         AS INTEGER) AS new_id FROM item_clase
)
SELECT 'item_clase' AS table_name, old_id AS id, new_id AS new_ref FROM m
UNION ALL
SELECT 'item_familia', f.id_familia, CAST(CASE WHEN m.old_id IS NOT NULL THEN m.new_id ELSE f.id_clase END
       AS INTEGER)
FROM item_familia f LEFT JOIN (SELECT DISTINCT old_id, new_id FROM m) m ON f.id_clase = m.old_id
"""

ANNULMENT_IMPACT_SQL = """
WITH fam AS (
  SELECT f.id_clase, count(*) AS fams,
         sum((SELECT count(*) FROM item_master i WHERE i.id_familia = f.id_familia AND i.activo_item = 1))
           AS items
  FROM item_familia f WHERE f.activo IS DISTINCT FROM false GROUP BY f.id_clase
)
SELECT g.id_grupo,
  (SELECT count(*) FROM item_clase c WHERE c.id_grupo = g.id_grupo) AS classes,
  (SELECT count(*) FROM item_clase c WHERE c.id_grupo = g.id_grupo AND c.activo IS DISTINCT FROM false)
    AS classes_transitioned,
  coalesce((SELECT sum(fams) FROM item_clase c JOIN fam ON fam.id_clase = c.id_clase
    WHERE c.id_grupo = g.id_grupo AND c.activo IS DISTINCT FROM false), 0) AS families_transitioned,
  coalesce((SELECT sum(items) FROM item_clase c JOIN fam ON fam.id_clase = c.id_clase
    WHERE c.id_grupo = g.id_grupo AND c.activo IS DISTINCT FROM false), 0) AS items_annulled
FROM item_grupo g
"""
