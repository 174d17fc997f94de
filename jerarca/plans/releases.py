"""Jobs for a newer catalog release: what it changes, and loading it into the existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.operators import releases as R
from jerarca.operators.hierarchy import assign_family_by_prefix
from jerarca.plans.catalog import CATALOG_CLEAN_SQL
from jerarca.runtime import reliable_checkpoint, run_dir, write_table
from jerarca.sources.tables import CATALOG_COLUMNS, read_catalog, read_table

# Where each dimension keeps what the common listing of members shows.
_LISTED = {
    "item_grupo": {"id": "id_grupo", "codigo": "codigo_grupo", "nombre": "descripcion_grupo", "tipo": "tipo",
                   "tipo_bien": "tipo_bien"},
    "item_clase": {"id": "id_clase", "codigo": "codigo_clase", "nombre": "nombre_clase", "parent_id": "id_grupo"},
    "item_familia": {"id": "id_familia", "codigo": "codigo_familia", "nombre": "nombre_familia",
                     "secuencia": "secuencia_familia", "parent_id": "id_clase"},
}
_TYPES = {"id": "int", "codigo": "string", "nombre": "string", "secuencia": "string", "tipo": "string",
          "tipo_bien": "string", "parent_id": "int"}


def append_catalog(catalog: DataFrame, groups: DataFrame, classes: DataFrame, families: DataFrame,
                   items: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the three dimensions with the catalog's new members, and the items reclassified.

    Each dimension is written before the next one links to it. The catalog is
    read once, for its distinct families with their parents.
    """
    lines = reliable_checkpoint(catalog.select(*CATALOG_COLUMNS[:8]).distinct())
    groups = write_table(R.append_members(groups, R.catalog_groups(lines), "id_grupo", R.GROUP_IDENTITY,
                                          blank_is_null=True), f"{out_dir}/item_grupo")
    classes = write_table(R.append_members(classes, R.catalog_classes(lines, groups), "id_clase",
                                           R.CLASS_IDENTITY), f"{out_dir}/item_clase")
    families = write_table(R.append_members(families, R.catalog_families(lines, classes), "id_familia",
                                            R.FAMILY_IDENTITY), f"{out_dir}/item_familia")
    items = write_table(assign_family_by_prefix(items, families), f"{out_dir}/item")
    return {"item_grupo": groups, "item_clase": classes, "item_familia": families, "item": items}


def catalog_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the catalog into the existing dimensions; return all their members, new ones marked."""
    existing = [read_table(spark, base_dir, t) for t in (*_LISTED, "item_master")]
    tables = append_catalog(read_catalog(spark, base_dir), *existing, run_dir(spark, "catalog_append"))
    listed = [tables[name].select(
        F.lit(name).alias("table_name"),
        *[(F.col(columns[c]) if c in columns else F.lit(None)).cast(kind).alias(c) for c, kind in _TYPES.items()],
        "activo", "is_new") for name, columns in _LISTED.items()]
    return listed[0].unionByName(listed[1]).unionByName(listed[2])


def catalog_release_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Families that the catalog would add, drop or rename, with the items and assets affected."""
    changes = reliable_checkpoint(
        R.family_changes(read_catalog(spark, base_dir), read_table(spark, base_dir, "item_familia")))
    return R.with_affected(changes, read_table(spark, base_dir, "item_master"),
                           read_table(spark, base_dir, "patrimonio_bien"))


# ---------------------------------------------------------------- reference SQL

CATALOG_APPEND_SQL = "WITH " + CATALOG_CLEAN_SQL + """,
group_members AS (
  SELECT DISTINCT TIPO_BIEN AS t, GRUPO_BIEN AS c, NOMBRE_GRUPO AS n,
         CASE TIPO_ITEM WHEN 'SUMINISTROS' THEN 'SU' WHEN 'ACTIVOS FIJOS' THEN 'AF' ELSE TIPO_ITEM END AS b
  FROM catalog
),
new_groups AS (
  SELECT * FROM group_members m
  WHERE (coalesce(t, ''), coalesce(c, ''), coalesce(n, ''), coalesce(b, '')) NOT IN (
    SELECT (coalesce(tipo, ''), coalesce(codigo_grupo, ''), coalesce(descripcion_grupo, ''), coalesce(tipo_bien, ''))
    FROM item_grupo)
),
groups_after AS (
  SELECT id_grupo AS id, codigo_grupo AS codigo, descripcion_grupo AS nombre, tipo, tipo_bien, activo, false AS is_new
  FROM item_grupo
  UNION ALL
  SELECT (SELECT coalesce(max(id_grupo), 1) FROM item_grupo)
           + row_number() OVER (ORDER BY t NULLS LAST, c NULLS LAST, n NULLS LAST, b NULLS LAST),
         coalesce(c, ''), coalesce(n, ''), coalesce(t, ''), coalesce(b, ''), true, true
  FROM new_groups
),
class_members AS (
  SELECT DISTINCT coalesce((SELECT min(id) FROM groups_after g WHERE g.nombre = m.NOMBRE_GRUPO), 1) AS p,
         CLASE_BIEN AS c, NOMBRE_CLASE AS n
  FROM (SELECT DISTINCT CLASE_BIEN, NOMBRE_CLASE, NOMBRE_GRUPO FROM catalog) m
),
classes_after AS (
  SELECT id_clase AS id, codigo_clase AS codigo, nombre_clase AS nombre, id_grupo AS parent_id, activo, false AS is_new
  FROM item_clase
  UNION ALL
  SELECT (SELECT coalesce(max(id_clase), 1) FROM item_clase)
           + row_number() OVER (ORDER BY p, c NULLS LAST, n NULLS LAST), c, n, p, true, true
  FROM (SELECT p, c, n FROM class_members EXCEPT SELECT id_grupo, codigo_clase, nombre_clase FROM item_clase)
),
family_members AS (
  SELECT DISTINCT coalesce((SELECT min(id) FROM classes_after k WHERE k.nombre = m.NOMBRE_CLASE), 1) AS p, s,
         NOMBRE_FAMILIA AS n, FAMILIA_BIEN AS c
  FROM (SELECT DISTINCT FAMILIA_BIEN, GRUPO_BIEN || CLASE_BIEN || FAMILIA_BIEN AS s, NOMBRE_FAMILIA, NOMBRE_CLASE
        FROM catalog) m
),
families_after AS (
  SELECT id_familia AS id, codigo_familia AS codigo, nombre_familia AS nombre, secuencia_familia AS secuencia,
         id_clase AS parent_id, activo, false AS is_new
  FROM item_familia
  UNION ALL
  SELECT (SELECT coalesce(max(id_familia), 1) FROM item_familia)
           + row_number() OVER (ORDER BY p, s NULLS LAST, n NULLS LAST, c NULLS LAST), c, n, s, p, true, true
  FROM (SELECT p, s, n, c FROM family_members
        EXCEPT SELECT id_clase, secuencia_familia, nombre_familia, codigo_familia FROM item_familia)
)
SELECT 'item_grupo' AS table_name, id, codigo, nombre, NULL AS secuencia, tipo, tipo_bien, NULL AS parent_id, activo,
       is_new
FROM groups_after
UNION ALL SELECT 'item_clase', id, codigo, nombre, NULL, NULL, NULL, parent_id, activo, is_new FROM classes_after
UNION ALL SELECT 'item_familia', id, codigo, nombre, secuencia, NULL, NULL, parent_id, activo, is_new
FROM families_after
"""

CATALOG_RELEASE_CHANGES_SQL = "WITH " + CATALOG_CLEAN_SQL + """,
loaded AS (
  SELECT secuencia_familia AS s,
         coalesce(list_sort(list(DISTINCT nombre_familia) FILTER (nombre_familia IS NOT NULL)), []) AS names
  FROM item_familia WHERE secuencia_familia IS NOT NULL AND id_familia IS DISTINCT FROM 1 GROUP BY 1
),
offered AS (
  SELECT GRUPO_BIEN || CLASE_BIEN || FAMILIA_BIEN AS s,
         coalesce(list_sort(list(DISTINCT NOMBRE_FAMILIA) FILTER (NOMBRE_FAMILIA IS NOT NULL)), []) AS names
  FROM catalog WHERE GRUPO_BIEN || CLASE_BIEN || FAMILIA_BIEN IS NOT NULL GROUP BY 1
),
active AS (
  SELECT id_item, substr(cod_item, 1, length(cod_item) - 4) AS s
  FROM item_master WHERE activo_item = 1 AND length(cod_item) > 4
),
item_counts AS (SELECT s, count(*) AS n FROM active GROUP BY 1),
asset_counts AS (SELECT s, count(*) AS n FROM active JOIN patrimonio_bien USING (id_item) GROUP BY 1)
SELECT s AS secuencia_familia,
       CASE WHEN l.names IS NULL THEN 'new' WHEN o.names IS NULL THEN 'dropped' ELSE 'changed' END AS status,
       coalesce(l.names, []) AS loaded_names, coalesce(o.names, []) AS catalog_names,
       coalesce(i.n, 0) AS active_items, coalesce(a.n, 0) AS assets
FROM loaded l FULL JOIN offered o USING (s) LEFT JOIN item_counts i USING (s) LEFT JOIN asset_counts a USING (s)
WHERE l.names IS DISTINCT FROM o.names
"""
