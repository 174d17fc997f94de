"""Catalog migration jobs: dimensions from the flat catalog, item classification
and the reports that go with them.

Each job takes the Spark session and the folder holding the tables, and returns
a DataFrame. Jobs that the migration defines as writing tables write them under
a fresh run folder inside the shared checkpoint folder and return what they
read back, so later steps never recompute an earlier one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from jerarca.operators import hierarchy as H
from jerarca.operators.lookup import ambiguous_codes
from jerarca.runtime import CountedTables, reliable_checkpoint, run_dir, write_table
from jerarca.sources.tables import CATALOG_COLUMNS, read_catalog, read_table


@dataclass
class CatalogMigration:
    """Result of a catalog migration run: the written tables and their row counts."""
    groups: DataFrame
    classes: DataFrame
    families: DataFrame
    items: DataFrame
    counts: dict[str, int] = field(default_factory=dict)
    path: str = ""


def build_dimensions(catalog: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Groups, classes and families of a catalog, without writing them."""
    groups = H.build_groups(catalog)
    classes = H.build_classes(catalog, groups)
    families = H.build_families(catalog, classes)
    return groups, classes, families


def write_dimensions(catalog: DataFrame, tables: CountedTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build and write the three dimensions. Each is written before the next one reads it,
    so its ids are fixed once."""
    catalog = reliable_checkpoint(catalog.select(*CATALOG_COLUMNS))
    groups = tables.write(H.build_groups(catalog), "item_grupo")
    classes = tables.write(H.build_classes(catalog, groups), "item_clase")
    return groups, classes, tables.write(H.build_families(catalog, classes), "item_familia")


def migrate_catalog(spark: SparkSession, catalog: DataFrame, items: DataFrame,
                    out_dir: str | None = None) -> CatalogMigration:
    """Build and write the three dimensions, then reclassify and write the items.

    The rows of each table are counted while it is written; the counts are returned
    and written as the table ``row_counts``.
    """
    tables = CountedTables(spark, out_dir or run_dir(spark, "catalog_migration"))
    groups, classes, families = write_dimensions(catalog, tables)
    items_out = tables.write(H.assign_family_by_prefix(items, families), "item")
    tables.report()
    return CatalogMigration(groups, classes, families, items_out, tables.counts, tables.out_dir)


# ---------------------------------------------------------------- jobs

def group_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group dimension of the flat catalog, sentinel group as id 1."""
    return H.build_groups(read_catalog(spark, base_dir)).select(*H.GROUP_COLUMNS)


def class_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class dimension of the flat catalog, linked to groups by group name."""
    catalog = read_catalog(spark, base_dir)
    return H.build_classes(catalog, H.build_groups(catalog))


def family_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Family dimension of the flat catalog, linked to classes by class name."""
    return build_dimensions(read_catalog(spark, base_dir))[2]


def catalog_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the dimensions, write them and the reclassified items; return
    (id_item, cod_item, id_familia) per item."""
    result = migrate_catalog(spark, read_catalog(spark, base_dir),
                             read_table(spark, base_dir, "item_master"))
    return result.items.select("id_item", "cod_item", "id_familia")


def item_family_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify items into the stored family table and write the item table."""
    items = read_table(spark, base_dir, "item_master")
    families = read_table(spark, base_dir, "item_familia")
    out = write_table(H.assign_family_by_prefix(items, families, keep_previous=True),
                      f"{run_dir(spark, 'item_family_assignment')}/item")
    return out.select("id_item", "cod_item", "previous_id_familia", "id_familia")


def catalog_item_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Family sequence, item code and label of every catalog row."""
    return H.item_labels(read_catalog(spark, base_dir))


def catalog_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` catalog rows in file order (a top-n, not a full sort)."""
    return read_table(spark, base_dir, "catalog_flat").orderBy("row_seq").limit(n)


def family_prefix_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Family sequences that classification by prefix cannot tell apart."""
    return H.prefix_collisions(read_table(spark, base_dir, "item_familia"))


def conflicting_item_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog item codes that appear with differing item or family names."""
    return H.conflicting_codes(read_catalog(spark, base_dir))


def ambiguous_item_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item codes held by several items, with the id a lookup picks."""
    return ambiguous_codes(read_table(spark, base_dir, "item_master"))


def catalog_coverage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes, families, catalog rows and classified items per built group."""
    catalog = reliable_checkpoint(read_catalog(spark, base_dir))
    groups_raw = reliable_checkpoint(H.build_groups(catalog, keep_raw=True))
    groups = groups_raw.select(*H.GROUP_COLUMNS)
    classes = reliable_checkpoint(H.build_classes(catalog, groups))
    families = reliable_checkpoint(H.build_families(catalog, classes))
    items = H.assign_family_by_prefix(read_table(spark, base_dir, "item_master"), families)
    return H.coverage_by_group(catalog, groups_raw, classes, families, items)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the jobs above return, over views named as the tables.

CATALOG_CLEAN_SQL = """
catalog AS (
  SELECT row_seq, {cols}
  FROM catalog_flat
)""".format(cols=",\n    ".join(
    f"CASE WHEN {c} IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', "
    f"'-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', "
    f"'nan', 'null') THEN NULL ELSE {c} END AS {c}" for c in CATALOG_COLUMNS))

GROUPS_SQL_CTE = CATALOG_CLEAN_SQL + """,
grp_members AS (
  SELECT DISTINCT GRUPO_BIEN, NOMBRE_GRUPO, TIPO_BIEN, TIPO_ITEM FROM catalog
),
grp_numbered AS (
  SELECT *, CASE TIPO_ITEM WHEN 'SUMINISTROS' THEN 'SU' WHEN 'ACTIVOS FIJOS' THEN 'AF'
                 ELSE TIPO_ITEM END AS tb
  FROM grp_members
),
grps AS (
  SELECT CAST(1 + row_number() OVER (ORDER BY TIPO_BIEN NULLS LAST, GRUPO_BIEN NULLS LAST,
           NOMBRE_GRUPO NULLS LAST, tb NULLS LAST, TIPO_ITEM NULLS LAST) AS INTEGER) AS id_grupo,
         coalesce(GRUPO_BIEN, '') AS codigo_grupo, coalesce(NOMBRE_GRUPO, '') AS descripcion_grupo,
         coalesce(TIPO_BIEN, '') AS tipo, coalesce(tb, '') AS tipo_bien, true AS activo
  FROM grp_numbered
  UNION ALL SELECT 1, '00', 'SIN GRUPO', ' SIN TIPO', '', true
),
cls_members AS (
  SELECT DISTINCT CLASE_BIEN, NOMBRE_CLASE, NOMBRE_GRUPO FROM catalog
),
cls_linked AS (
  SELECT m.*, coalesce(p.id_grupo, 1) AS id_grupo
  FROM cls_members m LEFT JOIN (SELECT descripcion_grupo, min(id_grupo) AS id_grupo FROM grps
                                GROUP BY 1) p ON m.NOMBRE_GRUPO = p.descripcion_grupo
),
clss AS (
  SELECT CAST(1 + row_number() OVER (ORDER BY id_grupo, CLASE_BIEN NULLS LAST,
           NOMBRE_CLASE NULLS LAST, NOMBRE_GRUPO NULLS LAST) AS INTEGER) AS id_clase,
         CLASE_BIEN AS codigo_clase, NOMBRE_CLASE AS nombre_clase,
         CAST(id_grupo AS INTEGER) AS id_grupo, true AS activo
  FROM cls_linked
  UNION ALL SELECT 1, '00', 'SIN CLASE', 1, true
),
fam_members AS (
  SELECT DISTINCT FAMILIA_BIEN, GRUPO_BIEN || CLASE_BIEN || FAMILIA_BIEN AS SEQ,
         NOMBRE_FAMILIA, TIPO_BIEN, NOMBRE_CLASE FROM catalog
),
fam_linked AS (
  SELECT m.*, coalesce(p.id_clase, 1) AS id_clase
  FROM fam_members m LEFT JOIN (SELECT nombre_clase, min(id_clase) AS id_clase FROM clss
                                GROUP BY 1) p ON m.NOMBRE_CLASE = p.nombre_clase
),
fams AS (
  SELECT CAST(1 + row_number() OVER (ORDER BY id_clase, SEQ NULLS LAST, NOMBRE_FAMILIA NULLS LAST,
           TIPO_BIEN NULLS LAST, NOMBRE_CLASE NULLS LAST, FAMILIA_BIEN NULLS LAST) AS INTEGER)
           AS id_familia,
         FAMILIA_BIEN AS codigo_familia, SEQ AS secuencia_familia, NOMBRE_FAMILIA AS nombre_familia,
         CAST(id_clase AS INTEGER) AS id_clase, true AS activo
  FROM fam_linked
  UNION ALL SELECT 1, '0000', '00000000', 'SIN FAMILIA', 1, true
),
fam_by_seq AS (
  SELECT secuencia_familia, min(id_familia) AS id_familia FROM fams
  WHERE secuencia_familia IS NOT NULL GROUP BY 1
),
items_new AS (
  SELECT i.id_item, i.cod_item,
         CAST(CASE WHEN i.cod_item IS NULL THEN i.id_familia
                   ELSE coalesce(f.id_familia, 1) END AS INTEGER) AS id_familia
  FROM item_master i LEFT JOIN fam_by_seq f
    ON length(i.cod_item) > 4 AND substr(i.cod_item, 1, length(i.cod_item) - 4) = f.secuencia_familia
)"""

GROUP_DIMENSION_SQL = "WITH " + GROUPS_SQL_CTE + "\nSELECT * FROM grps"
CLASS_DIMENSION_SQL = "WITH " + GROUPS_SQL_CTE + "\nSELECT * FROM clss"
FAMILY_DIMENSION_SQL = "WITH " + GROUPS_SQL_CTE + "\nSELECT * FROM fams"
CATALOG_MIGRATION_SQL = "WITH " + GROUPS_SQL_CTE + "\nSELECT * FROM items_new"

ITEM_FAMILY_ASSIGNMENT_SQL = """
WITH fam_by_seq AS (
  SELECT secuencia_familia, min(id_familia) AS id_familia FROM item_familia
  WHERE secuencia_familia IS NOT NULL GROUP BY 1
)
SELECT i.id_item, i.cod_item, i.id_familia AS previous_id_familia,
       CAST(CASE WHEN i.cod_item IS NULL THEN i.id_familia
                 ELSE coalesce(f.id_familia, 1) END AS INTEGER) AS id_familia
FROM item_master i LEFT JOIN fam_by_seq f
  ON length(i.cod_item) > 4 AND substr(i.cod_item, 1, length(i.cod_item) - 4) = f.secuencia_familia
"""

CATALOG_ITEM_LABELS_SQL = "WITH " + CATALOG_CLEAN_SQL + """
SELECT row_seq, GRUPO_BIEN || CLASE_BIEN || FAMILIA_BIEN AS secuencia_familia,
       GRUPO_BIEN || CLASE_BIEN || FAMILIA_BIEN || ITEM_BIEN AS codigo_item,
       GRUPO_BIEN || CLASE_BIEN || FAMILIA_BIEN || ITEM_BIEN || ' - ' || NOMBRE_ITEM AS label
FROM catalog
"""

CATALOG_PREVIEW_SQL = "SELECT * FROM catalog_flat ORDER BY row_seq LIMIT 5"

FAMILY_PREFIX_COLLISIONS_SQL = """
SELECT secuencia_familia, count(*) AS families, min(id_familia) AS winner_id,
       list_sort(list(id_familia)) AS ids
FROM item_familia WHERE secuencia_familia IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

CONFLICTING_ITEM_CODES_SQL = "WITH " + CATALOG_CLEAN_SQL + """
SELECT GRUPO_BIEN || CLASE_BIEN || FAMILIA_BIEN || ITEM_BIEN AS codigo_item, count(*) AS rows,
       count(DISTINCT row(NOMBRE_ITEM, NOMBRE_FAMILIA)) AS variants
FROM catalog WHERE GRUPO_BIEN || CLASE_BIEN || FAMILIA_BIEN || ITEM_BIEN IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT row(NOMBRE_ITEM, NOMBRE_FAMILIA)) > 1
"""

CATALOG_COVERAGE_SUMMARY_SQL = "WITH " + GROUPS_SQL_CTE + """,
grps_raw AS (
  SELECT 1 + row_number() OVER (ORDER BY TIPO_BIEN NULLS LAST, GRUPO_BIEN NULLS LAST,
           NOMBRE_GRUPO NULLS LAST, tb NULLS LAST, TIPO_ITEM NULLS LAST) AS id_grupo, *
  FROM grp_numbered
),
fam_grp AS (
  SELECT f.id_familia, c.id_grupo FROM fams f LEFT JOIN clss c ON f.id_clase = c.id_clase
),
cat_rows AS (
  SELECT g.id_grupo, count(*) AS n FROM catalog c JOIN grps_raw g
    ON c.GRUPO_BIEN IS NOT DISTINCT FROM g.GRUPO_BIEN AND c.NOMBRE_GRUPO IS NOT DISTINCT FROM g.NOMBRE_GRUPO
   AND c.TIPO_BIEN IS NOT DISTINCT FROM g.TIPO_BIEN AND c.TIPO_ITEM IS NOT DISTINCT FROM g.TIPO_ITEM
  GROUP BY 1
)
SELECT g.id_grupo,
  (SELECT count(*) FROM clss c WHERE c.id_grupo = g.id_grupo) AS classes,
  (SELECT count(*) FROM fam_grp f WHERE f.id_grupo = g.id_grupo) AS families,
  coalesce((SELECT n FROM cat_rows r WHERE r.id_grupo = g.id_grupo), 0) AS catalog_rows,
  (SELECT count(*) FROM items_new i JOIN fam_grp f ON i.id_familia = f.id_familia
    WHERE f.id_grupo = g.id_grupo) AS items
FROM grps g
"""

AMBIGUOUS_ITEM_CODES_SQL = """
SELECT cod_item, count(*) AS items, min(id_item) AS chosen_id, list_sort(list(id_item)) AS ids
FROM item_master WHERE cod_item IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""
