"""Asset migration jobs: family re-key, duplicate removal, backfill and checks."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.operators import assets as AS
from jerarca.operators import rooms as R
from jerarca.plans.catalog import GROUPS_SQL_CTE, migrate_catalog
from jerarca.plans.rooms import ROOM_CURRENT_STATE_SQL
from jerarca.runtime import CountedTables, run_dir
from jerarca.sources.tables import ASSET_COLUMNS, read_catalog, read_table


@dataclass
class AssetMigration:
    """Result of an asset migration run."""
    assets: DataFrame
    violations: DataFrame
    counts: dict[str, int] = field(default_factory=dict)
    path: str = ""


def run_asset_migration(spark: SparkSession, assets: DataFrame, items: DataFrame,
                        out_dir: str | None = None) -> AssetMigration:
    """Write the migrated asset table and its remaining uniqueness violations.

    The input rows, the rows kept and the duplicates removed are returned in
    ``counts`` and written with the number of violations as the table ``row_counts``.
    """
    tables = CountedTables(spark, out_dir or run_dir(spark, "asset_migration"))
    migrated = tables.write(AS.migrate_assets(assets, items), "patrimonio_bien")
    violations = tables.write(AS.uniqueness_violations(migrated), "violations")
    before, kept = assets.count(), tables.counts["patrimonio_bien"]
    counts = {"input": before, "kept": kept, "removed": before - kept}
    tables.counts |= counts
    tables.report()
    return AssetMigration(migrated, violations, counts, tables.out_dir)


def asset_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Migrate the assets against the stored item families."""
    return run_asset_migration(spark, read_table(spark, base_dir, "patrimonio_bien"),
                               read_table(spark, base_dir, "item_master")).assets


def catalog_asset_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog migration, then asset migration against the newly classified items."""
    out_dir = run_dir(spark, "catalog_asset_migration")
    catalog = migrate_catalog(spark, read_catalog(spark, base_dir),
                              read_table(spark, base_dir, "item_master"), f"{out_dir}/catalog")
    return run_asset_migration(spark, read_table(spark, base_dir, "patrimonio_bien"),
                               catalog.items, f"{out_dir}/assets").assets


def asset_item_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assets per item over all states."""
    return AS.item_frequency(read_table(spark, base_dir, "patrimonio_bien"))


def asset_family_propagation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every asset with the family of its item (1 without one)."""
    assets = read_table(spark, base_dir, "patrimonio_bien").select("id_patrimonio_bien", "id_item")
    return AS.propagate_family(assets, read_table(spark, base_dir, "item_master")).select(
        "id_patrimonio_bien", "id_item", "id_familia")


def asset_duplicate_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank of every registered candidate within its (family, serial, ordinal) group."""
    enriched = AS.with_item_facts(read_table(spark, base_dir, "patrimonio_bien"),
                                  read_table(spark, base_dir, "item_master"))
    return AS.rank_duplicates(enriched).select(
        "id_patrimonio_bien", *AS.GROUP_KEYS, "frecuencia", F.col("ranking").cast("int"))


def asset_duplicates_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registered duplicates the migration deletes, with the id that survives."""
    enriched = AS.with_item_facts(read_table(spark, base_dir, "patrimonio_bien"),
                                  read_table(spark, base_dir, "item_master"))
    ranked = AS.rank_duplicates(enriched).where(F.col("ranking") > 1)
    return ranked.select(*ASSET_COLUMNS, "kept_id")


def asset_uniqueness_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uniqueness violations left after the migration."""
    migrated = AS.migrate_assets(read_table(spark, base_dir, "patrimonio_bien"),
                                 read_table(spark, base_dir, "item_master"))
    return AS.uniqueness_violations(migrated)


def asset_specific_item_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Specific item filled from the general item where missing."""
    assets = read_table(spark, base_dir, "patrimonio_bien")
    return assets.select(
        "id_patrimonio_bien",
        F.coalesce("id_item_especifico", "id_item").alias("id_item_especifico"),
        (F.col("id_item_especifico").isNull() & F.col("id_item").isNotNull()).alias("changed"))


def assets_by_family_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Migrated assets and distinct items per family, class, group and state."""
    migrated = AS.migrate_assets(read_table(spark, base_dir, "patrimonio_bien"),
                                 read_table(spark, base_dir, "item_master"),
                                 ["id_item", "id_familia", "estado_patrimonio_bien"])
    return AS.counts_by_family_state(migrated, read_table(spark, base_dir, "item_familia"),
                                     read_table(spark, base_dir, "item_clase"))


def approx_items_per_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact assets and estimated distinct items per family."""
    assets = read_table(spark, base_dir, "patrimonio_bien").select("id_patrimonio_bien", "id_item")
    with_family = AS.propagate_family(assets, read_table(spark, base_dir, "item_master"))
    return AS.approx_items_per_family(with_family)


def room_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Migrated assets per room and family, with the room's current name and responsible person."""
    rooms = R.current_state(R.distinct_changes(read_table(spark, base_dir, "ambiente_changes")))
    return AS.inventory_by_room(asset_migration(spark, base_dir), rooms)


# ---------------------------------------------------------------- reference SQL

ENRICHED_SQL = """
WITH freq AS (
  SELECT id_item, count(*) AS frecuencia FROM patrimonio_bien GROUP BY id_item
),
enriched AS (
  SELECT a.*, CAST(CASE WHEN i.id_item IS NOT NULL THEN i.id_familia ELSE 1 END AS INTEGER)
              AS id_familia, f.frecuencia
  FROM patrimonio_bien a
  LEFT JOIN item_master i ON a.id_item = i.id_item
  LEFT JOIN freq f ON a.id_item = f.id_item
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY id_familia, correlativo, correlativo_ordinal
                               ORDER BY frecuencia DESC, id_patrimonio_bien) AS INTEGER) AS ranking,
         first_value(id_patrimonio_bien) OVER (PARTITION BY id_familia, correlativo, correlativo_ordinal
                               ORDER BY frecuencia DESC, id_patrimonio_bien) AS kept_id
  FROM enriched WHERE estado_patrimonio_bien = 'R' AND id_item IS NOT NULL
),
migrated AS (
  SELECT id_patrimonio_bien, id_item, coalesce(id_item_especifico, id_item) AS id_item_especifico,
         correlativo, correlativo_ordinal, estado_patrimonio_bien, codigo_patrimonial,
         id_patrimonio_ambiente, fecha_registro, id_familia
  FROM enriched
  WHERE id_patrimonio_bien NOT IN (SELECT id_patrimonio_bien FROM ranked WHERE ranking > 1)
)"""

ASSET_MIGRATION_SQL = ENRICHED_SQL + "\nSELECT * FROM migrated"

ROOM_INVENTORY_SQL = f"""
SELECT a.id_patrimonio_ambiente, a.id_familia, r.id_patrimonio_ambiente IS NOT NULL AS room_exists, r.nombre,
       r.id_responsable_ambiente, count(*) FILTER (estado_patrimonio_bien = 'R') AS registered,
       count(*) FILTER (estado_patrimonio_bien = 'A') AS annulled, count(*) AS assets
FROM ({ASSET_MIGRATION_SQL}) a LEFT JOIN ({ROOM_CURRENT_STATE_SQL}) r USING (id_patrimonio_ambiente)
GROUP BY ALL
"""

ASSET_ITEM_FREQUENCY_SQL = "SELECT id_item, count(*) AS frecuencia FROM patrimonio_bien GROUP BY id_item"

ASSET_FAMILY_PROPAGATION_SQL = ENRICHED_SQL + """
SELECT id_patrimonio_bien, id_item, id_familia FROM enriched
"""

ASSET_DUPLICATE_RANKING_SQL = ENRICHED_SQL + """
SELECT id_patrimonio_bien, id_familia, correlativo, correlativo_ordinal, frecuencia, ranking
FROM ranked
"""

ASSET_DUPLICATES_REMOVED_SQL = ENRICHED_SQL + """
SELECT id_patrimonio_bien, id_item, id_item_especifico, correlativo, correlativo_ordinal,
       estado_patrimonio_bien, codigo_patrimonial, id_patrimonio_ambiente, fecha_registro, kept_id
FROM ranked WHERE ranking > 1
"""

ASSET_UNIQUENESS_VIOLATIONS_SQL = ENRICHED_SQL + """
SELECT estado_patrimonio_bien AS estado, id_familia, correlativo, correlativo_ordinal,
       count(*) AS assets, list_sort(list(id_patrimonio_bien)) AS ids
FROM migrated
WHERE estado_patrimonio_bien IN ('R', 'A') AND id_familia IS NOT NULL AND correlativo IS NOT NULL
  AND correlativo_ordinal IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

ASSET_SPECIFIC_ITEM_BACKFILL_SQL = """
SELECT id_patrimonio_bien, coalesce(id_item_especifico, id_item) AS id_item_especifico,
       id_item_especifico IS NULL AND id_item IS NOT NULL AS changed
FROM patrimonio_bien
"""

ASSETS_BY_FAMILY_STATE_SQL = ENRICHED_SQL + """
SELECT m.id_familia, f.id_clase, c.id_grupo, m.estado_patrimonio_bien, count(*) AS assets,
       count(DISTINCT m.id_item) AS items
FROM migrated m LEFT JOIN item_familia f ON m.id_familia = f.id_familia
LEFT JOIN item_clase c ON f.id_clase = c.id_clase
GROUP BY 1, 2, 3, 4
"""


def catalog_asset_sql(items_new_cte: str) -> str:
    """Reference SQL of the end-to-end run, given the catalog migration's CTEs."""
    body = ENRICHED_SQL.replace("WITH freq AS", ",\nfreq AS").replace(
        "LEFT JOIN item_master i", "LEFT JOIN items_new_full i")
    return ("WITH " + items_new_cte + """,
items_new_full AS (SELECT id_item, id_familia FROM items_new)""" + body + "\nSELECT * FROM migrated")


CATALOG_ASSET_MIGRATION_SQL = catalog_asset_sql(GROUPS_SQL_CTE)
