"""Loading batches of new assets into the migrated asset table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.operators import assets as AS
from jerarca.operators.membership import key_filter, may_have_key
from jerarca.plans.assets import ENRICHED_SQL, run_asset_migration
from jerarca.runtime import run_dir, write_table
from jerarca.sources.tables import ASSET_COLUMNS, read_table

DEFAULT_SINCE = dt.datetime(2026, 1, 1)
RULE_KEYS = ["estado_patrimonio_bien", *AS.GROUP_KEYS]


def check_batch(batch: DataFrame, loaded: DataFrame) -> DataFrame:
    """The ``batch`` with ``accepted`` and ``conflict_id``, as if its assets entered in order of their ids.

    Among assets with state R or A no two may have the same state, family, serial and
    ordinal; NULLs never clash. An asset that breaks this is turned away and names the
    lowest id in the table that it clashes with.

    Of assets that clash only with each other the first one enters, so nothing has to be
    done one by one. The large ``loaded`` table meets a filter of the batch's keys before
    it is shuffled.
    """
    bound = F.col("estado_patrimonio_bien").isin("R", "A")
    for key in AS.GROUP_KEYS:
        bound &= F.col(key).isNotNull()
    bound = F.coalesce(bound, F.lit(False))
    first = batch.where(bound).groupBy(*RULE_KEYS).agg(F.min("id_patrimonio_bien").alias("_first"))
    held = (may_have_key(loaded.where(bound).select("id_patrimonio_bien", *RULE_KEYS), RULE_KEYS,
                         key_filter(first, RULE_KEYS))
            .groupBy(*RULE_KEYS).agg(F.min("id_patrimonio_bien").alias("_held")))
    holders = first.join(held, RULE_KEYS, "left").select(
        *RULE_KEYS, F.coalesce("_held", "_first").alias("conflict_id"))
    checked = batch.where(bound).join(holders, RULE_KEYS)
    enters = F.col("conflict_id") == F.col("id_patrimonio_bien")
    checked = checked.withColumn("accepted", enters).withColumn("conflict_id", F.when(~enters, F.col("conflict_id")))
    free = batch.where(~bound).withColumn("conflict_id", F.lit(None).cast("long")).withColumn("accepted", F.lit(True))
    return checked.unionByName(free)


def asset_batch_load(spark: SparkSession, base_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Load the assets registered from ``since`` on into the table migrated from all others.

    Accepted assets are appended to the asset table and rejected ones written to a
    quarantine table.
    """
    out = run_dir(spark, "asset_batch_load")
    assets, items = read_table(spark, base_dir, "patrimonio_bien"), read_table(spark, base_dir, "item_master")
    new = F.coalesce(F.col("fecha_registro") >= F.lit(since).cast("timestamp_ntz"), F.lit(False))
    loaded = run_asset_migration(spark, assets.where(~new), items, out).assets
    batch = AS.propagate_family(assets.where(new).select(*ASSET_COLUMNS), items)
    checked = write_table(check_batch(batch, loaded), f"{out}/checked_batch")
    accepted = AS.backfill_specific_item(checked.where("accepted")).select(*loaded.columns)
    accepted.write.mode("append").parquet(f"{out}/patrimonio_bien")
    write_table(checked.where("not accepted").drop("accepted"), f"{out}/rejected_assets")
    return checked.select("id_patrimonio_bien", "id_familia", "accepted", "conflict_id")


# ---------------------------------------------------------------- reference SQL

_OLD_ASSETS_SQL = ENRICHED_SQL.replace("FROM patrimonio_bien", """FROM (
    SELECT * FROM patrimonio_bien WHERE coalesce(fecha_registro < TIMESTAMP '2026-01-01', true))""")

ASSET_BATCH_LOAD_SQL = _OLD_ASSETS_SQL + """,
batch AS (
  SELECT a.*, CAST(CASE WHEN i.id_item IS NOT NULL THEN i.id_familia ELSE 1 END AS INTEGER) AS id_familia,
         estado_patrimonio_bien IN ('R', 'A') AS bound
  FROM patrimonio_bien a LEFT JOIN item_master i ON a.id_item = i.id_item
  WHERE fecha_registro >= TIMESTAMP '2026-01-01'
),
clash AS (
  SELECT b.id_patrimonio_bien, min(m.id_patrimonio_bien) AS held,
         (SELECT min(e.id_patrimonio_bien) FROM batch e
          WHERE e.estado_patrimonio_bien = b.estado_patrimonio_bien AND e.id_familia = b.id_familia
            AND e.correlativo = b.correlativo AND e.correlativo_ordinal = b.correlativo_ordinal) AS first
  FROM batch b LEFT JOIN migrated m USING (estado_patrimonio_bien, id_familia, correlativo, correlativo_ordinal)
  WHERE b.bound GROUP BY ALL
),
found AS (
  SELECT b.id_patrimonio_bien, b.id_familia,
         coalesce(c.held, nullif(c.first, b.id_patrimonio_bien)) AS conflict_id
  FROM batch b LEFT JOIN clash c USING (id_patrimonio_bien)
)
SELECT id_patrimonio_bien, id_familia, conflict_id IS NULL AS accepted, conflict_id FROM found
"""
