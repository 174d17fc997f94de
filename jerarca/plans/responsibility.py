"""Jobs that tell who answered for rooms and their assets, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jerarca.operators import periods as P
from jerarca.operators.assets import migrate_assets
from jerarca.operators.rooms import ROOM_KEY, room_history
from jerarca.plans.assets import ASSET_MIGRATION_SQL
from jerarca.plans.rooms import ROOM_HISTORY_SQL
from jerarca.runtime import run_dir, write_table
from jerarca.sources.tables import read_table


def write_versions_in_force(spark: SparkSession, base_dir: str, out: str, columns: list[str]) -> DataFrame:
    """The room versions that were ever in force, with ``columns``, written once for all later steps."""
    history = room_history(read_table(spark, base_dir, "ambiente_changes")).select(
        "seq", ROOM_KEY, *columns, "fecha_inicio", "fecha_final")
    history = write_table(history, f"{out}/history")
    return write_table(P.versions_in_force(history), f"{out}/versions_in_force")


def asset_room_at_registration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every asset with its room's version in force when the asset was registered."""
    versions = write_versions_in_force(spark, base_dir, run_dir(spark, "asset_room_at_registration"),
                                       ["nombre", "id_responsable_ambiente"])
    return P.room_at_registration(read_table(spark, base_dir, "patrimonio_bien"), versions)


def room_handovers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who answered for every room from when to when, and for how many registered assets."""
    out = run_dir(spark, "room_handovers")
    versions = write_versions_in_force(spark, base_dir, out, ["id_responsable_ambiente"])
    assets = write_table(migrate_assets(read_table(spark, base_dir, "patrimonio_bien"),
                                        read_table(spark, base_dir, "item_master"),
                                        [ROOM_KEY, "estado_patrimonio_bien", "fecha_registro"]), f"{out}/patrimonio_bien")
    return write_table(P.handovers(versions, assets), f"{out}/handovers")


# ---------------------------------------------------------------- reference SQL

ASSET_ROOM_AT_REGISTRATION_SQL = f"""
WITH h AS ({ROOM_HISTORY_SQL}),
valid AS (
  SELECT p.id_patrimonio_bien, max(h.seq) AS seq
  FROM patrimonio_bien p JOIN h ON h.id_patrimonio_ambiente = p.id_patrimonio_ambiente
    AND h.fecha_inicio <= p.fecha_registro AND (h.fecha_final IS NULL OR h.fecha_final > p.fecha_registro)
  GROUP BY 1
)
SELECT p.id_patrimonio_bien, p.id_patrimonio_ambiente, v.seq, h.nombre, h.id_responsable_ambiente
FROM patrimonio_bien p LEFT JOIN valid v ON v.id_patrimonio_bien = p.id_patrimonio_bien
  LEFT JOIN h ON h.seq = v.seq
"""

ROOM_HANDOVERS_SQL = f"""
WITH h AS ({ROOM_HISTORY_SQL}),
moments AS (
  SELECT id_patrimonio_ambiente, fecha_inicio AS t FROM h
  UNION SELECT id_patrimonio_ambiente, fecha_final FROM h WHERE fecha_final IS NOT NULL
),
best AS (
  SELECT m.id_patrimonio_ambiente, m.t, max(h.seq) AS seq
  FROM moments m LEFT JOIN h ON h.id_patrimonio_ambiente = m.id_patrimonio_ambiente
    AND h.fecha_inicio <= m.t AND (h.fecha_final IS NULL OR h.fecha_final > m.t)
  GROUP BY 1, 2
),
person AS (
  SELECT b.*, CASE WHEN b.seq IS NOT NULL THEN coalesce(CAST(h.id_responsable_ambiente AS VARCHAR), 'nobody') END AS who,
         h.id_responsable_ambiente
  FROM best b LEFT JOIN h ON h.seq = b.seq
),
marked AS (
  SELECT *, lag(who) OVER (PARTITION BY id_patrimonio_ambiente ORDER BY t) AS before FROM person
),
starts AS (
  SELECT *, lead(t) OVER (PARTITION BY id_patrimonio_ambiente ORDER BY t) AS hasta
  FROM marked WHERE who IS DISTINCT FROM before
),
a AS (SELECT * FROM ({ASSET_MIGRATION_SQL}) WHERE estado_patrimonio_bien = 'R')
SELECT s.id_patrimonio_ambiente, s.t AS desde, s.hasta, s.id_responsable_ambiente,
       count(a.id_patrimonio_bien) FILTER (WHERE a.fecha_registro < s.t) AS taken_over,
       count(a.id_patrimonio_bien) FILTER (WHERE a.fecha_registro >= s.t AND (s.hasta IS NULL OR a.fecha_registro < s.hasta))
         AS added
FROM starts s LEFT JOIN a ON a.id_patrimonio_ambiente = s.id_patrimonio_ambiente
WHERE s.seq IS NOT NULL
GROUP BY 1, 2, 3, 4
"""
