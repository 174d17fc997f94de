"""Audit records of group, class and family changes.

One record per change: table, operation, row key, acting user, time, and the
before and after images as JSON objects that keep NULL fields. Images hold
exactly the columns of the changed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jerarca.functions.values import resolve_actor, row_json

# Columns of each dimension table, in table order, as carried by change images.
TABLE_COLUMNS = {
    "item_grupo": ["id_grupo", "codigo_grupo", "descripcion_grupo", "tipo", "activo", "tipo_bien"],
    "item_clase": ["id_clase", "codigo_clase", "nombre_clase", "id_grupo", "activo"],
    "item_familia": ["id_familia", "codigo_familia", "secuencia_familia", "nombre_familia",
                     "id_clase", "activo"],
}
TABLE_KEYS = {"item_grupo": "id_grupo", "item_clase": "id_clase", "item_familia": "id_familia"}

AUDIT_COLUMNS = ["id_auditoria", "nombre_tabla", "operacion", "id_registro",
                 "valores_anteriores", "usuario_cambio", "fecha_cambio", "valores_nuevos"]


def distinct_changes(feed: DataFrame) -> DataFrame:
    """One row per ``seq``: repeated deliveries of a change are copies."""
    return feed.dropDuplicates(["seq"])


def _per_table(table_col: str, fn) -> F.Column:
    out = None
    for table in TABLE_COLUMNS:
        branch = fn(table)
        out = (F.when(F.col(table_col) == F.lit(table), branch) if out is None
               else out.when(F.col(table_col) == F.lit(table), branch))
    return out


def image_json(image: str, table_col: str = "table_name") -> F.Column:
    """The named table's own columns of a before/after struct, as a JSON object."""
    def one(table):
        fields = F.struct(*[F.col(f"{image}.{c}").alias(c) for c in TABLE_COLUMNS[table]])
        return row_json(F.when(F.col(image).isNotNull(), fields))
    return _per_table(table_col, one)


def record_key(table_col: str = "table_name") -> F.Column:
    """The table's key from the after image, or from before for a DELETE."""
    def one(table):
        k = TABLE_KEYS[table]
        return F.when(F.col("op") == F.lit("DELETE"), F.col(f"before.{k}")).otherwise(
            F.col(f"after.{k}"))
    return _per_table(table_col, one).cast("int")


def audit_records(changes: DataFrame, fallback_user: str = "db_user",
                  id_col: str = "seq") -> DataFrame:
    """Audit rows for distinct changes; ``id_col`` gives the audit id."""
    return changes.select(
        F.col(id_col).cast("long").alias("id_auditoria"),
        F.col("table_name").alias("nombre_tabla"),
        F.col("op").alias("operacion"),
        record_key().alias("id_registro"),
        image_json("before").alias("valores_anteriores"),
        resolve_actor("actor", fallback_user).alias("usuario_cambio"),
        F.col("changed_at").cast("timestamp_ntz").alias("fecha_cambio"),
        image_json("after").alias("valores_nuevos"))


def activity_summary(audit: DataFrame) -> DataFrame:
    """Records and distinct rows changed per day, table, operation and user."""
    return (audit.groupBy(F.to_date("fecha_cambio").alias("day"), "nombre_tabla", "operacion",
                          "usuario_cambio")
            .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("id_registro").alias("records")))


def deactivation_transitions(changes: DataFrame) -> DataFrame:
    """UPDATEs that switch a row off: after false, before true or NULL."""
    turned_off = ((F.col("op") == F.lit("UPDATE")) & (F.col("after.activo") == F.lit(False))
                  & ~F.col("before.activo").eqNullSafe(F.lit(False)))
    return changes.where(turned_off).select(
        "seq", "table_name",
        _per_table("table_name", lambda t: F.col(f"after.{TABLE_KEYS[t]}")).cast("int").alias("id"),
        F.col("before.activo").alias("before_activo"), "actor", "changed_at")
