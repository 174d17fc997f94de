"""Audit jobs over the dimension change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jerarca.operators import audit as AU
from jerarca.runtime import run_dir
from jerarca.sources.tables import read_table


def append_audit(records: DataFrame, path: str) -> None:
    """Append audit records to the audit table at ``path``; earlier records are never rewritten."""
    records.write.mode("append").parquet(path)


def dimension_audit_log(spark: SparkSession, base_dir: str, fallback_user: str = "db_user") -> DataFrame:
    """One audit record per distinct change, appended to a fresh audit table."""
    records = AU.audit_records(AU.distinct_changes(read_table(spark, base_dir, "catalog_changes")),
                               fallback_user)
    path = f"{run_dir(spark, 'dimension_audit_log')}/items_grupos_auditoria_cambios"
    append_audit(records, path)
    return spark.read.parquet(path)


def audit_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes and distinct rows changed per day, table, operation and user."""
    records = AU.audit_records(AU.distinct_changes(read_table(spark, base_dir, "catalog_changes")))
    return AU.activity_summary(records)


def deactivation_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Updates that switch a dimension row off and so start a cascade."""
    return AU.deactivation_transitions(
        AU.distinct_changes(read_table(spark, base_dir, "catalog_changes")))


# ---------------------------------------------------------------- reference SQL

def _image(img):
    cases = []
    for table, cols in AU.TABLE_COLUMNS.items():
        fields = ", ".join(f"{c} := {img}.{c}" for c in cols)
        cases.append(f"WHEN table_name = '{table}' THEN CAST(to_json(struct_pack({fields})) AS VARCHAR)")
    return f"CASE WHEN {img} IS NULL THEN NULL " + " ".join(cases) + " END"


def _key():
    cases = [f"WHEN table_name = '{t}' THEN CASE WHEN op = 'DELETE' THEN before.{k} ELSE after.{k} END"
             for t, k in AU.TABLE_KEYS.items()]
    return "CAST(CASE " + " ".join(cases) + " END AS INTEGER)"


_AUDIT_SQL = f"""
WITH ch AS (SELECT DISTINCT ON (seq) * FROM catalog_changes ORDER BY seq),
audit AS (
  SELECT seq AS id_auditoria, table_name AS nombre_tabla, op AS operacion, {_key()} AS id_registro,
         {_image('before')} AS valores_anteriores, coalesce(nullif(actor, ''), 'db_user') AS usuario_cambio,
         changed_at AS fecha_cambio, {_image('after')} AS valores_nuevos
  FROM ch
)"""

DIMENSION_AUDIT_LOG_SQL = _AUDIT_SQL + "\nSELECT * FROM audit"

AUDIT_ACTIVITY_SUMMARY_SQL = _AUDIT_SQL + """
SELECT CAST(fecha_cambio AS DATE) AS day, nombre_tabla, operacion, usuario_cambio, count(*) AS changes,
       count(DISTINCT id_registro) AS records
FROM audit GROUP BY 1, 2, 3, 4
"""

DEACTIVATION_TRANSITIONS_SQL = f"""
WITH ch AS (SELECT DISTINCT ON (seq) * FROM catalog_changes ORDER BY seq)
SELECT seq, table_name,
       CAST(CASE table_name WHEN 'item_grupo' THEN after.id_grupo WHEN 'item_clase' THEN after.id_clase
            ELSE after.id_familia END AS INTEGER) AS id,
       before.activo AS before_activo, actor, changed_at
FROM ch
WHERE op = 'UPDATE' AND after.activo = false AND before.activo IS DISTINCT FROM false
"""
