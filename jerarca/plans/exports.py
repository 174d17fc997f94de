"""Export jobs: INSERT batches, COPY payloads, dimension seeds and reading seeds back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jerarca.plans.assets import asset_migration
from jerarca.runtime import reliable_checkpoint, run_dir
from jerarca.sources import exports as EX
from jerarca.sources.tables import read_table
from jerarca.sources.text_files import text_sink

INSERT_COLUMNS = [("id_item", "bigint"), ("cod_item", "string"), ("nomb_item", "string"),
                  ("id_familia", "int")]
COPY_COLUMNS = [("id_item", "bigint"), ("cod_item", "string"), ("nomb_item", "string"),
                ("id_familia", "int"), ("sys_fech_registro", "timestamp")]
DIMENSIONS = ["item_grupo", "item_clase", "item_familia"]


def item_insert_export(spark: SparkSession, base_dir: str, table: str = "catalogo.item",
                       batch_rows: int = 1000) -> DataFrame:
    """Items as batched multi-row INSERT statements, also written as UTF-8 text."""
    items = read_table(spark, base_dir, "item_master")
    statements = reliable_checkpoint(
        EX.insert_statements(items, table, INSERT_COLUMNS, "id_item", batch_rows))
    text_sink(statements.orderBy("batch_no"), f"{run_dir(spark, 'item_insert_export')}/statements",
              "statement")
    return statements


def item_copy_export(spark: SparkSession, base_dir: str, table: str = "catalogo.item") -> DataFrame:
    """Items as a COPY payload, one row per line, also written as UTF-8 text."""
    lines = reliable_checkpoint(
        EX.copy_payload(read_table(spark, base_dir, "item_master"), table, COPY_COLUMNS, "id_item"))
    text_sink(lines.orderBy("line_no"), f"{run_dir(spark, 'item_copy_export')}/payload", "line")
    return lines


def asset_restore_script(spark: SparkSession, base_dir: str, table: str = "catalogo.patrimonio_bien") -> DataFrame:
    """The migrated assets as a script that loads them and resets the key's sequence,
    one row per line, also written as UTF-8 text."""
    assets = asset_migration(spark, base_dir)
    columns = [(name, "timestamp" if kind.startswith("timestamp") else kind) for name, kind in assets.dtypes]
    lines = reliable_checkpoint(
        EX.copy_payload(assets, table, columns, "id_patrimonio_bien", reset_sequence=True))
    text_sink(lines.orderBy("line_no"), f"{run_dir(spark, 'asset_restore_script')}/script", "line")
    return lines


def seed_export_lines(spark: SparkSession, base_dir: str, schema: str = "catalogo") -> DataFrame:
    """Seed lines of the three dimension tables."""
    out = None
    for t in DIMENSIONS:
        lines = EX.seed_lines(read_table(spark, base_dir, t), t, schema)
        out = lines if out is None else out.unionByName(lines)
    return out


def dimension_seed_export(spark: SparkSession, base_dir: str, schema: str = "catalogo") -> DataFrame:
    """Seed INSERT lines per dimension, written as one UTF-8 text file per table."""
    lines = reliable_checkpoint(seed_export_lines(spark, base_dir, schema))
    path = f"{run_dir(spark, 'dimension_seed_export')}/seeds"
    (lines.repartition("table_name").sortWithinPartitions("table_name", "line_no")
     .select("table_name", "line").write.mode("errorifexists").partitionBy("table_name").text(path))
    return lines


def seed_rows_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exported seed lines read back into one table of dimension rows."""
    return EX.parse_seed_lines(seed_export_lines(spark, base_dir))


# ---------------------------------------------------------------- reference SQL

def _quote(c):
    return f"CASE WHEN {c} IS NULL THEN 'NULL' ELSE '''' || replace({c}, '''', '''''') || '''' END"


def _ref(c):
    return f"coalesce(CAST({c} AS VARCHAR), 'NULL')"


def _seed_sql(table, key, tuple_sql, header):
    return f"""
SELECT '{table}' AS table_name, 1 AS line_no, '{header}' AS line FROM (SELECT count(*) n FROM {table}) WHERE n > 0
UNION ALL
SELECT '{table}', CAST(1 + row_number() OVER (ORDER BY {key}) AS INTEGER),
       {tuple_sql} || CASE WHEN {key} = (SELECT max({key}) FROM {table}) THEN ';' ELSE ',' END
FROM {table}"""


DIMENSION_SEED_EXPORT_SQL = "\nUNION ALL\n".join([
    _seed_sql("item_grupo", "id_grupo",
              f"' (DEFAULT, ' || {_quote('codigo_grupo')} || ', ' || {_quote('descripcion_grupo')} || ', ' || "
              f"{_quote('tipo')} || ', ' || {_quote('tipo_bien')} || ')'",
              "INSERT INTO catalogo.item_grupo (id_grupo, codigo_grupo,descripcion_grupo,tipo,tipo_bien) VALUES"),
    _seed_sql("item_clase", "id_clase",
              f"' (DEFAULT, ' || {_quote('codigo_clase')} || ', ' || {_quote('nombre_clase')} || ', ' || "
              f"{_ref('id_grupo')} || ')'",
              "INSERT INTO catalogo.item_clase (id_clase, codigo_clase,nombre_clase,id_grupo) VALUES"),
    _seed_sql("item_familia", "id_familia",
              f"' (DEFAULT, ' || {_quote('codigo_familia')} || ',' || {_quote('secuencia_familia')} || ', ' || "
              f"{_quote('nombre_familia')} || ',' || {_ref('id_clase')} || ')'",
              "INSERT INTO catalogo.item_familia (id_familia, codigo_familia,secuencia_familia,nombre_familia,"
              "id_clase) VALUES"),
])

SEED_ROWS_SCAN_SQL = """
SELECT 'item_grupo' AS table_name, CAST(row_number() OVER (ORDER BY id_grupo) AS INTEGER) AS id,
       codigo_grupo AS codigo, descripcion_grupo AS nombre, NULL::VARCHAR AS secuencia, tipo, tipo_bien,
       NULL::INTEGER AS parent_id FROM item_grupo
UNION ALL
SELECT 'item_clase', CAST(row_number() OVER (ORDER BY id_clase) AS INTEGER), codigo_clase, nombre_clase,
       NULL, NULL, NULL, id_grupo FROM item_clase
UNION ALL
SELECT 'item_familia', CAST(row_number() OVER (ORDER BY id_familia) AS INTEGER), codigo_familia,
       nombre_familia, secuencia_familia, NULL, NULL, id_clase FROM item_familia
"""
