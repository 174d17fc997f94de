"""Integrity jobs: orphans, key rules and key high-water marks of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jerarca.operators import integrity as I
from jerarca.sources.tables import read_table


def hierarchy_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """References of the catalog and asset tables that point at no parent row."""
    t = {n: read_table(spark, base_dir, n) for n in
         ("item_grupo", "item_clase", "item_familia", "item_master", "patrimonio_bien")}
    checks = [
        I.foreign_key_violations(t["item_clase"], "item_clase", "id_clase", "id_grupo",
                                 t["item_grupo"], "id_grupo"),
        I.foreign_key_violations(t["item_familia"], "item_familia", "id_familia", "id_clase",
                                 t["item_clase"], "id_clase"),
        I.foreign_key_violations(t["item_master"], "item_master", "id_item", "id_familia",
                                 t["item_familia"], "id_familia"),
        I.foreign_key_violations(t["patrimonio_bien"], "patrimonio_bien", "id_patrimonio_bien",
                                 "id_item", t["item_master"], "id_item"),
        I.foreign_key_violations(t["patrimonio_bien"], "patrimonio_bien", "id_patrimonio_bien",
                                 "id_item_especifico", t["item_master"], "id_item"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


KEYED_TABLES = [("item_grupo", "id_grupo"), ("item_clase", "id_clase"),
                ("item_familia", "id_familia"), ("item_master", "id_item"),
                ("patrimonio_bien", "id_patrimonio_bien")]


def dimension_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL and duplicate keys, and missing required values of the keyed tables."""
    parts = [I.key_violations(read_table(spark, base_dir, n), n, k) for n, k in KEYED_TABLES]
    parts.append(I.key_violations(read_table(spark, base_dir, "catalog_changes"), "catalog_changes",
                                  "seq", required=["table_name", "op"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def next_id_per_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest key (1 when none) and next free id of each keyed table."""
    return I.high_water_marks([(n, read_table(spark, base_dir, n), k) for n, k in KEYED_TABLES])


# ---------------------------------------------------------------- reference SQL

def _orphans(child, key, ref, parent, pkey):
    return (f"SELECT '{child}' AS child_table, '{ref}' AS ref_column, CAST({key} AS BIGINT) AS child_id, "
            f"CAST({ref} AS BIGINT) AS missing_id FROM {child} WHERE {ref} IS NOT NULL AND {ref} NOT IN "
            f"(SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)")


HIERARCHY_ORPHANS_SQL = "\nUNION ALL\n".join([
    _orphans("item_clase", "id_clase", "id_grupo", "item_grupo", "id_grupo"),
    _orphans("item_familia", "id_familia", "id_clase", "item_clase", "id_clase"),
    _orphans("item_master", "id_item", "id_familia", "item_familia", "id_familia"),
    _orphans("patrimonio_bien", "id_patrimonio_bien", "id_item", "item_master", "id_item"),
    _orphans("patrimonio_bien", "id_patrimonio_bien", "id_item_especifico", "item_master", "id_item"),
])


def _key_rules(table, key, required=()):
    parts = [
        f"SELECT '{table}' AS table_name, 'duplicate_key' AS rule, CAST({key} AS VARCHAR) AS key_value, "
        f"count(*) AS rows FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1",
        f"SELECT '{table}', 'null_key', NULL, count(*) FROM {table} WHERE {key} IS NULL "
        f"HAVING count(*) > 0",
    ]
    for c in required:
        parts.append(f"SELECT '{table}', 'null_required:{c}', NULL, count(*) FROM {table} "
                     f"WHERE {c} IS NULL HAVING count(*) > 0")
    return "\nUNION ALL\n".join(parts)


DIMENSION_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [_key_rules(n, k) for n, k in KEYED_TABLES]
    + [_key_rules("catalog_changes", "seq", ("table_name", "op"))])

NEXT_ID_PER_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, coalesce(CAST(max({k}) AS BIGINT), 1) AS high, "
    f"coalesce(CAST(max({k}) AS BIGINT), 1) + 1 AS next_id FROM {n}" for n, k in KEYED_TABLES)


def name_spacing_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group, class and family names with stray or repeated spaces."""
    parts = [I.spacing_anomalies(read_table(spark, base_dir, t), t, k, n) for t, k, n in
             (("item_grupo", "id_grupo", "descripcion_grupo"), ("item_clase", "id_clase", "nombre_clase"),
              ("item_familia", "id_familia", "nombre_familia"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def catalog_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog lines repeated exactly (apart from their position), before any distinct."""
    from jerarca.sources.tables import CATALOG_COLUMNS
    return I.duplicate_lines(read_table(spark, base_dir, "catalog_flat"), "row_seq", CATALOG_COLUMNS)


def _spacing_sql(table, key, name):
    tidy = f"trim(regexp_replace({name}, ' {{2,}}', ' ', 'g'))"
    return (f"SELECT '{table}' AS table_name, CAST({key} AS INTEGER) AS id, {name} AS name, {tidy} AS tidy_name, "
            f"(starts_with({name}, ' ') OR ends_with({name}, ' ')) AS edge_spaces, "
            f"contains({name}, '  ') AS double_spaces FROM {table} "
            f"WHERE {name} IS NOT NULL AND {name} <> {tidy}")


NAME_SPACING_ANOMALIES_SQL = "\nUNION ALL\n".join([
    _spacing_sql("item_grupo", "id_grupo", "descripcion_grupo"),
    _spacing_sql("item_clase", "id_clase", "nombre_clase"),
    _spacing_sql("item_familia", "id_familia", "nombre_familia"),
])

CATALOG_DUPLICATE_LINES_SQL = """
SELECT TIPO_BIEN, TIPO_ITEM, GRUPO_BIEN, NOMBRE_GRUPO, CLASE_BIEN, NOMBRE_CLASE, FAMILIA_BIEN,
       NOMBRE_FAMILIA, ITEM_BIEN, NOMBRE_ITEM, count(*) AS copies, min(row_seq) AS first_row_seq,
       max(row_seq) AS last_row_seq
FROM catalog_flat GROUP BY ALL HAVING count(*) > 1
"""
