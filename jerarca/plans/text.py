"""Text jobs over items: folded names, SQL literals and UUID tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.functions.text import normalize_text
from jerarca.functions.values import sql_literal
from jerarca.sources.tables import read_table

# Item columns rendered as literals, with the type that decides the rendering.
LITERAL_COLUMNS = [("cod_item", "string"), ("nomb_item", "string"), ("id_familia", "int"),
                   ("activo_item", "int"), ("verificado", "boolean"),
                   ("sys_fech_registro", "timestamp")]


def normalized_item_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item names folded to plain ASCII words."""
    items = read_table(spark, base_dir, "item_master")
    return items.select("id_item", "nomb_item", normalize_text("nomb_item").alias("normalized"))


def item_sql_literals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item values rendered as SQL literals."""
    items = read_table(spark, base_dir, "item_master")
    return items.select("id_item", *[sql_literal(c, t).alias(f"{c}_sql") for c, t in LITERAL_COLUMNS])


def item_uuid_tagging(spark: SparkSession, base_dir: str) -> DataFrame:
    """A random version-4 UUID per item."""
    return read_table(spark, base_dir, "item_master").select("id_item", F.expr("uuid()").alias("uuid"))


# ---------------------------------------------------------------- reference SQL

def _lit(c, t):
    if t == "timestamp":
        text = f"strftime({c}, '%Y-%m-%d')"
    elif t == "boolean":
        text = f"CASE WHEN {c} THEN 'True' ELSE 'False' END"
    else:
        text = f"CAST({c} AS VARCHAR)"
    return f"CASE WHEN {c} IS NULL THEN 'NULL' ELSE '''' || replace({text}, '''', '''''') || '''' END AS {c}_sql"


ITEM_SQL_LITERALS_SQL = ("SELECT id_item, " + ", ".join(_lit(c, t) for c, t in LITERAL_COLUMNS)
                         + " FROM item_master")
