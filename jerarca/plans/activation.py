"""Item activation jobs: resolve a list of item codes to item ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.operators import lookup as L
from jerarca.runtime import reliable_checkpoint, run_dir, write_table
from jerarca.sources.tables import read_table
from jerarca.sources.text_files import write_joined_text

ACTIVATION_COLUMNS = ["row_seq", "CODIGO_ITEM", "DESCRIPCION", "CANTIDAD", "id_item"]


def read_code_list(spark: SparkSession, base_dir: str, name: str = "item_activar") -> DataFrame:
    """The code list with its codes as text."""
    return read_table(spark, base_dir, name).withColumn("CODIGO_ITEM",
                                                        F.col("CODIGO_ITEM").cast("string"))


def activate_items(spark: SparkSession, codes: DataFrame, items: DataFrame,
                   out_dir: str | None = None) -> DataFrame:
    """Annotate every list row with its item id, write the annotated list and the
    comma-joined resolved ids, and return the annotated list."""
    out_dir = out_dir or run_dir(spark, "item_activation")
    annotated = write_table(L.resolve_codes(codes, items).select(*ACTIVATION_COLUMNS),
                            f"{out_dir}/annotated_list")
    write_joined_text(L.id_list_chunks(L.first_seen_ids(annotated)), f"{out_dir}/id_item.txt")
    return annotated


def item_activation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolve the activation list and save the annotated list and the id file."""
    return activate_items(spark, read_code_list(spark, base_dir),
                          read_table(spark, base_dir, "item_master"))


def activation_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of the activation list that resolve to no item."""
    annotated = L.resolve_codes(read_code_list(spark, base_dir),
                                read_table(spark, base_dir, "item_master"))
    return L.activation_misses(annotated)


def resolved_id_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The resolved ids as one comma-joined text in first-seen order, and their count."""
    annotated = L.resolve_codes(read_code_list(spark, base_dir),
                                read_table(spark, base_dir, "item_master"))
    chunks = reliable_checkpoint(L.id_list_chunks(L.first_seen_ids(annotated)))
    write_joined_text(chunks, f"{run_dir(spark, 'resolved_id_list')}/id_item.txt")
    return L.join_id_list(chunks)


# ---------------------------------------------------------------- reference SQL

_RESOLVED_SQL = """
WITH idx AS (
  SELECT cod_item, min(id_item) AS id_item FROM item_master WHERE cod_item <> '' GROUP BY 1
),
annotated AS (
  SELECT a.row_seq, a.CODIGO_ITEM, a.DESCRIPCION, a.CANTIDAD, coalesce(i.id_item, 0) AS id_item,
         regexp_replace(a.CODIGO_ITEM, '^[ \\t\\r\\n\\x0B\\f]+|[ \\t\\r\\n\\x0B\\f]+$', '', 'g') AS code
  FROM item_activar a LEFT JOIN idx i
    ON regexp_replace(a.CODIGO_ITEM, '^[ \\t\\r\\n\\x0B\\f]+|[ \\t\\r\\n\\x0B\\f]+$', '', 'g') = i.cod_item
)"""

ITEM_ACTIVATION_SQL = _RESOLVED_SQL + """
SELECT row_seq, CODIGO_ITEM, DESCRIPCION, CANTIDAD, id_item FROM annotated
"""

ACTIVATION_MISSES_SQL = _RESOLVED_SQL + """
SELECT nullif(code, '') AS code, count(*) AS rows, min(row_seq) AS first_row_seq
FROM annotated WHERE id_item = 0 GROUP BY 1
"""

RESOLVED_ID_LIST_SQL = _RESOLVED_SQL + """,
firsts AS (
  SELECT CODIGO_ITEM, min(row_seq) AS first_seq, max(id_item) AS id_item
  FROM annotated GROUP BY CODIGO_ITEM
)
SELECT coalesce(string_agg(CAST(id_item AS VARCHAR), ',' ORDER BY first_seq), '') AS ids,
       count(*) AS count
FROM firsts WHERE id_item <> 0
"""
