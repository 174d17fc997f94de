"""Resolving item codes to item ids.

A list of codes is resolved with one join against a per-code minimum id, in
place of a database round trip per code. The lookup side is broadcast when its
size is proven small and shuffled otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Leading and trailing white space: spaces, tabs, line breaks, vertical tab, form feed.
_EDGE_SPACE = r"^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$"


def strip_code(c) -> F.Column:
    """The code with leading and trailing white space removed; inner text unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def code_index(items: DataFrame, code_col: str = "cod_item", id_col: str = "id_item") -> DataFrame:
    """One row per code, other than NULL and empty ones, with the lowest item id holding it."""
    return (items.where(F.col(code_col) != F.lit(""))
            .groupBy(F.col(code_col).alias("_code"))
            .agg(F.min(id_col).alias("_resolved")))


def resolve_codes(rows: DataFrame, items: DataFrame, code_col: str = "CODIGO_ITEM",
                  out_col: str = "id_item", index: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: the lowest item id whose code equals the stripped code, else 0.

    Every input row stays, duplicates included. NULL and blank codes give 0. ``index``
    is the stored :func:`code_index` of ``items``, where there is one.
    """
    index = code_index(items) if index is None else index
    keyed = rows.withColumn("_lookup", strip_code(code_col))
    joined = keyed.join(index, keyed["_lookup"] == index["_code"], "left")
    return (joined.withColumn(out_col, F.coalesce(F.col("_resolved"), F.lit(0)).cast("long"))
            .drop("_lookup", "_code", "_resolved"))


def activation_misses(annotated: DataFrame, code_col: str = "CODIGO_ITEM") -> DataFrame:
    """Distinct stripped codes that resolved to 0, NULL and blank grouped as NULL."""
    stripped = strip_code(code_col)
    code = F.when(stripped == F.lit(""), F.lit(None).cast("string")).otherwise(stripped)
    return (annotated.where(F.col("id_item") == 0)
            .groupBy(code.alias("code"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("row_seq").alias("first_row_seq")))


def ambiguous_codes(items: DataFrame) -> DataFrame:
    """Item codes held by two or more items: count, the id a lookup picks, all ids."""
    return (items.where(F.col("cod_item").isNotNull())
            .groupBy("cod_item")
            .agg(F.count(F.lit(1)).alias("items"), F.min("id_item").alias("chosen_id"),
                 F.sort_array(F.collect_list("id_item")).alias("ids"))
            .where(F.col("items") > 1))


def first_seen_ids(annotated: DataFrame, code_col: str = "CODIGO_ITEM",
                   order_col: str = "row_seq") -> DataFrame:
    """Distinct raw codes with their first position and resolved id, misses left out."""
    return (annotated.groupBy(code_col)
            .agg(F.min(order_col).alias("_first"), F.max("id_item").alias("_id"))
            .where(F.col("_id") != 0)
            .select("_first", "_id"))


def id_list_chunks(first_seen: DataFrame, chunk_span: int = 1_000_000) -> DataFrame:
    """Comma-joined ids per range of first positions, built in parallel.

    Each chunk covers ``chunk_span`` consecutive positions, so no task ever
    holds more than that many ids.
    """
    chunk = F.floor(F.col("_first") / F.lit(chunk_span)).cast("long")
    ordered = F.sort_array(F.collect_list(F.struct("_first", "_id")))
    return (first_seen.groupBy(chunk.alias("chunk"))
            .agg(F.array_join(F.transform(ordered, lambda x: x["_id"].cast("string")), ",")
                 .alias("text"),
                 F.count(F.lit(1)).alias("n")))


def join_id_list(chunks: DataFrame) -> DataFrame:
    """One row: all chunk texts joined in chunk order, and the number of ids."""
    ordered = F.sort_array(F.collect_list(F.struct("chunk", "text")))
    return chunks.agg(
        F.coalesce(F.array_join(F.transform(ordered, lambda x: x["text"]), ","), F.lit(""))
        .alias("ids"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("count"))
