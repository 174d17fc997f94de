"""Integrity checks that a database would enforce with constraints: missing
parents, NULL or duplicate keys, missing required values and key high-water marks.

Each check is an anti join or a grouped count, so it runs as a distributed
scan of the tables and reports every offending row or key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jerarca.operators.keys import key_high_water_mark


def foreign_key_violations(child: DataFrame, child_name: str, child_key: str, ref_col: str,
                           parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key."""
    keys = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
    refs = child.where(F.col(ref_col).isNotNull()).select(child_key, ref_col)
    missing = refs.join(keys, refs[ref_col] == keys["_parent_key"], "left_anti")
    return missing.select(
        F.lit(child_name).alias("child_table"), F.lit(ref_col).alias("ref_column"),
        F.col(child_key).cast("long").alias("child_id"),
        F.col(ref_col).cast("long").alias("missing_id"))


def key_violations(df: DataFrame, table: str, key: str,
                   required: Sequence[str] = ()) -> DataFrame:
    """NULL keys (one row), duplicated keys (one row each) and NULL required columns."""
    null_counts = df.agg(
        F.count(F.when(F.col(key).isNull(), 1)).alias("_null_key"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_null_{i}") for i, c in enumerate(required)])
    parts = [null_counts.select(F.lit("null_key").alias("rule"),
                                F.lit(None).cast("string").alias("key_value"),
                                F.col("_null_key").alias("rows"))]
    for i, c in enumerate(required):
        parts.append(null_counts.select(F.lit(f"null_required:{c}").alias("rule"),
                                        F.lit(None).cast("string").alias("key_value"),
                                        F.col(f"_null_{i}").alias("rows")))
    dups = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit("duplicate_key").alias("rule"), F.col(key).cast("string").alias("key_value"),
                    "rows"))
    out = dups
    for p in parts:
        out = out.unionByName(p.where(F.col("rows") > 0))
    return out.select(F.lit(table).alias("table_name"), "rule", "key_value",
                      F.col("rows").cast("long").alias("rows"))


def high_water_marks(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per (name, table, key): the largest key (1 when none) and the next id."""
    out = None
    for name, df, key in tables:
        row = key_high_water_mark(df, key).select(F.lit(name).alias("table_name"), "high", "next_id")
        out = row if out is None else out.unionByName(row)
    return out


def spacing_anomalies(df: DataFrame, table: str, key: str, name_col: str) -> DataFrame:
    """Rows whose name has leading, trailing or repeated spaces, with the tidied name.

    Parents are matched by exact name, so such names split one parent into
    several; the tidied form shows what they would match once cleaned.
    """
    name = F.col(name_col)
    tidy = F.trim(F.regexp_replace(name, " {2,}", " "))
    return (df.where(name.isNotNull() & (name != tidy))
            .select(F.lit(table).alias("table_name"), F.col(key).cast("int").alias("id"),
                    name.alias("name"), tidy.alias("tidy_name"),
                    (name.startswith(" ") | name.endswith(" ")).alias("edge_spaces"),
                    name.contains("  ").alias("double_spaces")))


def duplicate_lines(df: DataFrame, order_col: str, cols: Sequence[str]) -> DataFrame:
    """Groups of rows equal in ``cols`` (NULLs equal): count and first and last position."""
    return (df.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("copies"), F.min(order_col).alias("first_row_seq"),
                 F.max(order_col).alias("last_row_seq"))
            .where(F.col("copies") > 1))
