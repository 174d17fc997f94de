"""Surrogate keys and key high-water marks.

Dimensions are numbered without gaps in a total sort order. A window
``row_number()`` with no partition would run in a single task, so the rows are
range-partitioned on the sort order instead, each partition numbers its own
rows, and a running sum of the partition sizes (one row per partition) gives
the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jerarca.runtime import reliable_checkpoint


def _sort_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def assign_surrogate_keys(df: DataFrame, order: Sequence[str | Column], id_col: str,
                          start: int = 1) -> DataFrame:
    """Number the rows of ``df`` from ``start`` without gaps, in ``order``.

    ``order`` should be a total order over the rows (strings sort ascending
    with NULLs last; pass Columns for other directions). The numbering is
    distributed: range partitioning on the order, a per-partition row index,
    and cumulative partition counts. The partitioned rows are checkpointed so
    a recomputation after an executor loss cannot renumber them.
    """
    sort_cols = _sort_columns(order)
    ranged = (df.repartitionByRange(*sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    ranged = reliable_checkpoint(ranged)
    # monotonically_increasing_id() = partition index << 33 | row index in partition
    ranged = ranged.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: this running sum sees as many rows as there are
    # partitions, so a single window partition is the right size for it.
    running = Window.partitionBy(F.lit(0)).orderBy("_part")
    offsets = sizes.select("_part", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    key = (F.lit(start).cast("long") + F.col("_offset") + F.col("_pos"))
    return numbered.withColumn(id_col, key).drop("_part", "_mono", "_pos", "_offset")


def key_high_water_mark(df: DataFrame, key: str) -> DataFrame:
    """One row: ``high`` (largest key, or 1 for an empty or all-NULL key) and ``next_id``."""
    high = F.coalesce(F.max(F.col(key)).cast("long"), F.lit(1).cast("long"))
    return df.agg(high.alias("high")).withColumn("next_id", F.col("high") + 1)


def rank_within_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[str | Column],
                       rank_col: str, first_of: str | None = None) -> DataFrame:
    """Rank rows 1, 2, ... within each group (NULL group values equal) in ``order``.

    Rows are numbered globally in (group, order) order with the distributed
    numbering, and each group's first number is subtracted, so a group with a
    large share of the rows is spread over many range partitions instead of one
    window task. With ``first_of`` the column value of each group's first row
    is added as ``first_<first_of>``.
    """
    numbered = assign_surrogate_keys(df, [*group_cols, *order], "_grn", start=1)
    aggs = [F.min("_grn").alias("_first")]
    if first_of:
        aggs.append(F.min_by(first_of, "_grn").alias(f"first_{first_of}"))
    firsts = numbered.groupBy(*[F.col(g).alias(f"_g_{g}") for g in group_cols]).agg(*aggs)
    cond = None
    for g in group_cols:
        term = numbered[g].eqNullSafe(firsts[f"_g_{g}"])
        cond = term if cond is None else cond & term
    # One row per group: broadcast when small; otherwise a shuffle join in which
    # AQE splits the partitions of very large groups.
    firsts = firsts
    joined = numbered.join(firsts, cond, "inner")
    return (joined.withColumn(rank_col, (F.col("_grn") - F.col("_first") + 1).cast("int"))
            .drop("_grn", "_first", *[f"_g_{g}" for g in group_cols]))
