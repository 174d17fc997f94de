"""Per-key scans in ``seq`` order that stay balanced when one key is hot.

A plain window partitioned by a key sends all of that key's rows to one task.
Here each key's rows are cut into segments of at most ``width`` consecutive
``seq`` values: (key, floor(seq / width)). Every segment is scanned by its own
window, and a summary row per segment (its first or last non-NULL value, or
its maximum) carries the answer across segment borders with a second, much
smaller window per key. Results equal the single-window form exactly.

``width`` is chosen from the seq range so that the number of segments per key
is bounded; since seqs are unique within a key, a segment never holds more
than ``width`` rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEGMENTS = 4096


def segment_width(df: DataFrame, order_col: str, segments: int = DEFAULT_SEGMENTS) -> int:
    """Seq span per segment so that the seq range splits into about ``segments`` parts."""
    row = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if row is None or row["lo"] is None:
        return 1
    return max(1, -(-(int(row["hi"]) - int(row["lo"]) + 1) // segments))


def _segment(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def nearest_later(df: DataFrame, key: str, order_col: str, value: Column, out: str,
                  width: int) -> DataFrame:
    """``out``: the value of the nearest later row (by ``order_col``) of the same key
    whose ``value`` is not NULL; NULL when there is none."""
    seg = "_seg"
    rows = df.withColumn(seg, _segment(order_col, width)).withColumn("_v", value)
    later = (Window.partitionBy(key, seg).orderBy(F.col(order_col).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_local", F.last("_v", ignorenulls=True).over(later))
    firsts = rows.groupBy(F.col(key).alias("_k"), F.col(seg).alias("_s")).agg(
        F.min_by("_v", F.when(F.col("_v").isNotNull(), F.col(order_col))).alias("_first"))
    next_seg = (Window.partitionBy("_k").orderBy(F.col("_s").desc())
                .rowsBetween(Window.unboundedPreceding, -1))
    carry = firsts.select("_k", "_s", F.last("_first", ignorenulls=True).over(next_seg).alias("_carry"))
    joined = rows.join(carry, (rows[key].eqNullSafe(carry["_k"])) & (rows[seg] == carry["_s"]), "left")
    return (joined.withColumn(out, F.coalesce("_local", "_carry"))
            .drop(seg, "_v", "_local", "_k", "_s", "_carry"))


def nearest_earlier(df: DataFrame, key: str, order_col: str, value: Column, out: str,
                    width: int) -> DataFrame:
    """``out``: the value of the nearest earlier row of the same key whose ``value``
    is not NULL; NULL when there is none."""
    seg = "_seg"
    rows = df.withColumn(seg, _segment(order_col, width)).withColumn("_v", value)
    earlier = (Window.partitionBy(key, seg).orderBy(F.col(order_col).asc())
               .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_local", F.last("_v", ignorenulls=True).over(earlier))
    lasts = rows.groupBy(F.col(key).alias("_k"), F.col(seg).alias("_s")).agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), F.col(order_col))).alias("_last"))
    prev_seg = (Window.partitionBy("_k").orderBy(F.col("_s").asc())
                .rowsBetween(Window.unboundedPreceding, -1))
    carry = lasts.select("_k", "_s", F.last("_last", ignorenulls=True).over(prev_seg).alias("_carry"))
    joined = rows.join(carry, (rows[key].eqNullSafe(carry["_k"])) & (rows[seg] == carry["_s"]), "left")
    return (joined.withColumn(out, F.coalesce("_local", "_carry"))
            .drop(seg, "_v", "_local", "_k", "_s", "_carry"))


def _running_earlier(df: DataFrame, key: str, order_col: str, value: Column, out: str, width: int,
                     aggregate: Callable[[str], Column], combine: Callable[[Column, Column], Column]) -> DataFrame:
    """``out``: an aggregate of ``value`` over strictly earlier rows of the same key,
    combined from the row's own segment and all earlier ones."""
    seg = "_seg"
    rows = df.withColumn(seg, _segment(order_col, width)).withColumn("_v", value)
    earlier = (Window.partitionBy(key, seg).orderBy(F.col(order_col).asc())
               .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_local", aggregate("_v").over(earlier))
    parts = rows.groupBy(F.col(key).alias("_k"), F.col(seg).alias("_s")).agg(aggregate("_v").alias("_m"))
    prev_seg = (Window.partitionBy("_k").orderBy(F.col("_s").asc())
                .rowsBetween(Window.unboundedPreceding, -1))
    carry = parts.select("_k", "_s", aggregate("_m").over(prev_seg).alias("_carry"))
    joined = rows.join(carry, (rows[key].eqNullSafe(carry["_k"])) & (rows[seg] == carry["_s"]), "left")
    return (joined.withColumn(out, combine(F.col("_local"), F.col("_carry")))
            .drop(seg, "_v", "_local", "_k", "_s", "_carry"))


def running_max_earlier(df: DataFrame, key: str, order_col: str, value: Column, out: str,
                        width: int) -> DataFrame:
    """``out``: the largest ``value`` among strictly earlier rows of the same key."""
    return _running_earlier(df, key, order_col, value, out, width, F.max, F.greatest)


def running_total_earlier(df: DataFrame, key: str, order_col: str, value: Column, out: str,
                          width: int) -> DataFrame:
    """``out``: the sum of ``value`` over strictly earlier rows of the same key, 0 for the first."""
    zero = F.lit(0)
    return _running_earlier(df, key, order_col, value, out, width, F.sum,
                            lambda local, carry: F.coalesce(local, zero) + F.coalesce(carry, zero))
