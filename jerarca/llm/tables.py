"""Reading input tables and writing intermediate ones in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jerarca.runtime import run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


@contextmanager
def shuffle_files_freed(spark: SparkSession):
    """Free the shuffle files of each query run inside as soon as it ends."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared work folder and read it back.

    Later steps then start from files that survive a lost executor, and the
    shuffle files behind the table are freed at once.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/{name}"
    with shuffle_files_freed(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def number_within(df: DataFrame, group: str, number: str, name: str) -> DataFrame:
    """Number the rows of each ``group`` 0, 1, 2, ... without gaps, in no stated order.

    A row's number is its place among the group's rows in its own partition plus
    the group's rows in earlier partitions, so no group is gathered in one task.
    The rows are written first, which fixes their partitions.
    """
    part = F.spark_partition_id().alias("_part")
    rows = saved(df.withColumn("_part", part), name)
    sizes = rows.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("_group"), F.col("_part").alias("_of"),
                          F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_part", group).orderBy(F.lit(0)))
    placed = rows.withColumn("_place", place)
    same = placed[group].eqNullSafe(starts["_group"]) & (placed["_part"] == starts["_of"])
    return (placed.join(starts, same)
            .withColumn(number, F.col("_start") + F.col("_place") - 1)
            .drop("_part", "_place", "_group", "_of", "_start"))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made from each batch stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
