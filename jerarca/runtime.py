"""Session-level helpers: the shared work folder and materialisation points that survive the loss of an executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where the setting is missing, a folder in Spark's warehouse takes its place:
    tables are written there too, so every executor can reach it.
    """
    sc = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """The path of a fresh folder for one run of ``job``; writers create it."""
    return f"{checkpoint_root(spark)}/jerarca/{job}/{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Used wherever later steps must see exactly the same rows and partitions
    twice, such as counting a partition and numbering its rows.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at the new ``path`` and return a reader of it.

    Refuses to write over an existing path: jobs write into fresh run folders.
    """
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


class CountedTables:
    """Writes tables into one folder and counts their rows on the way, without reading them again."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir = spark, out_dir
        self.counts: dict[str, int] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return a reader of it."""
        seen = Observation()
        table = write_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), f"{self.out_dir}/{name}")
        self.counts[name] = seen.get["rows"]
        return table

    def report(self) -> DataFrame:
        """Write the counts so far as the table ``row_counts`` (``name, rows``)."""
        rows = self.spark.createDataFrame(list(self.counts.items()), "name string, rows long")
        return write_table(rows, f"{self.out_dir}/row_counts")
