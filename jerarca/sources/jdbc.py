"""Reading and appending tables of an operational database over JDBC.

Reads are split into ``num_partitions`` key ranges so executors fetch in
parallel; bounds come from one ``min``/``max`` query pushed to the database.
Appends use batched inserts, parents before children for the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest key of ``table``, computed by the database."""
    query = f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}"
    row = (spark.read.format("jdbc").options(url=url, query=query, **(properties or {}))
           .load().first())
    return (row[0], row[1]) if row is not None else (None, None)


def jdbc_scan(spark: SparkSession, url: str, table: str, key: str, num_partitions: int = 64,
              properties: dict[str, str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` in parallel by ranges of the integer ``key``.

    Rows outside the bounds (written after the bounds were taken) still land in
    the first or last range, as Spark's JDBC reader leaves both ends open.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, min(num_partitions, int(hi) - int(lo) + 1)),
                           properties=props)


def jdbc_load(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
              batch_rows: int = 1000, writers: int | None = None) -> None:
    """Append ``df`` to ``table`` with batched inserts from ``writers`` parallel tasks."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_rows)
    out = df.coalesce(writers) if writers else df
    out.write.mode("append").jdbc(url, table, properties=props)


def load_dimensions(groups: DataFrame, classes: DataFrame, families: DataFrame, url: str,
                    schema: str, properties: dict[str, str] | None = None) -> None:
    """Append groups, then classes, then families, so every parent exists first."""
    for df, table in ((groups, "item_grupo"), (classes, "item_clase"), (families, "item_familia")):
        jdbc_load(df, url, f"{schema}.{table}", properties)
