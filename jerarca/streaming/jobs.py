"""Structured Streaming jobs that keep the batch results current.

Sources are Parquet folders read as file streams; ``max_files`` bounds the
files per micro-batch. Every job checkpoints its progress, so a stopped query
restarts where it left off. Rows go to Spark's file sink, which commits every batch
once, or to a log that only gets what it lacks, so a repeated batch adds nothing.
No watermark is used, so a late change is never dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jerarca.operators.audit import audit_records
from jerarca.operators.lookup import code_index, resolve_codes
from jerarca.streaming import rooms

FALLBACK_USER = "db_user"
AUDIT_BUCKET = 1_000_000  # audit ids per folder of the audit table
CODE_BUCKETS = 64  # buckets of the stored code index


def read_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder`` (optionally only files matching
    ``file_glob``), with the schema of the data already there."""
    batch_reader = spark.read
    reader = spark.readStream
    if file_glob:
        batch_reader = batch_reader.option("pathGlobFilter", file_glob)
        reader = reader.option("pathGlobFilter", file_glob)
    schema = batch_reader.parquet(folder).schema
    reader = reader.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- activation lookup

def activation_rows(codes: DataFrame, items: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """The code-list rows with their resolved ids."""
    return resolve_codes(codes, items, index=index).select(
        "row_seq", "CODIGO_ITEM", "DESCRIPCION", "CANTIDAD", "id_item")


def store_code_index(items: DataFrame, out_dir: str) -> str:
    """Write the code index of ``items`` in buckets, so that no micro-batch shuffles it, and return its table's name."""
    name = f"code_index_{uuid.uuid4().hex}"
    (code_index(items).repartition(CODE_BUCKETS, "_code").write.bucketBy(CODE_BUCKETS, "_code").sortBy("_code")
     .format("parquet").option("path", f"{out_dir}/{name}").saveAsTable(name))
    return name


def activation_lookup_stream(stream: DataFrame, items: DataFrame, out_dir: str,
                             available_now: bool = True):
    """Resolve streamed code-list rows against a fixed item table into an append-only sink."""
    spark, name = items.sparkSession, store_code_index(items, out_dir)
    writer = (activation_rows(stream, items, spark.table(name)).writeStream.format("parquet").outputMode("append")
              .option("path", f"{out_dir}/annotated").option("checkpointLocation", f"{out_dir}/_checkpoint"))
    query = _run(writer, available_now)
    if available_now:
        spark.sql(f"DROP TABLE {name}")  # the catalog's entry; the files stay
    return query


# ---------------------------------------------------------------- audit log

def read_if_present(spark: SparkSession, path: str, schema: StructType | None = None,
                    base: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet.

    Where ``path`` names folders of a partitioned table, ``base`` is that table's own.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return (reader.option("basePath", base) if base else reader).parquet(path)
    except AnalysisException:
        return None


def append_new_audit(batch: DataFrame, batch_id: int, audit_path: str, fallback_user: str) -> None:
    """Append the audit records of a batch's changes not logged yet.

    Repeated seqs in the batch collapse to one; seqs already in the audit table
    are skipped, so a retried batch appends nothing twice. The audit table is
    partitioned by id range, which lets the anti join read only the folders the
    batch's ids fall in.
    """
    spark = batch.sparkSession
    records = audit_records(batch.dropDuplicates(["seq"]), fallback_user)
    records = records.withColumn("id_bucket", F.floor(F.col("id_auditoria") / AUDIT_BUCKET))
    existing = read_if_present(spark, audit_path)
    if existing is not None:
        # Only the id folders this batch writes to can hold its ids (one row per folder).
        buckets = [r[0] for r in records.select("id_bucket").distinct().collect()]
        existing = existing.where(F.col("id_bucket").isin(buckets)).select("id_auditoria")
        records = records.join(existing, "id_auditoria", "left_anti")
    records.write.mode("append").partitionBy("id_bucket").parquet(audit_path)


def dimension_audit_stream(stream: DataFrame, out_dir: str, fallback_user: str = FALLBACK_USER,
                           available_now: bool = True):
    """Keep the audit table current from the dimension change feed."""
    audit_path = f"{out_dir}/items_grupos_auditoria_cambios"
    writer = (stream.writeStream
              .foreachBatch(lambda b, i: append_new_audit(b, i, audit_path, fallback_user))
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    return _run(writer, available_now)


# ---------------------------------------------------------------- rooms and dimensions

def logged_stretches(rows: DataFrame, path: str) -> DataFrame:
    """The log at ``path`` as far as it has the stretches of ``rows``, which have its columns.

    Only these folders are listed and read, however long the log is.
    """
    stretches = [r[0] for r in rows.select("stretch").distinct().collect()]
    folders = f"{path}/stretch={{{','.join(map(str, stretches))}}}"
    log = read_if_present(rows.sparkSession, folders, rows.schema, path) if stretches else None
    return rows.limit(0) if log is None else log


def append_room_changes(batch: DataFrame, path: str) -> None:
    """Append to the room log at ``path`` what it lacks of a batch's changes and the versions they end."""
    new = rooms.new_log_rows(batch, logged_stretches(rooms.room_log(batch), path))
    new.write.mode("append").partitionBy("stretch").parquet(path)


def append_dimension_changes(batch: DataFrame, path: str) -> None:
    """Append to the log at ``path`` the changes of a batch that it lacks, each once."""
    rows = batch.withColumn("stretch", rooms.stretch())
    fresh = rows.dropDuplicates(["seq"]).join(logged_stretches(rows, path).select("seq"), "seq", "left_anti")
    fresh.write.mode("append").partitionBy("stretch").parquet(path)


def _appended(stream: DataFrame, append: Callable[[DataFrame, str], None], path: str, out_dir: str,
              available_now: bool):
    """Give every micro-batch to ``append`` with the log at ``path``."""
    return _run(stream.writeStream.foreachBatch(lambda batch, _: append(batch, path))
                .option("checkpointLocation", f"{out_dir}/_checkpoint"), available_now)


def room_history_stream(stream: DataFrame, out_dir: str, available_now: bool = True):
    """Maintain the log behind room history and the current room table; see :mod:`jerarca.streaming.rooms`."""
    return _appended(stream, append_room_changes, f"{out_dir}/rooms", out_dir, available_now)


def dimension_change_stream(stream: DataFrame, out_dir: str, available_now: bool = True):
    """Keep every dimension change once, whatever its order and number of deliveries.

    The table of a batch's changes is all that a batch commits. The dimension
    tables, annulled items and audit log follow from it together, so none can be
    ahead of another, and a restart can't apply a change twice.
    """
    return _appended(stream, append_dimension_changes, f"{out_dir}/changes", out_dir, available_now)
