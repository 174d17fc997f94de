"""Streaming jobs run over a folder's tables until the available input is consumed.

Each job reads its feed as a file stream, runs to the end of the available
input (``availableNow``), and returns the resulting table. ``max_files`` sets
how many source files one micro-batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jerarca.operators.audit import audit_records
from jerarca.plans.cascade import run_cascade
from jerarca.runtime import run_dir
from jerarca.sources.tables import read_table
from jerarca.streaming import jobs as J
from jerarca.streaming import rooms


def _stream(spark: SparkSession, base_dir: str, name: str, max_files: int) -> DataFrame:
    """Table ``name`` of ``base_dir``, one file or a folder of them, read as a file stream."""
    return J.read_stream(spark, f"{base_dir}/{name}.parquet*", max_files=max_files)


def activation_lookup_stream(spark: SparkSession, base_dir: str, max_files: int = 1) -> DataFrame:
    """Code-list rows resolved as they stream in, read back from the append-only sink."""
    out = run_dir(spark, "activation_lookup_stream")
    stream = _stream(spark, base_dir, "item_activar", max_files)
    items = read_table(spark, base_dir, "item_master")
    J.activation_lookup_stream(stream, items, out)
    schema = J.activation_rows(read_table(spark, base_dir, "item_activar"), items).schema
    return spark.read.schema(schema).parquet(f"{out}/annotated")


def dimension_audit_stream(spark: SparkSession, base_dir: str, max_files: int = 1) -> DataFrame:
    """The audit table kept current from the streamed dimension change feed."""
    out = run_dir(spark, "dimension_audit_stream")
    J.dimension_audit_stream(_stream(spark, base_dir, "catalog_changes", max_files), out)
    # An empty feed leaves no file to take the columns from.
    schema = audit_records(read_table(spark, base_dir, "catalog_changes"), J.FALLBACK_USER).schema
    return spark.read.schema(schema).parquet(f"{out}/items_grupos_auditoria_cambios").select(schema.names)


def _room_log(spark: SparkSession, base_dir: str, max_files: int, job: str) -> DataFrame:
    """Stream the whole room feed and read what the job logged."""
    out = run_dir(spark, job)
    stream = _stream(spark, base_dir, "ambiente_changes", max_files)
    J.room_history_stream(stream, out)
    return spark.read.schema(rooms.room_log(stream).schema).parquet(f"{out}/rooms")


def room_history_stream(spark: SparkSession, base_dir: str, max_files: int = 1) -> DataFrame:
    """Versioned room history maintained from the streamed room feed."""
    return rooms.history_view(_room_log(spark, base_dir, max_files, "room_history_stream"))


def room_current_state_stream(spark: SparkSession, base_dir: str, max_files: int = 1) -> DataFrame:
    """The current room table maintained from the streamed room feed."""
    return rooms.current_view(_room_log(spark, base_dir, max_files, "room_current_state_stream"))


def cascade_deactivation_stream(spark: SparkSession, base_dir: str, max_files: int = 1) -> DataFrame:
    """Dimension activity after the streamed feed and its cascades.

    The dimension tables, annulled items and audit log are written from the changes
    that the stream has committed.
    """
    out = run_dir(spark, "cascade_deactivation_stream")
    stream = _stream(spark, base_dir, "catalog_changes", max_files)
    J.dimension_change_stream(stream, out)
    changes = spark.read.schema(stream.schema).parquet(f"{out}/changes")
    start = [read_table(spark, base_dir, table) for table in ("item_grupo", "item_clase", "item_familia")]
    return run_cascade(spark, *start, read_table(spark, base_dir, "item_master"), changes, f"{out}/tables").state
