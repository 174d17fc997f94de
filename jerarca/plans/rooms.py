"""Room history jobs: versioned history, incremental merge and history reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.operators import rooms as R
from jerarca.runtime import run_dir, write_table
from jerarca.sources.tables import ROOM_COLUMNS, read_table

DEFAULT_AS_OF = dt.datetime(2025, 6, 30, 0, 0, 0)


def room_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned history of the room feed, written as a table partitioned by nothing
    but sorted by room within files, so readers of one room skip row groups."""
    history = R.room_history(read_table(spark, base_dir, "ambiente_changes"))
    return write_table(history, f"{run_dir(spark, 'room_history')}/history",
                       sort_within=[R.ROOM_KEY, "seq"])


def median_seq(changes: DataFrame) -> int:
    """Approximate median of the distinct seqs, computed as a distributed sketch."""
    return changes.select(F.percentile_approx("seq", 0.5, 10000)).first()[0]


def room_history_merge(spark: SparkSession, base_dir: str, split_seq: int | None = None) -> DataFrame:
    """History up to ``split_seq``, then the later changes merged into a new snapshot."""
    changes = R.distinct_changes(read_table(spark, base_dir, "ambiente_changes")).persist()
    s = split_seq if split_seq is not None else median_seq(changes)
    out = run_dir(spark, "room_history_merge")
    existing = write_table(R.build_history(changes.where(F.col("seq") <= s)), f"{out}/snapshot_0")
    merged = R.merge_history(existing, changes.where(F.col("seq") > s))
    result = write_table(merged, f"{out}/snapshot_1")
    changes.unpersist()
    return result


def room_state_as_of(spark: SparkSession, base_dir: str, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every room as it was at ``at``."""
    return R.state_as_of(R.room_history(read_table(spark, base_dir, "ambiente_changes")), at)


def room_open_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rooms left with more than one open version."""
    return R.open_versions(R.room_history(read_table(spark, base_dir, "ambiente_changes")))


def late_room_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-order room changes, written to a quarantine table."""
    late = R.late_changes(read_table(spark, base_dir, "ambiente_changes"))
    return write_table(late, f"{run_dir(spark, 'late_room_changes')}/quarantine")


def room_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current room table from the whole feed (batch form of the streaming job)."""
    return R.current_state(R.distinct_changes(read_table(spark, base_dir, "ambiente_changes")))


# ---------------------------------------------------------------- reference SQL

_IMAGE = ", ".join(ROOM_COLUMNS)

ROOM_HISTORY_SQL = f"""
WITH ch AS (SELECT DISTINCT ON (seq) * FROM ambiente_changes ORDER BY seq),
ends AS (
  SELECT *, last(CASE WHEN op = 'UPDATE' THEN fecha_modificacion END IGNORE NULLS) OVER (
           PARTITION BY id_patrimonio_ambiente ORDER BY seq DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fecha_final
  FROM ch
)
SELECT seq, id_patrimonio_ambiente, {_IMAGE}, coalesce(fecha_modificacion, changed_at) AS fecha_inicio,
       fecha_final
FROM ends WHERE op IN ('INSERT', 'UPDATE')
"""

ROOM_HISTORY_MERGE_SQL = ROOM_HISTORY_SQL

ROOM_STATE_AS_OF_SQL = f"""
WITH h AS ({ROOM_HISTORY_SQL}),
v AS (
  SELECT *, row_number() OVER (PARTITION BY id_patrimonio_ambiente ORDER BY seq DESC) AS rn
  FROM h WHERE fecha_inicio <= TIMESTAMP '2025-06-30 00:00:00'
    AND (fecha_final IS NULL OR fecha_final > TIMESTAMP '2025-06-30 00:00:00')
)
SELECT id_patrimonio_ambiente, seq, {_IMAGE}, fecha_inicio FROM v WHERE rn = 1
"""

ROOM_OPEN_VERSIONS_SQL = f"""
WITH h AS ({ROOM_HISTORY_SQL})
SELECT id_patrimonio_ambiente, count(*) AS open_versions, list_sort(list(seq)) AS seqs
FROM h WHERE fecha_final IS NULL GROUP BY 1 HAVING count(*) > 1
"""

LATE_ROOM_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT ON (seq) * FROM ambiente_changes ORDER BY seq),
p AS (
  SELECT *, max(changed_at) OVER (PARTITION BY id_patrimonio_ambiente ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_changed_at
  FROM ch
)
SELECT seq, id_patrimonio_ambiente, op, changed_at, max_prior_changed_at
FROM p WHERE max_prior_changed_at > changed_at
"""

ROOM_CURRENT_STATE_SQL = f"""
WITH ch AS (SELECT DISTINCT ON (seq) * FROM ambiente_changes ORDER BY seq),
l AS (
  SELECT *, row_number() OVER (PARTITION BY id_patrimonio_ambiente ORDER BY seq DESC) AS rn FROM ch
)
SELECT id_patrimonio_ambiente, seq, {_IMAGE}, fecha_modificacion FROM l WHERE rn = 1 AND op <> 'DELETE'
"""
