"""Versioned room history (slowly changing dimension, type 2) from a change feed.

Every INSERT or UPDATE gives a version that starts at its modification time
(else the change time) and ends at the modification time of the room's first
later UPDATE that has one. Per-room scans in ``seq`` order run over bounded
seq segments (``jerarca.operators.ordered``), so a room with a large share of
all changes is still spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jerarca.operators.ordered import nearest_later, running_max_earlier, segment_width
from jerarca.sources.tables import ROOM_COLUMNS

ROOM_KEY = "id_patrimonio_ambiente"
HISTORY_COLUMNS = ["seq", ROOM_KEY, *ROOM_COLUMNS, "fecha_inicio", "fecha_final"]


def distinct_changes(feed: DataFrame) -> DataFrame:
    """One row per ``seq``: repeated deliveries of a change are copies."""
    return feed.dropDuplicates(["seq"])


def closing_time() -> F.Column:
    """The modification time of an UPDATE that has one; NULL for other changes."""
    return F.when(F.col("op") == F.lit("UPDATE"), F.col("fecha_modificacion"))


def build_history(changes: DataFrame, width: int | None = None) -> DataFrame:
    """Versions with validity intervals from distinct changes of any set of rooms."""
    width = width or segment_width(changes, "seq")
    with_end = nearest_later(changes, ROOM_KEY, "seq", closing_time(), "fecha_final", width)
    return (with_end.where(F.col("op").isin("INSERT", "UPDATE"))
            .withColumn("fecha_inicio", F.coalesce("fecha_modificacion", "changed_at"))
            .select(*HISTORY_COLUMNS))


def room_history(feed: DataFrame) -> DataFrame:
    """Versioned history of the whole feed (repeated deliveries counted once)."""
    return build_history(distinct_changes(feed))


def merge_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch of later changes to existing history without rebuilding it.

    Open versions of a room that the batch updates with a modification time
    close at the first such time; the batch's own versions are appended.
    Requires every batch ``seq`` to follow the history's changes of that room.
    """
    closers = (batch.where(closing_time().isNotNull())
               .groupBy(F.col(ROOM_KEY).alias("_room"))
               .agg(F.min_by(closing_time(), F.col("seq")).alias("_closes_at")))
    closed = (history.join(closers, history[ROOM_KEY] == closers["_room"], "left")
              .withColumn("fecha_final", F.when(F.col("fecha_final").isNull(), F.col("_closes_at"))
                          .otherwise(F.col("fecha_final")))
              .select(*HISTORY_COLUMNS))
    return closed.unionByName(build_history(batch))


def state_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """Per room, the valid version at ``at`` with the highest seq."""
    t = F.lit(at).cast("timestamp_ntz")
    valid = history.where((F.col("fecha_inicio") <= t)
                          & (F.col("fecha_final").isNull() | (F.col("fecha_final") > t)))
    keep = ["seq", *ROOM_COLUMNS, "fecha_inicio"]
    best = F.max(F.struct(*[F.col(c) for c in keep]))
    return (valid.groupBy(ROOM_KEY).agg(best.alias("_v"))
            .select(ROOM_KEY, *[F.col(f"_v.{c}").alias(c) for c in keep]))


def open_versions(history: DataFrame) -> DataFrame:
    """Rooms with two or more open versions, with their seqs ascending."""
    return (history.where(F.col("fecha_final").isNull())
            .groupBy(ROOM_KEY)
            .agg(F.count(F.lit(1)).alias("open_versions"),
                 F.sort_array(F.collect_list("seq")).alias("seqs"))
            .where(F.col("open_versions") > 1))


def late_changes(feed: DataFrame, width: int | None = None) -> DataFrame:
    """Changes with an earlier ``changed_at`` than some lower-seq change of the room."""
    changes = distinct_changes(feed)
    width = width or segment_width(changes, "seq")
    with_prior = running_max_earlier(changes, ROOM_KEY, "seq", F.col("changed_at"),
                                     "max_prior_changed_at", width)
    return (with_prior.where(F.col("max_prior_changed_at") > F.col("changed_at"))
            .select("seq", ROOM_KEY, "op", "changed_at", "max_prior_changed_at"))


def current_state(changes: DataFrame) -> DataFrame:
    """Per room, the image of its highest-seq change, absent when that is a DELETE."""
    keep = ["seq", "op", *ROOM_COLUMNS, "fecha_modificacion"]
    last = F.max(F.struct(*[F.col(c) for c in keep]))
    latest = changes.groupBy(ROOM_KEY).agg(last.alias("_c"))
    return (latest.where(F.col("_c.op") != F.lit("DELETE"))
            .select(ROOM_KEY, *[F.col(f"_c.{c}").alias(c) for c in keep if c != "op"]))
