"""Room history as a log that every micro-batch appends to.

A micro-batch appends its new changes, and one row for each version that they end, in
a single write. Nothing is rewritten: a late change that ends a version earlier adds a
row of its own, and readers take the earliest change that ends a version. What a batch
appends is what the log lacks, so a repeated batch appends nothing.

The log has a folder for each stretch of consecutive ``seq`` values, and a batch only reads
those it has changes in: its cost does not grow with the log. A room with very many changes
is spread over many tasks. Readers carry the ends across stretches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jerarca.operators.rooms import HISTORY_COLUMNS, ROOM_KEY, closing_time, current_state

#: Consecutive ``seq`` values whose changes share a folder of the log.
STRETCH = 100_000


def stretch() -> F.Column:
    """The folder of a change."""
    return F.floor(F.col("seq") / STRETCH).cast("long")


def room_log(changes: DataFrame) -> DataFrame:
    """Room changes as rows of the log; ``ended_by`` is set only in rows that tell a version's end."""
    return (changes.withColumn("closing_time", closing_time()).withColumn("ended_by", F.lit(None).cast("long"))
            .withColumn("stretch", stretch()))


def new_log_rows(batch: DataFrame, log: DataFrame) -> DataFrame:
    """What ``log``, as far as it has the stretches of ``batch``, lacks: changes, and ends of versions."""
    logged = log.where("ended_by is null")
    fresh = room_log(batch.dropDuplicates(["seq"])).join(logged.select("seq"), "seq", "left_anti")
    slim = ["seq", ROOM_KEY, "stretch", "op", "closing_time"]
    later = (Window.partitionBy(ROOM_KEY, "stretch").orderBy(F.col("seq").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    closer = F.when(F.col("closing_time").isNotNull(), F.col("seq"))
    ends = (logged.select(slim).unionByName(fresh.select(slim))
            .withColumn("ended_by", F.last(closer, ignorenulls=True).over(later))
            .where(F.col("op").isin("INSERT", "UPDATE") & F.col("ended_by").isNotNull()))
    told = log.where("ended_by is not null").select("seq", "ended_by")
    due = ends.join(told, ["seq", "ended_by"], "left_anti").select("seq", ROOM_KEY, "stretch", "ended_by")
    return fresh.unionByName(due, allowMissingColumns=True)


def history_view(log: DataFrame) -> DataFrame:
    """Room history from the logged changes and ends."""
    changes = log.where("ended_by is null")
    ends = log.where("ended_by is not null").groupBy("seq").agg(F.min("ended_by").alias("_end"))
    closers = changes.where("closing_time is not null")
    # Versions that no change of their own stretch ends take the first one of a later stretch.
    firsts = closers.groupBy(F.col(ROOM_KEY).alias("_room"), F.col("stretch").alias("_of")).agg(F.min("seq").alias("_first"))
    stretches = changes.select(F.col(ROOM_KEY).alias("_room"), F.col("stretch").alias("_of")).distinct()
    later = Window.partitionBy("_room").orderBy(F.col("_of").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = (stretches.join(firsts, ["_room", "_of"], "left")
               .withColumn("_later", F.last("_first", ignorenulls=True).over(later)))
    versions = changes.where(F.col("op").isin("INSERT", "UPDATE"))
    ended = (versions.join(ends, "seq", "left")
             .join(carried, (F.col(ROOM_KEY) == F.col("_room")) & (F.col("stretch") == F.col("_of")), "left")
             .withColumn("_end", F.coalesce("_end", "_later")))
    times = closers.select(F.col("seq").alias("_closer"), F.col("closing_time").alias("fecha_final"))
    return (ended.join(times, F.col("_end") == F.col("_closer"), "left")
            .withColumn("fecha_inicio", F.coalesce("fecha_modificacion", "changed_at")).select(*HISTORY_COLUMNS))


def current_view(log: DataFrame) -> DataFrame:
    """The current room table from the logged changes."""
    return current_state(log.where("ended_by is null"))
