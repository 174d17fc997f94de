"""Room versions in force, and what was in force at given times.

The version of a room in force at a time is the valid one with the highest
``seq``. A version ends when a later one starts, so whichever started last by
``seq`` among those begun is still valid. In force are therefore the versions that
start with a higher ``seq`` than all that started before them.

Lookups by time sort starts and times together and take the last start before each
time. They run over bounded stretches of time (``jerarca.operators.ordered``), so
neither a room with very many versions nor one with very many assets fills a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jerarca.operators.ordered import (nearest_earlier, nearest_later, running_max_earlier, running_total_earlier,
                                       segment_width)
from jerarca.operators.rooms import ROOM_KEY


def microseconds(time: str) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's zone is."""
    return F.expr(f"unix_date(to_date({time})) * 86400000000L + hour({time}) * 3600000000L"
                  f" + minute({time}) * 60000000L + cast(extract(SECOND FROM {time}) * 1000000 AS BIGINT)")


def versions_in_force(history: DataFrame) -> DataFrame:
    """Versions that were ever in force, with ``desde`` and ``hasta`` (NULL: still so) of that period.

    The periods of a room follow each other without gaps or overlaps.
    """
    rest = [c for c in history.columns if c not in (ROOM_KEY, "seq", "fecha_inicio", "fecha_final")]
    begun = (history.where(F.col("fecha_inicio").isNotNull()).groupBy(ROOM_KEY, F.col("fecha_inicio").alias("desde"))
             .agg(F.max(F.struct("seq", *rest)).alias("_v")).select(ROOM_KEY, "desde", "_v.*")
             .withColumn("_at", microseconds("desde")))
    width = segment_width(begun, "_at")
    ranked = running_max_earlier(begun, ROOM_KEY, "_at", F.col("seq"), "_highest", width)
    in_force = ranked.where(F.col("_highest").isNull() | (F.col("seq") > F.col("_highest"))).drop("_highest")
    return nearest_later(in_force, ROOM_KEY, "_at", F.col("desde"), "hasta", width).drop("_at")


def last_started(times: DataFrame, starts: DataFrame, key: str, value: Column, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the last row of ``starts`` that began at or before each time of its key.

    ``times`` has ``key`` and ``time``; ``starts`` has ``key`` and ``desde``. ``out`` is NULL
    before the first start. ``value`` must not be NULL; wrap what may be in a struct.
    """
    # Starts take even places and times odd ones, so a start counts at its own moment.
    begun = starts.select(key, (microseconds("desde") * 2).alias("_at"), value.alias("_value"))
    asked = times.withColumn("_at", microseconds("time") * 2 + 1)
    both = asked.unionByName(begun, allowMissingColumns=True)
    found = nearest_earlier(both, key, "_at", F.col("_value"), out, segment_width(both, "_at"))
    return found.where(F.col("_at") % 2 != 0).drop("_at", "_value")


def room_at_registration(assets: DataFrame, versions: DataFrame) -> DataFrame:
    """Each asset with ``seq``, ``nombre`` and ``id_responsable_ambiente`` of its room when it was registered.

    ``versions`` are those in force. Assets without a room or time, or registered
    before their room's first version, get NULLs.
    """
    columns = ["seq", "nombre", "id_responsable_ambiente"]
    slim = assets.select("id_patrimonio_bien", ROOM_KEY, "fecha_registro")
    placed = F.col(ROOM_KEY).isNotNull() & F.col("fecha_registro").isNotNull()
    # Assets registered together are looked up once.
    times = slim.where(placed).select(ROOM_KEY, F.col("fecha_registro").alias("time")).distinct()
    found = last_started(times, versions, ROOM_KEY, F.struct(*columns), "_room").select(
        F.col(ROOM_KEY).alias("_key"), F.col("time").alias("_time"), "_room")
    known = slim.where(placed).join(found, (F.col(ROOM_KEY) == F.col("_key"))
                                    & (F.col("fecha_registro") == F.col("_time")), "left")
    unplaced = slim.where(~placed).withColumn("_room", F.lit(None).cast(found.schema["_room"].dataType))
    return (known.select(*unplaced.columns).unionByName(unplaced)
            .select("id_patrimonio_bien", ROOM_KEY, *[F.col(f"_room.{c}").alias(c) for c in columns]))


def handovers(versions: DataFrame, assets: DataFrame) -> DataFrame:
    """Periods in which one person answered for a room, with registered assets taken over and added.

    ``versions`` are those in force. Neighbouring ones with the same person, or both with none, make one period.
    """
    person = "id_responsable_ambiente"
    versions = versions.withColumn("_at", microseconds("desde"))
    width = segment_width(versions, "_at")
    before = nearest_earlier(versions, ROOM_KEY, "_at", F.struct(person), "_before", width)
    changed = F.col("_before").isNull() | ~F.col(f"_before.{person}").eqNullSafe(F.col(person))
    starts = before.where(changed).select(ROOM_KEY, "desde", person, "_at")
    periods = nearest_later(starts, ROOM_KEY, "_at", F.col("desde"), "hasta", width)

    registered = assets.where((F.col("estado_patrimonio_bien") == "R") & F.col(ROOM_KEY).isNotNull()
                              & F.col("fecha_registro").isNotNull())
    counts = registered.groupBy(ROOM_KEY, F.col("fecha_registro").alias("time")).agg(F.count(F.lit(1)).alias("_n"))
    added = (last_started(counts, periods, ROOM_KEY, F.col("desde"), "desde")
             .groupBy(ROOM_KEY, "desde").agg(F.sum("_n").alias("_n")))
    # One row per period, and one without a start for what was there before the first.
    first = F.lit(None).cast("timestamp_ntz")
    pieces = (periods.select(ROOM_KEY, "desde", "hasta", person, F.lit(0).cast("long").alias("_n"))
              .unionByName(added.select(ROOM_KEY, "desde", first.alias("hasta"), F.lit(None).cast("int").alias(person), "_n"))
              .groupBy(ROOM_KEY, "desde").agg(F.max("hasta").alias("hasta"), F.max(person).alias(person), F.sum("_n").alias("added"))
              .withColumn("_at", F.coalesce(microseconds("desde"), F.lit(-2 ** 62))))
    total = running_total_earlier(pieces, ROOM_KEY, "_at", F.col("added"), "taken_over", width)
    return total.where(F.col("desde").isNotNull()).select(ROOM_KEY, "desde", "hasta", person, "taken_over", "added")
