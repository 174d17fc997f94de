"""Bringing the item table up to date: names and codes of a newer catalog, and items switched back on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jerarca.operators.hierarchy import family_sequence
from jerarca.operators.keys import assign_surrogate_keys, key_high_water_mark


def catalog_names(catalog: DataFrame) -> DataFrame:
    """``_code, _name, _first``: the distinct item codes and names of the catalog, with the first row of each."""
    code = F.concat(family_sequence(catalog), F.col("ITEM_BIEN"))
    return (catalog.select(code.alias("_code"), F.col("NOMBRE_ITEM").alias("_name"), "row_seq")
            .where("_code is not null").groupBy("_code", "_name").agg(F.min("row_seq").alias("_first")))


def sync_items(items: DataFrame, names: DataFrame, revisions: DataFrame) -> DataFrame:
    """The item table after the catalog, with ``status``, ``revision`` and the ``replaced_name`` of renamed items.

    An item keeps its name if any catalog row of its code has it. Otherwise it takes the
    code's first name, and ``revision`` is the number under which the old one is kept.
    Codes that no item has become new items, numbered after the highest id in the order
    of their codes; their other columns are NULL.
    """
    codes = names.groupBy("_code").agg(F.min_by("_name", F.when(F.col("_name").isNotNull(), F.col("_first"))).alias("_new"))
    same = names.where("_name is not null").select(F.col("_code").alias("_c"), F.col("_name").alias("_n"))
    highest = revisions.groupBy(F.col("id_item").alias("_of")).agg(F.max("id_corr_historial").alias("_highest"))
    known = (items.join(codes, items["cod_item"] == F.col("_code"), "left")
             .join(same, (F.col("cod_item") == F.col("_c")) & (F.col("nomb_item") == F.col("_n")), "left")
             .join(highest, F.col("id_item") == F.col("_of"), "left"))
    renamed = F.col("_new").isNotNull() & F.col("_c").isNull()
    status = F.when(F.col("_code").isNull(), "absent").when(renamed, "renamed").otherwise("same")
    known = (known.withColumn("status", status)
             .withColumn("revision", F.when(renamed, F.coalesce(F.col("_highest") + 1, F.lit(1))).cast("int"))
             .withColumn("replaced_name", F.when(renamed, F.col("nomb_item")))
             .withColumn("nomb_item", F.when(renamed, F.col("_new")).otherwise(F.col("nomb_item")))
             .select(*items.columns, "status", "revision", "replaced_name"))
    missing = codes.join(items.select("cod_item"), F.col("_code") == F.col("cod_item"), "left_anti")
    start = key_high_water_mark(items, "id_item").first()["next_id"]
    added = assign_surrogate_keys(missing, ["_code"], "id_item", start=start).select(
        "id_item", F.col("_code").alias("cod_item"), F.col("_new").alias("nomb_item"), F.lit("new").alias("status"))
    return known.unionByName(added, allowMissingColumns=True)


def reactivate_items(items: DataFrame, listed: DataFrame, families: DataFrame) -> DataFrame:
    """The item table with the ``listed`` ids switched on, ``reactivated`` and ``familia_activa``.

    An item that was not active loses the time, reason and author of its annulment. Its
    family's own state is only shown.
    """
    wanted = listed.select(F.col("id_item").alias("_listed")).distinct()
    state = families.select(F.col("id_familia").alias("_family"), F.col("activo").alias("familia_activa"))
    joined = (items.join(wanted, items["id_item"] == F.col("_listed"), "left")
              .join(state, F.col("id_familia") == F.col("_family"), "left")
              .withColumn("reactivated", F.col("_listed").isNotNull() & ~F.col("activo_item").eqNullSafe(F.lit(1))))
    after = {"activo_item": F.lit(1), "sys_fech_anulcion": F.lit(None), "motivo_anulacion": F.lit(None),
             "id_per_anula": F.lit(None)}
    columns = [F.when(F.col("reactivated"), after[name]).otherwise(F.col(name)).alias(name) if name in after else name
               for name in items.columns]
    return joined.select(*columns, "reactivated", "familia_activa")
