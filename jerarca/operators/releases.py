"""Loading a newer catalog release into dimensions that already hold members.

A member that the tables hold keeps its row and its id, whatever became of it
since; only unknown members are appended, numbered on from the highest id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jerarca.operators.hierarchy import code_prefix, family_sequence, first_key_per_name, recode_item_type
from jerarca.operators.keys import assign_surrogate_keys, key_high_water_mark

# What makes two members of a dimension the same, in the order that numbers new ones.
GROUP_IDENTITY = ["tipo", "codigo_grupo", "descripcion_grupo", "tipo_bien"]
CLASS_IDENTITY = ["id_grupo", "codigo_clase", "nombre_clase"]
FAMILY_IDENTITY = ["id_clase", "secuencia_familia", "nombre_familia", "codigo_familia"]


def append_members(existing: DataFrame, members: DataFrame, key: str, identity: list[str],
                   blank_is_null: bool = False) -> DataFrame:
    """``existing`` with the ``members`` it lacks appended, and ``is_new`` marking those.

    Members are compared by all ``identity`` columns, NULLs being equal. With
    ``blank_is_null``, for tables that store NULL text as '', the two are equal
    as well and new members are stored that way. New members are active.
    """
    def stored(c: Column) -> Column:
        return F.coalesce(c, F.lit("")) if blank_is_null else c

    held = existing.select(*[stored(F.col(c)).alias(f"_{c}") for c in identity])
    same = reduce(Column.__and__, [stored(F.col(c)).eqNullSafe(F.col(f"_{c}")) for c in identity])
    unknown = members.select(*identity).distinct().join(held, same, "left_anti")
    next_id = key_high_water_mark(existing, key).first()["next_id"]
    values = {c: stored(F.col(c)) for c in identity} | {key: F.col(key), "activo": F.lit(True)}
    added = assign_surrogate_keys(unknown, identity, key, start=next_id).select(
        *[values[c].cast(existing.schema[c].dataType).alias(c) for c in existing.columns],
        F.lit(True).alias("is_new"))
    return existing.withColumn("is_new", F.lit(False)).unionByName(added)


def with_parent(members: DataFrame, parents: DataFrame, member_name: str, parent_name: str,
                parent_key: str) -> DataFrame:
    """Add the lowest ``parent_key`` whose name is exactly the member's; 1 where there is none."""
    by_name = first_key_per_name(parents, parent_name, parent_key)
    return (members.join(by_name, F.col(member_name) == F.col("_parent_name"), "left")
            .withColumn(parent_key, F.coalesce(parent_key, F.lit(1)).cast("int")).drop("_parent_name"))


def catalog_groups(catalog: DataFrame) -> DataFrame:
    """The groups of a catalog under the column names of the group table."""
    return catalog.select(F.col("TIPO_BIEN").alias("tipo"), F.col("GRUPO_BIEN").alias("codigo_grupo"),
                          F.col("NOMBRE_GRUPO").alias("descripcion_grupo"),
                          recode_item_type("TIPO_ITEM").alias("tipo_bien"))


def catalog_classes(catalog: DataFrame, groups: DataFrame) -> DataFrame:
    """The classes of a catalog under the column names of the class table, linked to ``groups``."""
    named = catalog.select(F.col("CLASE_BIEN").alias("codigo_clase"), F.col("NOMBRE_CLASE").alias("nombre_clase"),
                           "NOMBRE_GRUPO").distinct()
    return with_parent(named, groups, "NOMBRE_GRUPO", "descripcion_grupo", "id_grupo")


def catalog_families(catalog: DataFrame, classes: DataFrame) -> DataFrame:
    """The families of a catalog under the column names of the family table, linked to ``classes``."""
    named = catalog.select(
        F.col("FAMILIA_BIEN").alias("codigo_familia"), family_sequence(catalog).alias("secuencia_familia"),
        F.col("NOMBRE_FAMILIA").alias("nombre_familia"), "NOMBRE_CLASE").distinct()
    return with_parent(named, classes, "NOMBRE_CLASE", "nombre_clase", "id_clase")


def family_changes(catalog: DataFrame, families: DataFrame) -> DataFrame:
    """Family sequences that the catalog adds, drops or names differently, with both sets of names.

    The unknown family 1 and rows without a sequence take no part.
    """
    def named(df: DataFrame, sequence: Column, name: str, out: str) -> DataFrame:
        rows = df.select(sequence.alias("secuencia_familia"), F.col(name).alias("_name"))
        return (rows.where("secuencia_familia IS NOT NULL").groupBy("secuencia_familia")
                .agg(F.array_sort(F.collect_set("_name")).alias(out)))

    loaded = named(families.where("id_familia IS DISTINCT FROM 1"), F.col("secuencia_familia"),
                   "nombre_familia", "loaded_names")
    offered = named(catalog, family_sequence(catalog), "NOMBRE_FAMILIA", "catalog_names")
    status = (F.when(F.col("loaded_names").isNull(), "new").when(F.col("catalog_names").isNull(), "dropped")
              .when(F.col("loaded_names") != F.col("catalog_names"), "changed"))
    none = F.array().cast("array<string>")
    return (loaded.join(offered, "secuencia_familia", "full").withColumn("status", status)
            .where("status IS NOT NULL")
            .select("secuencia_familia", "status", F.coalesce("loaded_names", none).alias("loaded_names"),
                    F.coalesce("catalog_names", none).alias("catalog_names")))


def with_affected(changes: DataFrame, items: DataFrame, assets: DataFrame) -> DataFrame:
    """Add the active items whose code leads to each changed sequence, and those items' assets.

    Assets are counted per item before they meet the items, so an item that
    holds a large share of them costs one row.
    """
    active = items.where("activo_item = 1").select("id_item", code_prefix("cod_item").alias("secuencia_familia"))
    reached = active.join(changes.select("secuencia_familia"), "secuencia_familia", "left_semi")
    per_item = assets.where("id_item IS NOT NULL").groupBy("id_item").agg(F.count(F.lit(1)).alias("_assets"))
    counts = (reached.join(per_item, "id_item", "left").groupBy("secuencia_familia")
              .agg(F.count(F.lit(1)).alias("active_items"), F.sum("_assets").alias("assets")))
    return changes.join(counts, "secuencia_familia", "left").fillna(0, ["active_items", "assets"])
