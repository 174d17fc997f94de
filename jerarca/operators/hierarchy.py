"""Group, class and family dimensions built from a flat catalog, and the
classification of items into families by the prefix of their code.

The distinct members are small next to the catalog, so each level is a
map-side-combined ``distinct`` followed by a distributed gap-free numbering.
Parent ids are looked up by name through a per-name minimum, which keeps the
row count of the child unchanged whatever the parent table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jerarca.operators.keys import assign_surrogate_keys

# How the catalog spells the item type, and the short code the group table stores.
ITEM_TYPE_CODES = {"SUMINISTROS": "SU", "ACTIVOS FIJOS": "AF"}

# The "unknown" member that takes id 1 in each dimension.
SENTINEL_GROUP = {"codigo_grupo": "00", "descripcion_grupo": "SIN GRUPO",
                  "tipo": " SIN TIPO", "tipo_bien": ""}
SENTINEL_CLASS = {"codigo_clase": "00", "nombre_clase": "SIN CLASE", "id_grupo": 1}
SENTINEL_FAMILY = {"codigo_familia": "0000", "secuencia_familia": "00000000",
                   "nombre_familia": "SIN FAMILIA", "id_clase": 1}

GROUP_COLUMNS = ["id_grupo", "codigo_grupo", "descripcion_grupo", "tipo", "tipo_bien", "activo"]
CLASS_COLUMNS = ["id_clase", "codigo_clase", "nombre_clase", "id_grupo", "activo"]
FAMILY_COLUMNS = ["id_familia", "codigo_familia", "secuencia_familia", "nombre_familia",
                  "id_clase", "activo"]


def recode_item_type(c) -> F.Column:
    """Map the catalog's item type names to their codes; other values pass."""
    c = F.col(c) if isinstance(c, str) else c
    out = c
    for name, code in ITEM_TYPE_CODES.items():
        out = F.when(c == F.lit(name), F.lit(code)).otherwise(out)
    return out


def family_sequence(df: DataFrame) -> F.Column:
    """Group, class and family codes joined; NULL when any part is NULL."""
    return F.concat(F.col("GRUPO_BIEN"), F.col("CLASE_BIEN"), F.col("FAMILIA_BIEN"))


def item_labels(catalog: DataFrame) -> DataFrame:
    """Family sequence, item code and ``code - name`` label for every catalog row."""
    seq = family_sequence(catalog)
    code = F.concat(seq, F.col("ITEM_BIEN"))
    return catalog.select(
        "row_seq",
        seq.alias("secuencia_familia"),
        code.alias("codigo_item"),
        F.concat(code, F.lit(" - "), F.col("NOMBRE_ITEM")).alias("label"))


def _sentinel(spark, values: dict, id_col: str, schema_df: DataFrame) -> DataFrame:
    row = {id_col: 1, **values, "activo": True}
    cols = schema_df.columns
    sel = [F.lit(row[c]).cast(schema_df.schema[c].dataType).alias(c) for c in cols]
    return spark.range(1).select(*sel)


def first_key_per_name(dim: DataFrame, name: str, key: str) -> DataFrame:
    """One row per name (as ``_parent_name``) with the lowest key holding it."""
    return dim.groupBy(F.col(name).alias("_parent_name")).agg(F.min(key).alias(key))


def group_members(catalog: DataFrame) -> DataFrame:
    """Distinct raw group tuples of the catalog with the recoded item type."""
    return (catalog.select("GRUPO_BIEN", "NOMBRE_GRUPO", "TIPO_BIEN", "TIPO_ITEM")
            .distinct()
            .withColumn("_item_type_code", recode_item_type("TIPO_ITEM")))


def build_groups(catalog: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Group dimension: distinct (code, name, type, item type) numbered from 2,
    with the sentinel as id 1 and NULL text written as ''.

    With ``keep_raw`` the raw catalog tuple stays alongside, for joining the
    catalog back to its group.
    """
    members = group_members(catalog)
    numbered = assign_surrogate_keys(
        members, ["TIPO_BIEN", "GRUPO_BIEN", "NOMBRE_GRUPO", "_item_type_code", "TIPO_ITEM"],
        "id_grupo", start=2)
    groups = numbered.select(
        F.col("id_grupo").cast("int").alias("id_grupo"),
        F.coalesce("GRUPO_BIEN", F.lit("")).alias("codigo_grupo"),
        F.coalesce("NOMBRE_GRUPO", F.lit("")).alias("descripcion_grupo"),
        F.coalesce("TIPO_BIEN", F.lit("")).alias("tipo"),
        F.coalesce("_item_type_code", F.lit("")).alias("tipo_bien"),
        F.lit(True).alias("activo"),
        *([F.col(c).alias(f"raw_{c}") for c in ("GRUPO_BIEN", "NOMBRE_GRUPO", "TIPO_BIEN",
                                               "TIPO_ITEM")] if keep_raw else []))
    sentinel = _sentinel(catalog.sparkSession, SENTINEL_GROUP, "id_grupo",
                         groups.select(*GROUP_COLUMNS))
    return groups.unionByName(sentinel, allowMissingColumns=keep_raw)


def build_classes(catalog: DataFrame, groups: DataFrame) -> DataFrame:
    """Class dimension: distinct (code, name, group name), linked to the lowest
    group id of that exact name (else 1), numbered from 2 by (group, code, name)."""
    members = catalog.select("CLASE_BIEN", "NOMBRE_CLASE", "NOMBRE_GRUPO").distinct()
    parents = first_key_per_name(groups, "descripcion_grupo", "id_grupo")
    linked = (members.join(parents, members["NOMBRE_GRUPO"] == parents["_parent_name"], "left")
              .withColumn("id_grupo", F.coalesce(F.col("id_grupo"), F.lit(1)).cast("int"))
              .drop("_parent_name"))
    numbered = assign_surrogate_keys(
        linked, ["id_grupo", "CLASE_BIEN", "NOMBRE_CLASE", "NOMBRE_GRUPO"], "id_clase", start=2)
    classes = numbered.select(
        F.col("id_clase").cast("int").alias("id_clase"),
        F.col("CLASE_BIEN").alias("codigo_clase"),
        F.col("NOMBRE_CLASE").alias("nombre_clase"),
        "id_grupo",
        F.lit(True).alias("activo"))
    return classes.unionByName(_sentinel(catalog.sparkSession, SENTINEL_CLASS, "id_clase", classes))


def build_families(catalog: DataFrame, classes: DataFrame) -> DataFrame:
    """Family dimension: distinct (code, sequence, name, type, class name), linked
    to the lowest class id of that exact name (else 1), numbered from 2."""
    members = catalog.select(
        "FAMILIA_BIEN", family_sequence(catalog).alias("_sequence"), "NOMBRE_FAMILIA",
        "TIPO_BIEN", "NOMBRE_CLASE").distinct()
    parents = first_key_per_name(classes, "nombre_clase", "id_clase")
    linked = (members.join(parents, members["NOMBRE_CLASE"] == parents["_parent_name"], "left")
              .withColumn("id_clase", F.coalesce(F.col("id_clase"), F.lit(1)).cast("int"))
              .drop("_parent_name"))
    numbered = assign_surrogate_keys(
        linked, ["id_clase", "_sequence", "NOMBRE_FAMILIA", "TIPO_BIEN", "NOMBRE_CLASE",
                 "FAMILIA_BIEN"],
        "id_familia", start=2)
    families = numbered.select(
        F.col("id_familia").cast("int").alias("id_familia"),
        F.col("FAMILIA_BIEN").alias("codigo_familia"),
        F.col("_sequence").alias("secuencia_familia"),
        F.col("NOMBRE_FAMILIA").alias("nombre_familia"),
        "id_clase",
        F.lit(True).alias("activo"))
    return families.unionByName(
        _sentinel(catalog.sparkSession, SENTINEL_FAMILY, "id_familia", families))


def code_prefix(cod_item) -> F.Column:
    """The item code less its last four characters; NULL for codes of four or fewer."""
    c = F.col(cod_item) if isinstance(cod_item, str) else cod_item
    return F.when(F.length(c) > 4, F.substring(c, F.lit(1), F.length(c) - 4))


def assign_family_by_prefix(items: DataFrame, families: DataFrame,
                            keep_previous: bool = False) -> DataFrame:
    """Give every item the lowest family id whose sequence equals its code prefix.

    No match, or a code of four characters or fewer, gives family 1; a NULL
    code keeps the item's current family. Items are never added or dropped.
    """
    by_sequence = (families.where(F.col("secuencia_familia").isNotNull())
                   .groupBy("secuencia_familia").agg(F.min("id_familia").alias("_match")))
    keyed = items.withColumn("_prefix", code_prefix("cod_item"))
    joined = keyed.join(by_sequence, keyed["_prefix"] == by_sequence["secuencia_familia"], "left")
    new_family = (F.when(F.col("cod_item").isNull(), F.col("id_familia"))
                  .otherwise(F.coalesce(F.col("_match"), F.lit(1))).cast("int"))
    if keep_previous:
        joined = joined.withColumn("previous_id_familia", F.col("id_familia"))
    return joined.withColumn("id_familia", new_family).drop("_prefix", "_match",
                                                            "secuencia_familia")


def prefix_collisions(families: DataFrame) -> DataFrame:
    """Family sequences held by two or more families, with the lowest id and all ids."""
    return (families.where(F.col("secuencia_familia").isNotNull())
            .groupBy("secuencia_familia")
            .agg(F.count(F.lit(1)).alias("families"),
                 F.min("id_familia").alias("winner_id"),
                 F.sort_array(F.collect_list("id_familia")).alias("ids"))
            .where(F.col("families") > 1))


def conflicting_codes(catalog: DataFrame) -> DataFrame:
    """Item codes whose catalog rows hold two or more (item name, family name) pairs."""
    labelled = catalog.select(
        F.concat(family_sequence(catalog), F.col("ITEM_BIEN")).alias("codigo_item"),
        F.struct("NOMBRE_ITEM", "NOMBRE_FAMILIA").alias("_pair"))
    return (labelled.where(F.col("codigo_item").isNotNull())
            .groupBy("codigo_item")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_pair").alias("variants"))
            .where(F.col("variants") > 1))


def coverage_by_group(catalog: DataFrame, groups_raw: DataFrame, classes: DataFrame,
                      families: DataFrame, items: DataFrame) -> DataFrame:
    """Per built group: classes, their families, catalog rows and classified items.

    ``groups_raw`` is :func:`build_groups` with ``keep_raw``; ``items`` carry
    their new ``id_familia``. Both large inputs are aggregated before any join.
    """
    groups = groups_raw.select("id_grupo", *[c for c in groups_raw.columns if c.startswith("raw_")])
    class_counts = classes.groupBy("id_grupo").agg(F.count(F.lit(1)).alias("classes"))
    fam_group = families.select("id_familia", "id_clase").join(
        classes.select("id_clase", "id_grupo"), "id_clase", "left")
    family_counts = fam_group.groupBy("id_grupo").agg(F.count(F.lit(1)).alias("families"))
    raw_cols = ["GRUPO_BIEN", "NOMBRE_GRUPO", "TIPO_BIEN", "TIPO_ITEM"]
    per_tuple = catalog.groupBy(*raw_cols).agg(F.count(F.lit(1)).alias("_n"))
    cond = None
    for c in raw_cols:
        term = per_tuple[c].eqNullSafe(groups[f"raw_{c}"])
        cond = term if cond is None else cond & term
    real_groups = groups.where(F.col("id_grupo") != 1)
    catalog_counts = (per_tuple.join(real_groups, cond, "inner")
                      .groupBy("id_grupo").agg(F.sum("_n").alias("catalog_rows")))
    per_family = items.groupBy("id_familia").agg(F.count(F.lit(1)).alias("_n"))
    item_counts = (per_family.join(fam_group.select("id_familia", "id_grupo"),
                                   "id_familia", "left")
                   .groupBy("id_grupo").agg(F.sum("_n").alias("items")))
    out = groups.select("id_grupo")
    for part in (class_counts, family_counts, catalog_counts, item_counts):
        out = out.join(part, "id_grupo", "left")
    return out.select(
        "id_grupo",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("classes", "families", "catalog_rows", "items")])
