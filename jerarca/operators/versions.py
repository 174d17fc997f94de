"""A change feed from two versions of the dimension tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jerarca.operators.audit import TABLE_COLUMNS, TABLE_KEYS
from jerarca.operators.keys import assign_surrogate_keys

_IMAGE = {"id_grupo": "int", "codigo_grupo": "string", "descripcion_grupo": "string", "tipo": "string",
          "tipo_bien": "string", "id_clase": "int", "codigo_clase": "string", "nombre_clase": "string",
          "id_familia": "int", "codigo_familia": "string", "secuencia_familia": "string", "nombre_familia": "string",
          "activo": "boolean"}


def row_changes(old: DataFrame, new: DataFrame, table: str) -> DataFrame:
    """``table_name, id, op, before, after`` for each row of ``table`` that was added, removed or differs.

    NULLs count as equal and text is compared exactly. Images have the fields of all
    three tables; those of other tables are NULL.
    """
    columns, key = TABLE_COLUMNS[table], TABLE_KEYS[table]
    image = lambda: F.struct(*[(F.col(name) if name in columns else F.lit(None)).cast(kind).alias(name)
                               for name, kind in _IMAGE.items()])
    left = old.select(F.col(key).alias("_old"), image().alias("before"))
    right = new.select(F.col(key).alias("_new"), image().alias("after"))
    op = F.when(F.col("_old").isNull(), "INSERT").when(F.col("_new").isNull(), "DELETE").otherwise("UPDATE")
    return (left.join(right, F.col("_old") == F.col("_new"), "full").where(~F.col("before").eqNullSafe(F.col("after")))
            .select(F.lit(table).alias("table_name"), F.coalesce("_old", "_new").cast("int").alias("id"), op.alias("op"),
                    "before", "after"))


def net_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`row_changes` of all dimension tables, one below the other."""
    first, *rest = (row_changes(old[table], new[table], table) for table in TABLE_KEYS)
    for part in rest:
        first = first.unionByName(part)
    return first


def change_feed(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], changed_at: dt.datetime,
                actor: str | None = None, first_seq: int = 1) -> DataFrame:
    """The net changes as a feed that the audit log and the cascades take.

    ``seq`` numbers them without gaps from ``first_seq``: groups, classes, then families,
    each in order of its key, so parents exist before their children name them.
    """
    changes = net_changes(old, new).withColumn("_level", F.array_position(F.lit(list(TABLE_KEYS)), F.col("table_name")))
    numbered = assign_surrogate_keys(changes, ["_level", "id"], "seq", start=first_seq)
    return numbered.select("seq", "table_name", "op", "before", "after", F.lit(actor).cast("string").alias("actor"),
                           F.lit(changed_at).cast("timestamp_ntz").alias("changed_at"))
