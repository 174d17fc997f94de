"""Cascading deactivation of groups, classes and families, and item annulment.

A database applies each change and its trigger cascade one at a time. Here the
whole feed is applied as sets:

1. Every row gets a timeline of *own* events: its starting state (if any) and
   each change to it, ordered by ``seq``. Consecutive own events give version
   intervals, which say which parent the row hung from, and whether it existed,
   at any point of the feed.
2. A parent that switches off at ``t`` reaches the children whose version is
   valid at ``t``: an equi-join on the parent id and a stretch of the feed, with
   an interval condition.
3. A child already off (its own value was false, or an earlier cascade reached
   it after its last own change) is set again but does not pass the cascade
   on. Otherwise it transitions and reaches its own children the same way.
4. The final state of a row is its latest event: its own change (or removal)
   or a cascade, which sets ``activo`` to false.

Every step is a join, a window over one row's events or a grouped maximum.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jerarca.functions.values import actor_id
from jerarca.operators.ordered import nearest_earlier, nearest_later, segment_width
from jerarca.operators.audit import TABLE_COLUMNS, TABLE_KEYS

# Text stamped on items annulled because their family was switched off.
ANNULMENT_REASON = "ANULACION MASIVA POR ANULACION DE FAMILIA"

LEVELS = ["item_grupo", "item_clase", "item_familia"]
PARENT_KEYS = {"item_clase": "id_grupo", "item_familia": "id_clase"}
CHILD_TABLE = {"item_grupo": "item_clase", "item_clase": "item_familia"}
_START = -(2 ** 62)  # seq of a row's starting state: before every change


@dataclass
class CascadeResult:
    """Final dimension tables, their (table, id, activo) state, the cascade events
    per child table and the family switch-offs that annul items."""
    tables: dict[str, DataFrame]
    state: DataFrame
    cascades: dict[str, DataFrame]
    family_offs: DataFrame
    cached: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        """Drop the cached timelines and events once all outputs are written."""
        for df in self.cached:
            df.unpersist()


def cascade_audit_records(result: CascadeResult, fallback_user: str = "db_user",
                          lowest_id: int = 0) -> DataFrame:
    """Audit rows for every update a cascade makes, already-off children included.

    The before image carries the child's value just before the cascade, the
    after image the same row switched off. Direct changes are logged under their
    positive ``seq``, of which later batches bring more, so cascaded ones count
    down from ``lowest_id``, the lowest id in use, in the order of the causing
    change, table and row; ``cause_seq`` names the change that started the cascade.
    """
    from jerarca.functions.values import resolve_actor, row_json
    from jerarca.operators.keys import assign_surrogate_keys
    parts = []
    for order, (table, reached) in enumerate(sorted(result.cascades.items())):
        cols = TABLE_COLUMNS[table]
        before_activo = F.when(F.col("already_off"), F.lit(False)).otherwise(F.col("v_activo"))

        def image(activo):
            return row_json(F.struct(*[(activo if c == "activo" else F.col(f"v_{c}")).alias(c)
                                       for c in cols]))
        parts.append(reached.select(
            "t", F.lit(order).alias("_level"), F.col("id").alias("id_registro"),
            F.lit(table).alias("nombre_tabla"), F.lit("UPDATE").alias("operacion"),
            image(before_activo).alias("valores_anteriores"),
            resolve_actor(F.col("cause_actor"), fallback_user).alias("usuario_cambio"),
            F.col("cause_changed_at").cast("timestamp_ntz").alias("fecha_cambio"),
            image(F.lit(False)).alias("valores_nuevos")))
    records = parts[0].unionByName(parts[1])
    numbered = assign_surrogate_keys(records, ["t", "_level", "id_registro"], "_nth")
    return numbered.select((F.lit(lowest_id) - F.col("_nth")).alias("id_auditoria"), "nombre_tabla", "operacion",
                           F.col("id_registro").cast("int").alias("id_registro"),
                           "valores_anteriores", "usuario_cambio", "fecha_cambio", "valores_nuevos",
                           F.col("t").alias("cause_seq"))


def _own_events(table: str, start: DataFrame, changes: DataFrame) -> DataFrame:
    """Starting rows and changes of one table as (seq, id, exists, image...) events."""
    cols = TABLE_COLUMNS[table]
    key = TABLE_KEYS[table]
    initial = start.select(
        F.lit(_START).cast("long").alias("seq"), F.col(key).cast("int").alias("id"),
        F.lit(True).alias("exists"),
        *[F.col(c).alias(f"v_{c}") for c in cols])
    mine = changes.where(F.col("table_name") == F.lit(table))
    after = F.col("after")
    ids = F.when(F.col("op") == F.lit("DELETE"), F.col(f"before.{key}")).otherwise(after[key])
    own = mine.select(
        "seq", ids.cast("int").alias("id"), (F.col("op") != F.lit("DELETE")).alias("exists"),
        *[after[c].alias(f"v_{c}") for c in cols])
    # A change without the image it needs names no row and changes nothing.
    return initial.unionByName(own.where(F.col("id").isNotNull()))


def _versions(events: DataFrame, width: int) -> DataFrame:
    """Own events with the seq of the row's next own event (NULL for the last)."""
    return nearest_later(events, "id", "seq", F.col("seq"), "end_seq", width)


def direct_offs(changes: DataFrame, table: str) -> DataFrame:
    """UPDATEs of ``table`` with after false and before true or NULL, as (t, id, cause)."""
    key = TABLE_KEYS[table]
    off = ((F.col("table_name") == F.lit(table)) & (F.col("op") == F.lit("UPDATE"))
           & (F.col("after.activo") == F.lit(False)) & ~F.col("before.activo").eqNullSafe(F.lit(False)))
    return changes.where(off).select(
        F.col("seq").alias("t"), F.col(f"after.{key}").cast("int").alias("id"),
        F.col("changed_at").alias("cause_changed_at"), F.col("actor").alias("cause_actor"))


def _stretch_width(events: DataFrame, low: int, high: int) -> int:
    """Seqs per stretch that let a table about double when each row's version is copied into every stretch it lasts."""
    n = events.agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("id").alias("rows")).first()
    return max(1, (high - low + 1) * n["rows"] // max(1, n["events"]))


def _reach_children(parent_offs: DataFrame, child_versions: DataFrame, parent_key: str,
                    width: int, low: int, high: int, stretch: int) -> DataFrame:
    """Children whose version valid at ``t`` hangs from the switched-off parent.

    Changes have seqs from ``low`` to ``high``. Parents meet only the versions of the same
    ``stretch`` seqs, so what is compared grows with the feed and not with its square.
    """
    begins = F.floor(F.greatest("seq", F.lit(low)) / stretch)
    ends = F.floor(F.coalesce("end_seq", F.lit(high)) / stretch)
    v = (child_versions.where(F.col("exists") & F.col(f"v_{parent_key}").isNotNull())
         .withColumn("_stretch", F.explode(F.sequence(begins, ends))))
    offs = parent_offs.select(F.col("id").alias("_parent"), "t", "cause_changed_at", "cause_actor",
                              F.floor(F.col("t") / stretch).alias("_of"))
    cond = ((v[f"v_{parent_key}"] == offs["_parent"]) & (v["_stretch"] == offs["_of"]) & (v["seq"] < offs["t"])
            & (v["end_seq"].isNull() | (v["end_seq"] > offs["t"])))
    hit = v.join(offs, cond, "inner").drop("_stretch", "_of")
    hit = nearest_earlier(hit, "id", "t", F.col("t"), "_prev_t", width)
    already_off = (F.col("v_activo").eqNullSafe(F.lit(False))
                   | (F.col("_prev_t").isNotNull() & (F.col("_prev_t") > F.col("seq"))))
    return hit.withColumn("already_off", already_off).drop("_prev_t", "_parent")


def apply_changes(groups: DataFrame, classes: DataFrame, families: DataFrame,
                  changes: DataFrame, persist: bool = False) -> CascadeResult:
    """Apply distinct changes in seq order with their cascades.

    ``changes`` must hold one row per seq (see ``distinct_changes``). With
    ``persist`` the version timelines and cascade events are cached, for
    callers that write several outputs from one result and then release it.
    """
    start = {"item_grupo": groups, "item_clase": classes, "item_familia": families}
    width = segment_width(changes, "seq")
    span = changes.agg(F.min("seq"), F.max("seq")).first()
    low, high = (0, 0) if span[0] is None else span
    events = {t: _own_events(t, start[t], changes) for t in LEVELS}
    versions = {t: _versions(events[t], width) for t in LEVELS}
    if persist:
        versions = {t: v.persist() for t, v in versions.items()}
    offs = {t: direct_offs(changes, t) for t in LEVELS}
    cascades = {}
    for parent in ("item_grupo", "item_clase"):
        child = CHILD_TABLE[parent]
        reached = _reach_children(offs[parent], versions[child], PARENT_KEYS[child], width, low, high,
                                  _stretch_width(events[child], low, high))
        if persist:
            reached = reached.persist()
        cascades[child] = reached
        passed_on = reached.where(~F.col("already_off")).select(
            "t", "id", "cause_changed_at", "cause_actor")
        offs[child] = offs[child].unionByName(passed_on)

    tables = {}
    state_parts = []
    for table in LEVELS:
        cols = TABLE_COLUMNS[table]
        key = TABLE_KEYS[table]
        own = versions[table].groupBy("id").agg(
            F.max(F.struct("seq", "exists", *[f"v_{c}" for c in cols])).alias("_own"))
        if table in cascades:
            last_cascade = cascades[table].groupBy(F.col("id").alias("_cid")).agg(
                F.max("t").alias("_cascade_t"))
            own = own.join(last_cascade, own["id"] == last_cascade["_cid"], "left").drop("_cid")
        else:
            own = own.withColumn("_cascade_t", F.lit(None).cast("long"))
        cascaded_last = F.col("_cascade_t").isNotNull() & (F.col("_cascade_t") > F.col("_own.seq"))
        present = own.where(cascaded_last | F.col("_own.exists"))
        final = present.select(
            *[(F.when(cascaded_last, F.lit(False)).otherwise(F.col("_own.v_activo"))
               if c == "activo" else F.col(f"_own.v_{c}")).alias(c) for c in cols])
        final = final.withColumn(key, F.col(key).cast("int"))
        tables[table] = final
        state_parts.append(final.select(F.lit(table).alias("table_name"),
                                        F.col(key).alias("id"), "activo"))
    state = state_parts[0].unionByName(state_parts[1]).unionByName(state_parts[2])
    return CascadeResult(tables, state, cascades, offs["item_familia"],
                         [*versions.values(), *cascades.values()] if persist else [])


def annul_items(items: DataFrame, family_offs: DataFrame) -> DataFrame:
    """Items with activo_item 1 whose family switches off, annulled by the first event.

    Returns the annulled items: id_item, id_familia, activo_item (0), the fixed
    reason, the time and actor id of the causing change, and its seq.
    """
    first = (family_offs.groupBy(F.col("id").alias("_fam"))
             .agg(F.min(F.struct("t", "cause_changed_at", "cause_actor")).alias("_e")))
    active = items.where(F.col("activo_item") == F.lit(1))
    hit = active.join(first, active["id_familia"] == first["_fam"], "inner")
    return hit.select(
        "id_item", F.col("id_familia").cast("int").alias("id_familia"),
        F.lit(0).cast("int").alias("activo_item"),
        F.lit(ANNULMENT_REASON).alias("motivo_anulacion"),
        F.col("_e.cause_changed_at").cast("timestamp_ntz").alias("sys_fech_anulcion"),
        actor_id(F.col("_e.cause_actor")).alias("id_per_anula"),
        F.col("_e.t").alias("cause_seq"))


def apply_annulments(items: DataFrame, annulled: DataFrame) -> DataFrame:
    """The item table with the annulments applied; other items unchanged."""
    a = annulled.select(F.col("id_item").alias("_aid"), F.col("activo_item").alias("_act"),
                        F.col("motivo_anulacion").alias("_mot"),
                        F.col("sys_fech_anulcion").alias("_at"), F.col("id_per_anula").alias("_by"))
    j = items.join(a, items["id_item"] == a["_aid"], "left")
    hit = F.col("_aid").isNotNull()
    return j.select(*[
        (F.when(hit, F.col(src)).otherwise(F.col(c)) if src else F.col(c)).alias(c)
        for c, src in [(c, {"activo_item": "_act", "motivo_anulacion": "_mot",
                            "sys_fech_anulcion": "_at", "id_per_anula": "_by"}.get(c))
                       for c in items.columns]])


def cascade_delete(groups: DataFrame, classes: DataFrame, families: DataFrame,
                   group_ids: DataFrame) -> dict[str, DataFrame]:
    """Remaining rows after deleting ``group_ids`` with their classes and families."""
    gone_groups = group_ids.select(F.col("id_grupo").alias("_g")).distinct()
    kept_groups = groups.join(gone_groups, groups["id_grupo"] == F.col("_g"), "left_anti")
    gone_classes = classes.join(gone_groups, classes["id_grupo"] == F.col("_g"),
                                "left_semi").select(F.col("id_clase").alias("_c"))
    kept_classes = classes.join(gone_groups, classes["id_grupo"] == F.col("_g"),
                                "left_anti")
    kept_families = families.join(gone_classes, families["id_clase"] == F.col("_c"),
                                  "left_anti")
    return {"item_grupo": kept_groups, "item_clase": kept_classes, "item_familia": kept_families}


def cascade_key_update(child: DataFrame, ref_col: str, key_map: DataFrame) -> DataFrame:
    """Rewrite ``ref_col`` of ``child`` through ``key_map`` (old_id, new_id)."""
    m = key_map.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    j = child.join(m, child[ref_col] == F.col("_old"), "left")
    return j.withColumn(ref_col, F.when(F.col("_old").isNotNull(), F.col("_new"))
                        .otherwise(F.col(ref_col))).drop("_old", "_new")


def annulment_impact(groups: DataFrame, classes: DataFrame, families: DataFrame,
                     items: DataFrame) -> DataFrame:
    """Per group, what switching it off alone would reach: classes, transitions, items."""
    per_family = (items.where(F.col("activo_item") == F.lit(1)).groupBy("id_familia")
                  .agg(F.count(F.lit(1)).alias("_items")))
    fam = (families.where(~F.col("activo").eqNullSafe(F.lit(False)))
           .join(per_family, "id_familia", "left")
           .groupBy("id_clase")
           .agg(F.count(F.lit(1)).alias("_fams"), F.sum(F.coalesce("_items", F.lit(0))).alias("_items")))
    cls = (classes.join(fam, "id_clase", "left")
           .withColumn("_moves", ~F.col("activo").eqNullSafe(F.lit(False)))
           .groupBy("id_grupo")
           .agg(F.count(F.lit(1)).alias("classes"),
                F.count(F.when(F.col("_moves"), 1)).alias("classes_transitioned"),
                F.sum(F.when(F.col("_moves"), F.coalesce("_fams", F.lit(0))).otherwise(0))
                .alias("families_transitioned"),
                F.sum(F.when(F.col("_moves"), F.coalesce("_items", F.lit(0))).otherwise(0))
                .alias("items_annulled")))
    out = groups.select("id_grupo").join(cls, "id_grupo", "left")
    return out.select("id_grupo", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                                    ("classes", "classes_transitioned", "families_transitioned",
                                     "items_annulled")])
