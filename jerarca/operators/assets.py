"""Asset re-keying from item to family, duplicate removal and uniqueness checks.

The migration keeps, in each (family, serial, ordinal) group of registered
assets, the one whose item has the most assets (lowest asset id on ties). The
survivor is chosen with a partial aggregation of the whole row, so a hot group
is combined map-side and never gathered in one task, and the kept rows need
no join back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jerarca.operators.joins import skew_safe_left_join
from jerarca.operators.keys import rank_within_groups
from jerarca.runtime import reliable_checkpoint
from jerarca.sources.tables import ASSET_COLUMNS

GROUP_KEYS = ["id_familia", "correlativo", "correlativo_ordinal"]

# An item with more assets than this is salted in the asset-to-item join.
HEAVY_ITEM_ASSETS = 1_000_000

# With more items than this, assets are sorted to meet them, in tasks of about so many assets.
SORTED_JOIN_ITEMS = 500_000
TASK_ASSETS = 500_000


def item_frequency(assets: DataFrame) -> DataFrame:
    """Number of assets per id_item over all states; NULL is its own row."""
    return assets.groupBy("id_item").agg(F.count(F.lit(1)).alias("frecuencia"))


def item_facts(assets: DataFrame, items: DataFrame) -> DataFrame:
    """Per id_item of the assets: its frequency, whether an item matches, and its family."""
    item_family = items.select("id_item", "id_familia", F.lit(True).alias("_matched"))
    return (item_frequency(assets).where(F.col("id_item").isNotNull())
            .join(item_family, "id_item", "left"))


def join_partitions(facts: DataFrame) -> int | None:
    """In how many parts the assets meet the ``facts`` of their items; None leaves it to Spark.

    Spark cuts by compressed size, and short rows compress so well that a task
    would sort many millions of them.
    """
    items, assets = facts.agg(F.count(F.lit(1)), F.sum("frecuencia")).first()
    if items <= SORTED_JOIN_ITEMS:
        return None
    return max(int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")), assets // TASK_ASSETS)


def with_item_facts(assets: DataFrame, items: DataFrame,
                    heavy_item_assets: int = HEAVY_ITEM_ASSETS) -> DataFrame:
    """Add ``id_familia`` (the item's, even NULL; 1 without an item) and ``frecuencia``.

    The facts, one row an item, are computed at once, as the join needs them several times.
    """
    facts = reliable_checkpoint(item_facts(assets, items))
    heavy = facts.where(F.col("frecuencia") > heavy_item_assets).select("id_item")
    joined = skew_safe_left_join(assets, facts, "id_item", "id_patrimonio_bien",
                                 heavy_keys=heavy, partitions=join_partitions(facts))
    family = F.when(F.col("_matched"), F.col("id_familia")).otherwise(F.lit(1)).cast("int")
    return joined.withColumn("id_familia", family).drop("_matched")


def propagate_family(assets: DataFrame, items: DataFrame, **kw) -> DataFrame:
    """Every asset with the family of its item, defaulting to the unknown family 1."""
    return with_item_facts(assets, items, **kw).drop("frecuencia")


def is_candidate() -> F.Column:
    """Registered (exactly 'R') assets with an item: the rows deduplication ranks."""
    return F.coalesce((F.col("estado_patrimonio_bien") == F.lit("R")) & F.col("id_item").isNotNull(),
                      F.lit(False))


def rank_duplicates(enriched: DataFrame) -> DataFrame:
    """Rank candidates within their group by frequency descending, then asset id,
    with ``kept_id``, the group's rank-1 asset.

    The rank comes from a distributed global numbering, not a window per
    group, so a very large group does not land in one task.
    """
    ranked = rank_within_groups(
        enriched.where(is_candidate()), GROUP_KEYS,
        [F.col("frecuencia").desc(), F.col("id_patrimonio_bien").asc()], "ranking",
        first_of="id_patrimonio_bien")
    return ranked.withColumnRenamed("first_id_patrimonio_bien", "kept_id")


def remove_duplicates(enriched: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep every non-candidate and the best candidate of each group, with all columns or those named.

    Columns that are the same throughout a group, its keys and the state, are left
    out of the rows compared.
    """
    cols = columns or [c for c in enriched.columns if c != "frecuencia"]
    shared = {k: F.col(f"_g_{k}") for k in GROUP_KEYS} | {"estado_patrimonio_bien": F.lit("R")}
    own = ["id_patrimonio_bien", *(c for c in cols if c != "id_patrimonio_bien" and c not in shared)]
    best = F.min(F.struct(F.negative(F.col("frecuencia")).alias("_neg_freq"), *own))
    survivors = (enriched.where(is_candidate())
                 .groupBy(*[F.col(k).alias(f"_g_{k}") for k in GROUP_KEYS])
                 .agg(best.alias("_best"))
                 .select(*[shared.get(c, F.col(f"_best.{c}")).alias(c) for c in cols]))
    others = enriched.where(~is_candidate()).select(*cols)
    return others.unionByName(survivors)


def backfill_specific_item(assets: DataFrame) -> DataFrame:
    """Fill a NULL id_item_especifico with the asset's id_item."""
    return assets.withColumn("id_item_especifico",
                             F.coalesce(F.col("id_item_especifico"), F.col("id_item")))


def uniqueness_violations(assets: DataFrame, states: tuple[str, ...] = ("R", "A")) -> DataFrame:
    """Groups of two or more assets per (state, family, serial, ordinal), NULL keys skipped."""
    keyed = assets.where(F.col("estado_patrimonio_bien").isin(list(states)))
    for k in GROUP_KEYS:
        keyed = keyed.where(F.col(k).isNotNull())
    return (keyed.groupBy(F.col("estado_patrimonio_bien").alias("estado"), *GROUP_KEYS)
            .agg(F.count(F.lit(1)).alias("assets"),
                 F.sort_array(F.collect_list("id_patrimonio_bien")).alias("ids"))
            .where(F.col("assets") > 1))


def migrate_assets(assets: DataFrame, items: DataFrame, columns: list[str] | None = None, **kw) -> DataFrame:
    """Family re-key, registered-duplicate removal and specific-item backfill.

    Callers that need few ``columns`` of the result name them: the others are then
    neither shuffled nor sorted.
    """
    enriched = with_item_facts(assets.select(*ASSET_COLUMNS), items, **kw)
    return remove_duplicates(backfill_specific_item(enriched), columns or [*ASSET_COLUMNS, "id_familia"])


def counts_by_family_state(migrated: DataFrame, families: DataFrame, classes: DataFrame) -> DataFrame:
    """Assets and distinct items per (family, class, group, state), aggregated before joining."""
    per_family = (migrated.groupBy("id_familia", "estado_patrimonio_bien")
                  .agg(F.count(F.lit(1)).alias("assets"),
                       F.count_distinct("id_item").alias("items")))
    fam = families.select("id_familia", "id_clase")
    cls = classes.select("id_clase", "id_grupo")
    return (per_family.join(fam, "id_familia", "left").join(cls, "id_clase", "left")
            .select("id_familia", "id_clase", "id_grupo", "estado_patrimonio_bien", "assets",
                    "items"))


def inventory_by_room(assets: DataFrame, rooms: DataFrame) -> DataFrame:
    """Assets per (room, family), by state and in all, with the room as it is now.

    Assets of deleted or unknown rooms, or of none, are counted with
    ``room_exists`` false. They are counted before they meet the rooms.
    """
    state = F.col("estado_patrimonio_bien")
    counts = assets.groupBy("id_patrimonio_ambiente", "id_familia").agg(
        F.count_if(state == "R").alias("registered"), F.count_if(state == "A").alias("annulled"),
        F.count(F.lit(1)).alias("assets"))
    now = rooms.select("id_patrimonio_ambiente", F.lit(True).alias("_exists"), "nombre", "id_responsable_ambiente")
    return counts.join(now, "id_patrimonio_ambiente", "left").select(
        "id_patrimonio_ambiente", "id_familia", F.coalesce("_exists", F.lit(False)).alias("room_exists"), "nombre",
        "id_responsable_ambiente", "registered", "annulled", "assets")


def approx_items_per_family(with_family: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact asset count and a HyperLogLog++ estimate of distinct items per family."""
    return (with_family.groupBy("id_familia")
            .agg(F.count(F.lit(1)).alias("assets"),
                 F.approx_count_distinct("id_item", rsd).alias("approx_items")))
