"""Asset migration: family re-key, duplicate removal, backfill and checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jerarca.operators import assets as AS
from jerarca.plans import assets as P
from tests.oracle import assert_same, duck_rows

CASES = [
    (P.asset_migration, P.ASSET_MIGRATION_SQL),
    (P.asset_item_frequency, P.ASSET_ITEM_FREQUENCY_SQL),
    (P.asset_family_propagation, P.ASSET_FAMILY_PROPAGATION_SQL),
    (P.asset_duplicate_ranking, P.ASSET_DUPLICATE_RANKING_SQL),
    (P.asset_duplicates_removed, P.ASSET_DUPLICATES_REMOVED_SQL),
    (P.asset_uniqueness_violations, P.ASSET_UNIQUENESS_VIOLATIONS_SQL),
    (P.asset_specific_item_backfill, P.ASSET_SPECIFIC_ITEM_BACKFILL_SQL),
    (P.assets_by_family_state, P.ASSETS_BY_FAMILY_STATE_SQL),
    (P.catalog_asset_migration, P.CATALOG_ASSET_MIGRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), sql, base)


def test_salted_join_path_equals_broadcast_path(spark, data_root):
    """Forcing the shuffled, salted join gives the same families as the broadcast join."""
    base = f"{data_root}/sf0.01"
    assets = spark.read.parquet(f"{base}/patrimonio_bien.parquet")
    items = spark.read.parquet(f"{base}/item_master.parquet")
    fast = AS.migrate_assets(assets, items)
    salted = AS.migrate_assets(assets, items, heavy_item_assets=100)
    assert fast.exceptAll(salted).count() == 0 and salted.exceptAll(fast).count() == 0


def test_assets_sorted_in_small_parts_stay_the_same(spark, data_root, monkeypatch):
    """With many items, the assets are dealt into parts by their number, which changes no row."""
    base = f"{data_root}/odd"
    assets, items = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("patrimonio_bien", "item_master"))
    whole = AS.migrate_assets(assets, items)
    facts = AS.item_facts(assets, items)
    assert AS.join_partitions(facts) is None
    monkeypatch.setattr(AS, "SORTED_JOIN_ITEMS", 1)
    monkeypatch.setattr(AS, "TASK_ASSETS", 10)
    assert AS.join_partitions(facts) == assets.where("id_item is not null").count() // 10 > 8
    parts = AS.migrate_assets(assets, items)
    assert parts.exceptAll(whole).count() == 0 and whole.exceptAll(parts).count() == 0


def test_only_named_columns_are_shuffled(spark, data_root):
    """What a caller doesn't name is left out before the assets are shuffled, and the rest is the same."""
    base = f"{data_root}/odd"
    assets, items = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("patrimonio_bien", "item_master"))
    names = ["id_familia", "estado_patrimonio_bien", "id_item"]
    few, whole = AS.migrate_assets(assets, items, names), AS.migrate_assets(assets, items).select(*names)
    assert few.exceptAll(whole).count() == 0 and whole.exceptAll(few).count() == 0
    plan = few._jdf.queryExecution().optimizedPlan().toString()
    read = [line for line in plan.splitlines() if "Project" in line]
    assert read and not any("codigo_patrimonial" in line or "fecha_registro" in line for line in read)


def test_approx_items_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    approx = P.approx_items_per_family(spark, base)
    exact = (AS.propagate_family(spark.read.parquet(f"{base}/patrimonio_bien.parquet"),
                                 spark.read.parquet(f"{base}/item_master.parquet"))
             .groupBy("id_familia").agg(F.count_distinct("id_item").alias("exact"),
                                         F.count(F.lit(1)).alias("n")))
    rows = approx.join(exact, approx["id_familia"].eqNullSafe(exact["id_familia"])).collect()
    assert rows and all(r["assets"] == r["n"] for r in rows)
    good = [r for r in rows if abs(r["approx_items"] - r["exact"]) <= 0.05 * max(r["exact"], 1)]
    assert len(good) >= 0.95 * len(rows)
    assert all(r["approx_items"] == 1 for r in rows if r["exact"] == 1)


def test_hand_written_duplicates(spark):
    """Equal frequencies keep the lowest id; NULL items and state A are never removed."""
    rows = [  # asset id, item, especifico, serial, ordinal, state
        (1, 10, None, 5, 1, "R"), (2, 11, None, 5, 1, "R"), (3, None, None, 5, 1, "R"),
        (4, 10, None, 6, None, "R"), (5, 10, None, 6, None, "R"), (6, 11, 99, 7, 1, "A"),
        (7, 11, None, 7, 1, "A"), (8, 10, None, 5, 1, "R "),
    ]
    assets = spark.createDataFrame(
        rows, "id_patrimonio_bien long, id_item long, id_item_especifico long, correlativo int, "
              "correlativo_ordinal int, estado_patrimonio_bien string").withColumns({
        "codigo_patrimonial": F.lit("000000000001"), "id_patrimonio_ambiente": F.lit(None).cast("long"),
        "fecha_registro": F.lit(None).cast("timestamp_ntz")})
    items = spark.createDataFrame([(10, 3), (11, 3)], "id_item long, id_familia int")
    kept = {r["id_patrimonio_bien"]: r for r in AS.migrate_assets(assets, items).collect()}
    # item 10 has 4 assets, item 11 has 3: asset 1 beats asset 2; 4 beats 5 (NULL ordinals equal)
    assert sorted(kept) == [1, 3, 4, 6, 7, 8]
    assert kept[3]["id_familia"] == 1 and kept[1]["id_familia"] == 3
    assert kept[7]["id_item_especifico"] == 11 and kept[6]["id_item_especifico"] == 99
    violations = AS.uniqueness_violations(AS.migrate_assets(assets, items)).collect()
    assert [(v["estado"], v["ids"]) for v in violations] == [("A", [6, 7])]


def test_salted_join_agrees_without_adaptive_execution(spark, data_root):
    """With adaptive execution off, salting more items changes nothing."""
    base = f"{data_root}/odd"
    assets = spark.read.parquet(f"{base}/patrimonio_bien.parquet")
    items = spark.read.parquet(f"{base}/item_master.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        fast = sorted(map(tuple, AS.migrate_assets(assets, items).collect()))
        salted = sorted(map(tuple, AS.migrate_assets(assets, items,
                                                     heavy_item_assets=10).collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert fast == salted and len(fast) > 0
