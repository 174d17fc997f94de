"""Loading a newer catalog: reference SQL, and members that keep their ids."""

from __future__ import annotations

import pytest

from jerarca.plans import assets as A
from jerarca.plans import releases as R
from jerarca.runtime import run_dir
from jerarca.sources.tables import CATALOG_COLUMNS, read_catalog, read_table
from tests.oracle import assert_same

CASES = [(R.catalog_append, R.CATALOG_APPEND_SQL), (R.catalog_release_changes, R.CATALOG_RELEASE_CHANGES_SQL),
         (A.room_inventory, A.ROOM_INVENTORY_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), sql, base)


def test_known_members_keep_their_rows(spark):
    groups = spark.createDataFrame(
        [(1, "00", "SIN GRUPO", " SIN TIPO", "", True), (7, "10", "PAPEL", "B", "SU", False),
         (9, "20", "OBRAS", "O", None, None)],
        "id_grupo int, codigo_grupo string, descripcion_grupo string, tipo string, tipo_bien string, activo boolean")
    classes = spark.createDataFrame([(4, "01", "HOJAS", 7, None)], "id_clase int, codigo_clase string, "
                                    "nombre_clase string, id_grupo int, activo boolean")
    families = spark.createDataFrame([], "id_familia int, codigo_familia string, secuencia_familia string, "
                                     "nombre_familia string, id_clase int, activo boolean")
    items = spark.createDataFrame([(1, "100100050001", 3), (2, None, 3)], "id_item long, cod_item string, id_familia int")
    line = dict.fromkeys(CATALOG_COLUMNS)
    paper = line | {"TIPO_BIEN": "B", "TIPO_ITEM": "SUMINISTROS", "GRUPO_BIEN": "10", "NOMBRE_GRUPO": "PAPEL",
                    "CLASE_BIEN": "01", "NOMBRE_CLASE": "HOJAS", "FAMILIA_BIEN": "0005", "NOMBRE_FAMILIA": "HOJA A4"}
    works = line | {"TIPO_BIEN": "O", "GRUPO_BIEN": "20", "NOMBRE_GRUPO": "OBRAS"}
    catalog = spark.createDataFrame([paper, paper, works, line], ", ".join(f"{c} string" for c in CATALOG_COLUMNS))

    first = R.append_catalog(catalog, groups, classes, families, items, run_dir(spark, "test_append"))
    rows = {r["id_grupo"]: r for r in first["item_grupo"].collect()}
    assert {i: r["is_new"] for i, r in rows.items()} == {1: False, 7: False, 9: False, 10: True}
    assert rows[7]["activo"] is False and rows[9]["tipo_bien"] is None and rows[10]["descripcion_grupo"] == ""
    assert {(r["id_clase"], r["id_grupo"], r["is_new"]) for r in first["item_clase"].collect()} == {
        (4, 7, False), (5, 1, True), (6, 9, True)}
    new_families = {r["nombre_familia"]: r["id_familia"] for r in first["item_familia"].collect()}
    assert new_families == {None: 2, "HOJA A4": 3}
    assert {r["id_item"]: r["id_familia"] for r in first["item"].collect()} == {1: new_families["HOJA A4"], 2: 3}

    again = R.append_catalog(catalog, *[first[t].drop("is_new") for t in ("item_grupo", "item_clase", "item_familia")],
                             items, run_dir(spark, "test_append"))
    assert not any(again[t].where("is_new").count() for t in ("item_grupo", "item_clase", "item_familia"))


def test_loading_the_whole_catalog_again_adds_nothing(spark, data_root):
    base = f"{data_root}/odd"
    names = ("item_grupo", "item_clase", "item_familia")
    catalog, items = read_catalog(spark, base), read_table(spark, base, "item_master")
    first = R.append_catalog(catalog, *[read_table(spark, base, t) for t in names], items, run_dir(spark, "test_append"))
    again = R.append_catalog(catalog, *[first[t].drop("is_new") for t in names], items, run_dir(spark, "test_append"))
    assert first["item_familia"].where("is_new").count() > 0
    assert not any(again[t].where("is_new").count() for t in names)
