"""Hand-written edge cases for the catalog, cascade, audit and literal operators."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from jerarca.functions.values import sql_literal
from jerarca.operators import audit as AU
from jerarca.operators import cascade as CS
from jerarca.operators import hierarchy as H
from jerarca.operators.items import history_view
from jerarca.operators.keys import key_high_water_mark
from jerarca.sources.tables import CATALOG_COLUMNS, ITEM_COLUMNS

CHANGE_IMAGE = ("struct<id_grupo int, codigo_grupo string, descripcion_grupo string, tipo string, "
                "tipo_bien string, id_clase int, codigo_clase string, nombre_clase string, "
                "id_familia int, codigo_familia string, secuencia_familia string, "
                "nombre_familia string, activo boolean>")
CHANGE_SCHEMA = (f"seq long, table_name string, op string, before {CHANGE_IMAGE}, after {CHANGE_IMAGE}, "
                 "actor string, changed_at timestamp_ntz")


def _catalog(spark, rows):
    return spark.createDataFrame(rows, "row_seq long, " + ", ".join(f"{c} string" for c in CATALOG_COLUMNS))


def test_first_catalog_family_is_kept_and_parents_by_lowest_id(spark):
    rows = [  # TIPO_BIEN, TIPO_ITEM, grupo, nombre grupo, clase, nombre clase, familia, nombre, item, nombre
        (1, "B", "SUMINISTROS", "02", "GRUPO A", "01", "CLASE X", "0001", "FAM UNO", "0001", "ITEM 1"),
        (2, "S", None, "02", "GRUPO A", "05", "CLASE Y", "0002", "FAM DOS", "0001", "ITEM 2"),
        (3, "B", "ACTIVOS FIJOS", "03", "GRUPO B", "01", "CLASE Z", "0003", "FAM TRES", "0001", "ITEM 3"),
    ]
    cat = _catalog(spark, rows)
    groups = H.build_groups(cat)
    g = {r["id_grupo"]: r for r in groups.collect()}
    assert g[1]["tipo"] == " SIN TIPO" and len(g) == 4
    # 'GRUPO A' is held by two group ids (B and S); classes take the lowest
    a_ids = sorted(i for i, r in g.items() if r["descripcion_grupo"] == "GRUPO A")
    classes = {r["nombre_clase"]: r for r in H.build_classes(cat, groups).collect()}
    assert classes["CLASE X"]["id_grupo"] == a_ids[0] and classes["CLASE Y"]["id_grupo"] == a_ids[0]
    fams = H.build_families(cat, H.build_classes(cat, groups)).collect()
    assert {r["nombre_familia"] for r in fams} == {"SIN FAMILIA", "FAM UNO", "FAM DOS", "FAM TRES"}
    assert sorted(r["id_familia"] for r in fams) == [1, 2, 3, 4]


def test_prefix_assignment_edge_cases(spark):
    families = spark.createDataFrame(
        [(1, "00000000"), (7, "02010001"), (5, "02010001"), (9, "03010003")],
        "id_familia int, secuencia_familia string")
    items = spark.createDataFrame(
        [(1, None, 42), (2, "999", 42), (3, "990100010001", 42), (4, "020100010001", 42),
         (5, "0301000300X1", None), (6, "020100010001 ", 42)],
        "id_item long, cod_item string, id_familia int")
    got = {r["id_item"]: r["id_familia"] for r in H.assign_family_by_prefix(items, families).collect()}
    # NULL code keeps its value; short code, unknown prefix and trailing space give 1;
    # a shared prefix picks the lowest id
    assert got == {1: 42, 2: 1, 3: 1, 4: 5, 5: 9, 6: 1}


def _changes(spark, rows):
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def _img(**kw):
    base = dict.fromkeys(["id_grupo", "codigo_grupo", "descripcion_grupo", "tipo", "tipo_bien",
                          "id_clase", "codigo_clase", "nombre_clase", "id_familia", "codigo_familia",
                          "secuencia_familia", "nombre_familia", "activo"])
    base.update(kw)
    return base


def _dims(spark):
    groups = spark.createDataFrame([(2, "02", "G", "B", True, "SU"), (3, "03", "H", "B", None, "SU")],
                                   "id_grupo int, codigo_grupo string, descripcion_grupo string, tipo string, "
                                   "activo boolean, tipo_bien string")
    classes = spark.createDataFrame([(10, "01", "C1", 2, False), (11, "02", "C2", 2, True),
                                     (12, "03", "C3", 3, True)],
                                    "id_clase int, codigo_clase string, nombre_clase string, id_grupo int, "
                                    "activo boolean")
    families = spark.createDataFrame([(100, "0001", "02010001", "F1", 10, True),
                                      (101, "0002", "02020002", "F2", 11, True),
                                      (102, "0003", "03030003", "F3", 12, True)],
                                     "id_familia int, codigo_familia string, secuencia_familia string, "
                                     "nombre_familia string, id_clase int, activo boolean")
    return groups, classes, families


def test_cascade_stops_at_inactive_class_and_reactivation_does_not_cascade(spark):
    groups, classes, families = _dims(spark)
    t = dt.datetime(2025, 1, 1)
    changes = _changes(spark, [
        # group 2 switched off: class 10 was already off (its family stays on), class 11 passes it on
        (1, "item_grupo", "UPDATE", _img(id_grupo=2, activo=True), _img(id_grupo=2, codigo_grupo="02",
         descripcion_grupo="G", tipo="B", tipo_bien="SU", activo=False), "7", t),
        # group 3 goes from NULL to false: cascades
        (2, "item_grupo", "UPDATE", _img(id_grupo=3, activo=None), _img(id_grupo=3, activo=False), None, t),
        # group 2 back on: no cascade
        (3, "item_grupo", "UPDATE", _img(id_grupo=2, activo=False), _img(id_grupo=2, activo=True), "", t),
    ])
    result = CS.apply_changes(groups, classes, families, changes)
    state = {(r["table_name"], r["id"]): r["activo"] for r in result.state.collect()}
    assert state[("item_grupo", 2)] is True and state[("item_grupo", 3)] is False
    assert state[("item_clase", 10)] is False and state[("item_clase", 11)] is False
    assert state[("item_familia", 100)] is True
    assert state[("item_familia", 101)] is False and state[("item_familia", 102)] is False
    items = spark.createDataFrame(
        [(1, 101, 1, None, None, None), (2, 101, 0, "OTRA", t, 5), (3, 100, 1, None, None, None)],
        "id_item long, id_familia int, activo_item int, motivo_anulacion string, "
        "sys_fech_anulcion timestamp_ntz, id_per_anula int")
    annulled = {r["id_item"]: r for r in CS.annul_items(items, result.family_offs).collect()}
    assert set(annulled) == {1}
    assert annulled[1]["id_per_anula"] == 7 and annulled[1]["cause_seq"] == 1
    after = {r["id_item"]: r for r in CS.apply_annulments(items, CS.annul_items(items, result.family_offs)).collect()}
    assert after[2]["motivo_anulacion"] == "OTRA" and after[3]["activo_item"] == 1


def test_audit_fallback_user_noop_update_and_null_fields(spark):
    t = dt.datetime(2025, 3, 4, 5, 6, 7)
    same = _img(id_clase=10, codigo_clase="01", nombre_clase=None, id_grupo=2, activo=True)
    # "maria" is a made-up user name for the test
    changes = _changes(spark, [
        (5, "item_clase", "UPDATE", same, same, None, t),
        (6, "item_clase", "UPDATE", same, same, "", t),
        (7, "item_clase", "DELETE", same, None, "maria", t),
    ])
    rows = {r["id_auditoria"]: r for r in AU.audit_records(AU.distinct_changes(changes)).collect()}
    assert rows[5]["usuario_cambio"] == "db_user" and rows[6]["usuario_cambio"] == "db_user"
    assert rows[7]["usuario_cambio"] == "maria" and rows[7]["valores_nuevos"] is None
    image = json.loads(rows[5]["valores_nuevos"])
    assert image == {"id_clase": 10, "codigo_clase": "01", "nombre_clase": None, "id_grupo": 2,
                     "activo": True}
    assert rows[5]["valores_anteriores"] == rows[5]["valores_nuevos"]
    assert rows[7]["id_registro"] == 10


def test_history_view_drops_orphans_and_falls_back_on_type(spark):
    types = {"id_item": "long", "id_corr_historial": "int", "sys_fech_registro": "timestamp_ntz",
             "id_item_sup": "long", "sys_fech_anulcion": "timestamp_ntz", "verificado": "boolean",
             "temporal": "boolean", "cod_item": "string", "nomb_item": "string", "tipo_item": "string",
             "proceso_item": "string", "tipo_bien_pat": "string", "motivo_anulacion": "string"}
    item_schema = ", ".join(f"{c} {types.get(c, 'int')}" for c in ITEM_COLUMNS)
    item = {c: None for c in ITEM_COLUMNS}
    item.update(id_item=1, cod_item="A", tipo_bien_pat="B", id_familia=3)
    items = spark.createDataFrame([tuple(item[c] for c in ITEM_COLUMNS)], item_schema)
    history = spark.createDataFrame(
        [(1, 1, "A1", "N1", None, 9, dt.datetime(2024, 1, 1), True),
         (2, 1, "Z", "N", "S", 9, dt.datetime(2024, 1, 1), False)],
        "id_item long, id_corr_historial int, cod_item string, nomb_item string, tipo_bien_pat string, "
        "id_per_modifica int, sys_fech_registro timestamp_ntz, verificado boolean")
    rows = sorted(history_view(items, history).collect(), key=lambda r: r["id_corr_historial"])
    assert [(r["id_item"], r["id_corr_historial"]) for r in rows] == [(1, 0), (1, 1)]
    assert rows[1]["tipo_bien_pat"] == "B" and rows[1]["id_per_registra"] == 9 and rows[1]["id_familia"] == 3


def test_sql_literals_and_empty_high_water_mark(spark):
    df = spark.createDataFrame([("O'HARA", None, 7, dt.datetime(2024, 1, 2, 3, 4), True)],
                               "s string, n string, i int, ts timestamp_ntz, b boolean")
    row = df.select(sql_literal("s", "string"), sql_literal("n", "string"), sql_literal("i", "int"),
                    sql_literal("ts", "timestamp"), sql_literal("b", "boolean")).first()
    assert tuple(row) == ("'O''HARA'", "NULL", "'7'", "'2024-01-02'", "'True'")
    empty = spark.createDataFrame([], "k long")
    assert tuple(key_high_water_mark(empty, "k").first()) == (1, 2)
