"""Who answered for rooms and assets: against reference SQL, also with one very busy room."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from jerarca.plans import responsibility as RS
from tests.oracle import assert_same

CASES = [(RS.asset_room_at_registration, RS.ASSET_ROOM_AT_REGISTRATION_SQL),
         (RS.room_handovers, RS.ROOM_HANDOVERS_SQL)]


@pytest.fixture(scope="module")
def busy_room(spark, data_root, tmp_path_factory):
    """Invented tables in which one room has half of all changes and assets, many at the same moment."""
    folder, draw = str(tmp_path_factory.mktemp("busy")), random.Random(2)
    moment = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=draw.randint(0, 500), microseconds=draw.choice([0, 1]))
    room = lambda: 1 if draw.random() < 0.5 else draw.randint(2, 9)
    changes = spark.read.parquet(f"{data_root}/odd/ambiente_changes.parquet")
    rows = []
    for seq in range(600):
        given = {"seq": seq, "op": draw.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]), "id_patrimonio_ambiente": room(),
                 "id_responsable_ambiente": draw.choice([None, 5, 6]), "changed_at": moment(), "nombre": f"room {seq}",
                 "fecha_modificacion": draw.choice([None, moment(), moment()])}
        rows.append(tuple(given.get(name) for name in changes.columns))
    pq.write_table(spark.createDataFrame(rows, changes.schema).toArrow(), f"{folder}/ambiente_changes.parquet")
    assets = spark.read.parquet(f"{data_root}/odd/patrimonio_bien.parquet")
    rows = []
    for key in range(3_000):
        given = {"id_patrimonio_bien": key, "id_item": key, "correlativo": key, "correlativo_ordinal": 1,
                 "estado_patrimonio_bien": draw.choice("RRA"), "id_patrimonio_ambiente": draw.choice([room(), None, 77]),
                 "fecha_registro": draw.choice([moment(), dt.datetime(2024, 1, 9), None])}
        rows.append(tuple(given.get(name) for name in assets.columns))
    pq.write_table(spark.createDataFrame(rows, assets.schema).toArrow(), f"{folder}/patrimonio_bien.parquet")
    items = spark.read.parquet(f"{data_root}/odd/item_master.parquet")
    pq.write_table(items.toArrow(), f"{folder}/item_master.parquet")
    return folder


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_busy_room(spark, busy_room, job, sql):
    assert_same(job(spark, busy_room), sql, busy_room)


def test_only_needed_room_columns_are_written(spark, odd, tmp_path):
    """Handovers need the person alone, so names are neither shuffled nor written with the versions."""
    slim = RS.write_versions_in_force(spark, odd, str(tmp_path / "slim"), ["id_responsable_ambiente"])
    full = RS.write_versions_in_force(spark, odd, str(tmp_path / "full"), ["nombre", "id_responsable_ambiente"])
    assert "nombre" not in slim.columns and slim.count() > 0
    assert sorted(map(str, slim.collect())) == sorted(map(str, full.select(*slim.columns).collect()))
