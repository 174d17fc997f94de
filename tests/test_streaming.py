"""Streaming jobs equal their batch twins for any split of the feed, with restarts."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jerarca.operators import audit as AU
from jerarca.operators import rooms as R
from jerarca.operators.lookup import resolve_codes
from jerarca.plans import cascade as CP
from jerarca.plans import streams
from jerarca.sources.tables import read_table
from jerarca.streaming import jobs as J
from jerarca.streaming import rooms


def split_feed(src: str, parts: int, shuffled: bool) -> str:
    """Copy a table into ``parts`` files; shuffled splits make late changes."""
    table = pq.read_table(src)
    folder = tempfile.mkdtemp(prefix="feed-")
    n = table.num_rows
    order = list(range(n))
    if shuffled:
        order = sorted(order, key=lambda i: (i * 7919) % n)
    size = (n + parts - 1) // parts
    for p in range(parts):
        idx = order[p * size:(p + 1) * size]
        if idx:
            pq.write_table(table.take(pa.array(idx)), os.path.join(folder, f"part-{p:03d}.parquet"))
    return folder


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("shuffled", [False, True])
def test_activation_stream(spark, data_root, shuffled):
    base = f"{data_root}/odd"
    feed = split_feed(f"{base}/item_activar.parquet", 3, shuffled)
    out = tempfile.mkdtemp(prefix="out-")
    items = read_table(spark, base, "item_master")
    J.activation_lookup_stream(J.read_stream(spark, feed, max_files=1), items, out)
    want = resolve_codes(read_table(spark, base, "item_activar"), items).select(
        "row_seq", "CODIGO_ITEM", "DESCRIPCION", "CANTIDAD", "id_item")
    assert rows_of(spark.read.parquet(f"{out}/annotated")) == rows_of(want)


def test_a_stored_code_index_is_not_shuffled(spark, sf001, tmp_path):
    items, codes = read_table(spark, sf001, "item_master"), read_table(spark, sf001, "item_activar")
    index = spark.table(J.store_code_index(items, str(tmp_path)))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = J.activation_rows(codes, items, index)
        assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert rows_of(rows) == rows_of(J.activation_rows(codes, items))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def _audit_norm(rows):
    out = []
    for r in rows:
        r = list(r)[:8]
        for i in (4, 7):
            r[i] = None if r[i] is None else json.dumps(json.loads(r[i]), sort_keys=True)
        out.append(tuple(r))
    return sorted(out, key=lambda r: r[0])


@pytest.mark.parametrize("folder,shuffled", [("odd", True), ("sf0.01", False)])
def test_audit_stream_with_restart(spark, data_root, folder, shuffled):
    base = f"{data_root}/{folder}"
    feed = split_feed(f"{base}/catalog_changes.parquet", 4, shuffled)
    out = tempfile.mkdtemp(prefix="out-")
    # First run sees only half the files; the rest arrive before the restart.
    later = sorted(os.listdir(feed))[2:]
    hold = tempfile.mkdtemp(prefix="hold-")
    for f in later:
        os.rename(os.path.join(feed, f), os.path.join(hold, f))
    J.dimension_audit_stream(J.read_stream(spark, feed, max_files=1), out)
    for f in later:
        os.rename(os.path.join(hold, f), os.path.join(feed, f))
    J.dimension_audit_stream(J.read_stream(spark, feed, max_files=1), out)
    got = spark.read.parquet(f"{out}/items_grupos_auditoria_cambios").drop("id_bucket")
    want = AU.audit_records(AU.distinct_changes(read_table(spark, base, "catalog_changes")))
    assert _audit_norm(got.select(*AU.AUDIT_COLUMNS).collect()) == _audit_norm(want.collect())


def stop_half_way(feed: str, run) -> None:
    """Run over the first half of a feed's files, then restart with all of them."""
    later, hold = sorted(os.listdir(feed))[2:], tempfile.mkdtemp(prefix="hold-")
    for f in later:
        os.rename(os.path.join(feed, f), os.path.join(hold, f))
    run()
    for f in later:
        os.rename(os.path.join(hold, f), os.path.join(feed, f))
    run()
    run()  # nothing new


@pytest.mark.parametrize("folder,shuffled,stretch", [("odd", True, 7), ("sf0.01", False, 100_000),
                                                     ("sf0.001", True, 500)])
def test_room_streams_equal_batch(spark, data_root, monkeypatch, folder, shuffled, stretch):
    monkeypatch.setattr(rooms, "STRETCH", stretch)
    base = f"{data_root}/{folder}"
    feed = split_feed(f"{base}/ambiente_changes.parquet", 4, shuffled)
    pq.write_table(pq.read_table(f"{feed}/part-000.parquet"), f"{feed}/part-009.parquet")  # delivered again
    out = tempfile.mkdtemp(prefix="out-")
    stop_half_way(feed, lambda: J.room_history_stream(J.read_stream(spark, feed, max_files=1), out))
    log, changes = spark.read.parquet(f"{out}/rooms"), read_table(spark, base, "ambiente_changes")
    assert rows_of(rooms.history_view(log)) == rows_of(R.room_history(changes))
    assert rows_of(rooms.current_view(log)) == rows_of(R.current_state(R.distinct_changes(changes)))


def test_a_repeated_batch_completes_the_room_log(spark, sf001, tmp_path):
    batch = read_table(spark, sf001, "ambiente_changes")
    whole, cut = str(tmp_path / "whole"), str(tmp_path / "cut")
    J.append_room_changes(batch, whole)
    want = rows_of(spark.read.parquet(whole).select("seq", "ended_by").na.fill(-1))
    J.append_room_changes(batch, whole)
    assert rows_of(spark.read.parquet(whole).select("seq", "ended_by").na.fill(-1)) == want
    # A write that failed half way left only some of the rows.
    spark.read.parquet(whole).where("seq % 3 = 0").write.partitionBy("stretch").parquet(cut)
    J.append_room_changes(batch, cut)
    assert rows_of(spark.read.parquet(cut).select("seq", "ended_by").na.fill(-1)) == want


@pytest.mark.parametrize("folder,shuffled", [("odd", True), ("sf0.01", False)])
def test_dimension_changes_are_kept_once(spark, data_root, folder, shuffled):
    base = f"{data_root}/{folder}"
    feed = split_feed(f"{base}/catalog_changes.parquet", 3, shuffled)
    pq.write_table(pq.read_table(f"{feed}/part-000.parquet"), f"{feed}/part-009.parquet")  # delivered again
    out = tempfile.mkdtemp(prefix="out-")
    stop_half_way(feed, lambda: J.dimension_change_stream(J.read_stream(spark, feed, max_files=1), out))
    kept = spark.read.parquet(f"{out}/changes")
    want = AU.distinct_changes(read_table(spark, base, "catalog_changes"))
    assert _audit_norm(AU.audit_records(kept).collect()) == _audit_norm(AU.audit_records(want).collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_cascade_stream_equals_batch(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert rows_of(streams.cascade_deactivation_stream(spark, base)) == rows_of(CP.cascade_deactivation(spark, base))
