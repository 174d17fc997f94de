"""Integrity checks, item revisions, room history and audit records against reference SQL."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from jerarca.plans import audit as AU
from jerarca.plans import checks as CK
from jerarca.plans import items as IT
from jerarca.plans import rooms as RM
from tests.oracle import assert_same, duck_rows, spark_rows

CASES = [
    (CK.hierarchy_orphans, CK.HIERARCHY_ORPHANS_SQL),
    (CK.dimension_key_violations, CK.DIMENSION_KEY_VIOLATIONS_SQL),
    (CK.next_id_per_table, CK.NEXT_ID_PER_TABLE_SQL),
    (CK.name_spacing_anomalies, CK.NAME_SPACING_ANOMALIES_SQL),
    (CK.catalog_duplicate_lines, CK.CATALOG_DUPLICATE_LINES_SQL),
    (IT.item_history_view, IT.ITEM_HISTORY_VIEW_SQL),
    (IT.item_revision_enrichment, IT.ITEM_REVISION_ENRICHMENT_SQL),
    (IT.item_revision_counts, IT.ITEM_REVISION_COUNTS_SQL),
    (IT.item_root_resolution, IT.ITEM_ROOT_RESOLUTION_SQL),
    (RM.room_history, RM.ROOM_HISTORY_SQL),
    (RM.room_history_merge, RM.ROOM_HISTORY_MERGE_SQL),
    (RM.room_state_as_of, RM.ROOM_STATE_AS_OF_SQL),
    (RM.room_open_versions, RM.ROOM_OPEN_VERSIONS_SQL),
    (RM.late_room_changes, RM.LATE_ROOM_CHANGES_SQL),
    (RM.room_current_state, RM.ROOM_CURRENT_STATE_SQL),
    (AU.audit_activity_summary, AU.AUDIT_ACTIVITY_SUMMARY_SQL),
    (AU.deactivation_transitions, AU.DEACTIVATION_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), sql, base)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_log_json_equal_as_parsed(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    cols, got = spark_rows(AU.dimension_audit_log(spark, base))
    dcols, want = duck_rows(AU.DIMENSION_AUDIT_LOG_SQL, base)
    assert cols == dcols

    def norm(rows):
        out = []
        for r in rows:
            r = list(r)
            for i in (4, 7):
                r[i] = None if r[i] is None else json.dumps(json.loads(r[i]), sort_keys=True)
            out.append(tuple(r))
        return sorted(out, key=lambda r: r[0])
    assert norm(got) == norm(want)


def test_room_history_edge_cases(spark):
    """INSERT at t1, UPDATE without time, UPDATE at t3: the first two both end at t3."""
    from jerarca.operators.rooms import room_history
    import datetime as dt
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    feed = spark.createDataFrame(
        [(1, "INSERT", 7, t[0], t[0]), (2, "UPDATE", 7, None, t[1]), (2, "UPDATE", 7, None, t[1]),
         (3, "UPDATE", 7, t[2], t[2]), (4, "DELETE", 7, None, t[3])],
        "seq long, op string, id_patrimonio_ambiente long, fecha_modificacion timestamp_ntz, "
        "changed_at timestamp_ntz")
    from jerarca.sources.tables import ROOM_COLUMNS
    for c in ROOM_COLUMNS:
        feed = feed.withColumn(c, F.lit(None).cast("string"))
    rows = {r["seq"]: r for r in room_history(feed).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["fecha_final"] == t[2] and rows[2]["fecha_final"] == t[2]
    assert rows[2]["fecha_inicio"] == t[1] and rows[3]["fecha_final"] is None


def test_root_resolution_cycles_and_broken_links(spark):
    from jerarca.operators.items import resolve_roots
    items = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 99), (5, 4), (6, 7), (7, 6), (8, 6), (9, 9)],
        "id_item long, id_item_sup long")
    got = {r["id_item"]: tuple(r)[1:] for r in resolve_roots(items).collect()}
    assert got[1] == (1, 0, False, False) and got[3] == (1, 2, False, False)
    assert got[4] == (4, 0, True, False) and got[5] == (4, 1, True, False)
    for i in (6, 7, 8, 9):
        assert got[i] == (None, None, False, True)
