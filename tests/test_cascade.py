"""Cascading deactivation against a row-at-a-time simulation, and the cascade reports."""

from __future__ import annotations

import pytest

from jerarca.operators import cascade as CS
from jerarca.plans import cascade as P
from tests.brute_cascade import REASON, simulate
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.001"])
def test_cascade_matches_simulation(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    final, annulled = simulate(base)
    got = {(r["table_name"], r["id"]): r["activo"] for r in P.cascade_deactivation(spark, base).collect()}
    assert got == final
    items = {r["id_item"]: r for r in P.family_annulment_items(spark, base).collect()}
    assert set(items) == set(annulled)
    for iid, (fam, at, actor, seq) in annulled.items():
        r = items[iid]
        assert (r["id_familia"], r["sys_fech_anulcion"], r["id_per_anula"], r["cause_seq"]) == \
            (fam, at, actor, seq)
        assert r["activo_item"] == 0 and r["motivo_anulacion"] == REASON


CASES = [
    (P.group_cascade_delete, P.GROUP_CASCADE_DELETE_SQL),
    (P.class_key_rekey, P.CLASS_KEY_REKEY_SQL),
    (P.annulment_impact, P.ANNULMENT_IMPACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), sql, base)


def test_cascades_compare_no_more_than_the_feed_reaches(spark):
    """Classes of one group that change again and again meet only the switch-offs of their own time."""
    n = 400
    versions = spark.range(n).selectExpr("id * 2 AS seq", "cast(id % 4 AS int) AS id", "true AS exists", "7 AS v_id_grupo",
                                         "true AS v_activo", "CASE WHEN id + 4 < ${n} THEN (id + 4) * 2 END AS end_seq"
                                         .replace("${n}", str(n)))
    offs = spark.range(n).selectExpr("7 AS id", "id * 2 + 1 AS t", "current_timestamp() AS cause_changed_at", "'x' AS cause_actor")
    stretch = CS._stretch_width(versions, 0, 2 * n)
    assert stretch == 8
    reached = CS._reach_children(offs, versions, "id_grupo", 2 * n, 0, 2 * n, stretch)
    got = {(r.t, r.id) for r in reached.select("t", "id").collect()}
    assert got == {(2 * i + 1, c) for i in range(n) for c in range(4) if c <= i}
