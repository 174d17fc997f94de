"""Item table updates against reference SQL, and run a second time on their own result."""

from __future__ import annotations

import pytest

from jerarca.operators.item_sync import catalog_names, reactivate_items, sync_items
from jerarca.plans import item_updates as U
from jerarca.sources.tables import read_catalog, read_table
from tests.oracle import assert_same

CASES = [(U.catalog_item_sync, U.CATALOG_ITEM_SYNC_SQL), (U.item_reactivation, U.ITEM_REACTIVATION_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_a_second_run_changes_nothing(spark, data_root):
    base = f"{data_root}/odd"
    items, families = read_table(spark, base, "item_master"), read_table(spark, base, "item_familia")
    names, revisions = catalog_names(read_catalog(spark, base)), read_table(spark, base, "item_historial")
    first = sync_items(items, names, revisions).checkpoint()
    assert first.where("status in ('renamed', 'new')").count()
    again = sync_items(first.select(*items.columns), names, revisions)
    assert again.where("status in ('renamed', 'new')").count() == 0
    on = reactivate_items(items, items.where("id_item % 3 = 0"), families)
    assert on.where("reactivated").count()
    assert reactivate_items(on.select(*items.columns), items.where("id_item % 3 = 0"), families).where("reactivated").count() == 0
