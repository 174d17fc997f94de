"""Catalog migration: dimensions, classification and reports against reference SQL."""

from __future__ import annotations

import pytest

from jerarca.plans import activation as A
from jerarca.plans import catalog as C
from tests.oracle import assert_same

CASES = [
    (C.group_dimension, C.GROUP_DIMENSION_SQL),
    (C.class_dimension, C.CLASS_DIMENSION_SQL),
    (C.family_dimension, C.FAMILY_DIMENSION_SQL),
    (C.catalog_migration, C.CATALOG_MIGRATION_SQL),
    (C.item_family_assignment, C.ITEM_FAMILY_ASSIGNMENT_SQL),
    (C.catalog_item_labels, C.CATALOG_ITEM_LABELS_SQL),
    (C.catalog_preview, C.CATALOG_PREVIEW_SQL),
    (C.family_prefix_collisions, C.FAMILY_PREFIX_COLLISIONS_SQL),
    (C.conflicting_item_codes, C.CONFLICTING_ITEM_CODES_SQL),
    (C.catalog_coverage_summary, C.CATALOG_COVERAGE_SUMMARY_SQL),
    (C.ambiguous_item_codes, C.AMBIGUOUS_ITEM_CODES_SQL),
    (A.item_activation, A.ITEM_ACTIVATION_SQL),
    (A.activation_misses, A.ACTIVATION_MISSES_SQL),
    (A.resolved_id_list, A.RESOLVED_ID_LIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), sql, base)


def test_resolved_id_file_has_no_final_newline(spark, data_root):
    import glob
    import os

    from jerarca.plans.activation import activate_items, read_code_list
    from jerarca.runtime import run_dir
    from jerarca.sources.tables import read_table
    base = f"{data_root}/sf0.01"
    out = run_dir(spark, "test_id_file")
    activate_items(spark, read_code_list(spark, base), read_table(spark, base, "item_master"), out)
    text = open(os.path.join(out, "id_item.txt"), encoding="utf-8").read()
    expected = A.resolved_id_list(spark, base).first()["ids"]
    assert text == expected and not text.endswith("\n") and "," in text
    assert glob.glob(os.path.join(out, "annotated_list", "*.parquet"))
