"""Properties: numbering ignores partitioning; history merged at any split equals the whole."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from jerarca.operators import rooms as R
from jerarca.operators.keys import assign_surrogate_keys, rank_within_groups
from jerarca.sources.tables import read_table


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_surrogate_keys_gap_free_and_partitioning_free(spark, parts):
    rnd = random.Random(parts)
    rows = [(rnd.choice(["B", "S", None]), f"{rnd.randint(0, 40):02d}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "t string, code string, n int").repartition(parts)
    got = {r["n"]: r["id"] for r in assign_surrogate_keys(df, ["t", "code", "n"], "id", 2).collect()}
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1], r[2]))
    assert got == {r[2]: i + 2 for i, r in enumerate(order)}


def test_rank_within_groups_matches_sorting(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([1, 2, None]), rnd.randint(0, 5), i) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, f int, id int").repartition(7)
    got = {r["id"]: (r["rk"], r["first_id"]) for r in rank_within_groups(
        df, ["g"], [F.col("f").desc(), F.col("id").asc()], "rk", first_of="id").collect()}
    want = {}
    for g in (1, 2, None):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        for i, r in enumerate(members):
            want[r[2]] = (i + 1, members[0][2])
    assert got == want


@pytest.mark.parametrize("fraction", [0.1, 0.5, 0.9])
def test_merge_at_any_split_equals_whole(spark, data_root, fraction):
    changes = R.distinct_changes(read_table(spark, f"{data_root}/odd", "ambiente_changes"))
    seqs = sorted(r[0] for r in changes.select("seq").collect())
    split = seqs[int(len(seqs) * fraction)]
    merged = R.merge_history(R.build_history(changes.where(F.col("seq") <= split)),
                             changes.where(F.col("seq") > split))
    whole = R.build_history(changes)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
