"""Segmented per-key scans equal a plain sequential scan, whatever the segment width."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from jerarca.operators.ordered import nearest_earlier, nearest_later, running_max_earlier


def _rows(seed):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(1, 400), 150)
    # key 0 is hot: about a third of the rows
    return [(0 if rnd.random() < 0.34 else rnd.randint(1, 6), s,
             None if rnd.random() < 0.4 else rnd.randint(0, 50)) for s in seqs]


def _brute(rows):
    by_key = {}
    for k, s, v in rows:
        by_key.setdefault(k, []).append((s, v))
    later, earlier, maxes = {}, {}, {}
    for k, items in by_key.items():
        items.sort()
        for i, (s, v) in enumerate(items):
            nxt = [x for _, x in items[i + 1:] if x is not None]
            prv = [x for _, x in items[:i] if x is not None]
            later[s] = nxt[0] if nxt else None
            earlier[s] = prv[-1] if prv else None
            maxes[s] = max(prv) if prv else None
    return later, earlier, maxes


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("width", [1, 3, 17, 10 ** 9])
def test_segmented_scans_match_brute_force(spark, seed, width):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k int, seq long, v int")
    later, earlier, maxes = _brute(rows)
    got = nearest_later(df, "k", "seq", F.col("v"), "out", width).collect()
    assert {r["seq"]: r["out"] for r in got} == later
    got = nearest_earlier(df, "k", "seq", F.col("v"), "out", width).collect()
    assert {r["seq"]: r["out"] for r in got} == earlier
    got = running_max_earlier(df, "k", "seq", F.col("v"), "out", width).collect()
    assert {r["seq"]: r["out"] for r in got} == maxes
