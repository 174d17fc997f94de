"""Families suggested by name, against a search over all pairs."""

from __future__ import annotations

import random

import pytest

from jerarca.functions.lexemes import text_lexemes
from jerarca.operators.similarity import _best, most_similar
from jerarca.plans import catalog, search
from jerarca.sources.tables import read_table


def best_match(words: set, others: list[tuple[int, set]]) -> tuple[int | None, float]:
    found = [(-len(words & own) / len(words | own), key) for key, own in others if words & own]
    score, key = min(found, default=(0.0, None))
    return key, -score


def test_most_similar_equals_all_pairs(spark):
    draw = random.Random(8)
    # A few words stand in nearly every set, as in names that begin alike.
    some = lambda: {f"w{min(draw.randint(0, 60), draw.randint(0, 60))}" for _ in range(draw.randint(1, 9))} | set(
        draw.choices(["common", "usual"], k=draw.randint(0, 2)))
    others = [(i, some()) for i in range(400)]
    sets = [some() for _ in range(400)] + [{"common"}, {"usual", "common"}, {"unheard-of"}, {"w1", "w1"}]
    tables = [spark.createDataFrame([(sorted(own),) for own in sets], "words array<string>"),
              spark.createDataFrame([(i, sorted(own)) for i, own in others], "id int, words array<string>")]
    found = {tuple(row["words"]): (row["id"], row["score"]) for row in most_similar(*tables).collect()}
    expected = {tuple(sorted(own)): best_match(own, others) for own in sets}
    assert found == {words: best for words, best in expected.items() if best[0] is not None}
    assert most_similar(tables[0], tables[1].where("false")).count() == 0


def test_matches_are_reduced_without_sorting_them(spark):
    """Sorting would hold all matches of a task at once; hashing holds one row for each set and score."""
    rows = [(["a"], 3, 0.5), (["a"], 2, 0.5), (["a"], 1, 0.2), (["b"], 9, 1.0)]
    best = _best(spark.createDataFrame(rows, "words array<string>, id int, score double"))
    assert sorted(map(tuple, best.select("words", "id", "score").collect())) == [(["a"], 2, 0.5), (["b"], 9, 1.0)]
    assert "SortAggregate" not in best._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggestions_equal_all_pairs(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    families = [(row["id_familia"], set(text_lexemes(row["nombre_familia"])))
                for row in read_table(spark, base, "item_familia").where("id_familia <> 1").collect()]
    names = {row["id_item"]: row["nomb_item"] for row in read_table(spark, base, "item_master").collect()}
    unclassified = catalog.item_family_assignment(spark, base).where("id_familia is null or id_familia = 1")
    expected = {(row["id_item"], names[row["id_item"]], *best_match(set(text_lexemes(names[row["id_item"]])), families))
                for row in unclassified.collect()}
    found = search.unclassified_item_suggestions(spark, base).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
