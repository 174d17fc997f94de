"""Hard negatives, ranked search and word encoding against brute force and the library."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from jerarca.llm import hard_negatives as negatives
from jerarca.llm import lexical_search as search
from jerarca.llm.word_pieces import TOKENIZER, WordEncoder, decode_words, encode_words


def expected_negatives(rows: dict[int, tuple[int, np.ndarray]], anchors: list[int]) -> set[tuple]:
    """Every anchor against every row."""
    found = set()
    for anchor in anchors:
        label, vector = rows[anchor]
        scores = sorted(((-int(other @ vector), key, own) for key, (own, other) in rows.items() if key != anchor))
        for score, positive, _ in [row for row in scores if row[2] == label][:5]:
            fit = [row for row in scores if row[2] != label and 30 * -score <= 100 * -row[0] <= 90 * -score]
            found |= {(anchor, positive, rank, key, -score, -own) for rank, (own, key, _) in enumerate(fit[:10], 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SHARD_ROWS", 300)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 10)
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(900, 5))
    vectors[200:500] = vectors[200]  # a common vector, so that many scores tie
    vectors[500:510] = 0
    labels = draw.integers(0, 4, 900)
    labels[7] = 9  # an anchor without positives
    rows = [(i, vector.tolist(), int(label), "x") for i, (vector, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(900, None, 1, "x"), (901, [1.0] * 5, None, "x"), (902, [float("nan")] * 5, 1, "x"), (903, [], 1, "x"),
           (904, [1.0, None, 1.0, 1.0, 1.0], 1, "x"), (905, [float("inf")] * 5, 1, "x"), (906, [1.0] * 3, 1, "x"),
           (None, [1.0] * 5, 1, "x"), rows[14]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, shard string")
    known = {i: (int(labels[i]), np.floor(256 * vectors[i]).astype(int)) for i in range(900)}
    found = negatives.hard_negatives(table, table.where("vec_id % 7 = 0 or vec_id > 900")).collect()
    assert len(found) == len(set(found)) and len(found) > 100
    assert set(map(tuple, found)) == expected_negatives(known, [i for i in range(900) if i % 7 == 0])
    assert negatives.hard_negatives(table.where("false"), table).count() == 0
    assert negatives.hard_negatives(table, table.where("false")).count() == 0


def expected_matches(docs: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    """Every item against every document, straight from the formula."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub(
        "[A-Z]", lambda found: found[0].lower(), text or ""))
    counts = [(key, Counter(terms(text))) for key, text, *_ in docs if key is not None]
    counts = [(key, own) for key, own in counts if own]
    number, total = len(counts), sum(own.total() for _, own in counts)
    df = Counter(term for _, own in counts for term in own)
    found = []
    for item, text, *_ in items:
        scores = []
        for key, own in counts:
            m = 25 + 75 * own.total() * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[term] + 1)))
                        * (10**9 * own[term] // (1000 * own[term] + 8 * m)) for term in terms(text) if term in own)
            scores += [(-score, key)] if score else []
        found += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_search_equals_the_formula(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", 150)
    monkeypatch.setattr(search, "BLOCK_ITEMS", 8)
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeÉé1", k=draw.randint(1, 3))) for _ in range(300)]
    prose = lambda size: " ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(300)], k=size))
    docs = [(i, prose(draw.randint(1, 60)), "x") for i in range(500)]
    docs += [(500 + i, docs[3][1], "x") for i in range(60)]  # copies, so that scores tie
    docs += [(600, None, "x"), (601, "", "x"), (602, " .,-\n", "x"), (603, prose(20_000), "x"), (604, "A_b\x00É", "x"),
             (None, prose(9), "x")]
    items = [(i, prose(draw.randint(1, 40)), 5) for i in range(20)]
    items += [(20, None, 5), (21, "", 5), (22, "unheard-of", 5), (23, docs[3][1], 5), (24, words[0] * 3 + " " + words[1], 5)]
    tables = [spark.createDataFrame(docs, "doc_id long, text string, term string").repartition(4),
              spark.createDataFrame(items, "item_id long, text string, block int")]
    found = search.search_documents(*tables)
    assert sorted(map(tuple, found.collect())) == expected_matches(docs, items)
    for empty in ([tables[0].where("false"), tables[1]], [tables[0], tables[1].where("false")]):
        assert search.search_documents(*empty).count() == 0


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def test_words_equal_the_library(encoder):
    draw = random.Random(6)
    letters = [chr(i) for i in range(0x250)] * 2 + list("İΣσς́̈ 　日本한글ǅﬁ½²😀'''stremvdl    <|>")
    texts = ["", " \n", "x" * 5000, "ab1" * 900, "<|endoftext|>It's<|STARTOFTEXT|><|startoftext|>", "İstanbul ΑΣ we'll"]
    texts += ["".join(draw.choices(letters, k=draw.randint(0, 30))) for _ in range(5_000)]
    for text in texts:
        ids = encoder.library.encode(text, add_special_tokens=False).ids
        own = np.frombuffer(encoder.encode(text), np.uint32)
        assert own.tolist() == ids, text
        assert encoder.decode(own).decode() == encoder.library.decode(ids, skip_special_tokens=False), text


def test_encoded_rows(spark, encoder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    rows = [(1, None, b"x"), (2, "Hello, world", b"x"), (2, "Hello, world", b"x"), (None, "\t", b"x"), (3, "é " * 50_000, b"x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary")
    found = Counter((row["doc_id"], bytes(row["ids"]), row["decoded"])
                    for row in decode_words(encode_words(docs, path), path).collect())
    library = encoder.library
    assert found == Counter(
        (key, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False))
        for key, ids in ((key, library.encode(text or "", add_special_tokens=False).ids) for key, text, _ in rows))
    assert encode_words(docs.where("false"), path).count() == 0
