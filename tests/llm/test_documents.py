"""Document operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from jerarca.llm import packing, quality_classifier, quality_rules, repeated_passages, sentence_pieces, sharding
from jerarca.llm.near_duplicates import near_duplicates
from jerarca.llm.repeated_passages import LENGTH, remove_repeats
from jerarca.llm.sentence_pieces import Normalizer, PieceEncoder

SCHEMA = "doc_id long, text string, lang string, kept string"  # ``kept`` clashes with results


def made_up_documents() -> list[tuple]:
    """Invented prose with copies, edited copies, shared passages and odd rows."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghé", k=draw.randint(1, 8))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    passage, base = prose(40), prose(120).split()
    texts = [None, "", " \n\t", "one", "ONE", "one two", "a" * 3000, "é" * 400, prose(30_000)]
    for _ in range(40):
        copy = list(base)
        for _ in range(draw.randint(0, 14)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        texts += [" ".join(copy), f"{prose(30)}\n{passage} {prose(20)}", prose(60)]
    rows = [(i, text, draw.choice(["en", "fr", None]), "x") for i, text in enumerate(texts + texts[-20:])]
    draw.shuffle(rows)
    return [*rows, rows[0], (None, base[0], "en", "x")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(documents, empty):
    sets = {}
    for key, text, *_ in made_up_documents():
        words = (text or "").lower().split()
        if key is not None:
            sets[key] = {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    root = {key: key for key in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    found = [r for r in near_duplicates(documents, words=2).collect() if r["doc_id"] is not None]
    assert len(found) == documents.count() - 1
    assert {r["doc_id"]: r["component_id"] for r in found} == root
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (root[r["doc_id"]] == r["doc_id"])
               for r in found)
    assert near_duplicates(empty).count() == 0


def test_repeats_equal_brute_force(documents, empty):
    first, expected = {}, {}
    rows = {key: (text or "").encode() for key, text, *_ in made_up_documents() if key is not None}
    for key in sorted(rows):
        data, gone = rows[key], np.zeros(len(rows[key]), bool)
        for i in range(len(data) - LENGTH + 1):
            if first.setdefault(data[i:i + LENGTH], key) < key:
                gone[i:i + LENGTH] = True
        expected[key] = bytes(np.frombuffer(data, np.uint8)[~gone])
    found = remove_repeats(documents).collect()
    assert {r["doc_id"]: bytes(r["kept_bytes"]) for r in found if r["doc_id"] is not None} == expected
    assert all(r["n_bytes"] == len(r["kept_bytes"]) + r["n_removed"] and r["kept"] == "x" for r in found)
    assert remove_repeats(empty).count() == 0


def test_shares_of_a_common_key_find_the_same_strings(monkeypatch):
    draw = random.Random(7)
    letters = {1: b"abcd", 2: b"efgh", 3: b"ijkl"}  # equal strings have equal keys
    passages = {key: [bytes(draw.choices(own, k=draw.randint(LENGTH, 130))) for _ in range(20)] for key, own in letters.items()}
    rows = []
    for i in range(400):
        key = draw.choice([1, 1, 1, 2, 3])
        rows.append({"key": key, "doc_id": i % 97, "digest": i, "start": 5, "end": 90,
                     "data": draw.choice([None, draw.choice(passages[key]), b"".join(draw.choices(passages[key], k=2))])})
    group = pa.Table.from_pylist(rows)
    spans = lambda: sorted(map(str, repeated_passages._earlier_strings(group).to_pylist()))
    at_once = spans()
    for size in (400, 5_000):
        monkeypatch.setattr(repeated_passages, "COMPARED_BYTES", size)
        assert spans() == at_once and len(at_once) > 200


def test_packing_keeps_every_token_in_full_sequences(documents, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    rows = packing.pack(packing.token_pieces(documents, path)).toPandas()
    ends = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    for _, one in ends:
        assert (one.offset == one.length.cumsum() - one.length).all() and one.length.sum() <= 2048
    assert rows.sequence_id.nunique() == -(-rows.length.sum() // 2048)
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_word_ids_equal_the_tokenizer():
    known = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    draw = random.Random(3)
    odd = ["it's a. b,'s", "a<|endoftext|>. x", "ΣΑΣ. Ünï..", "a\tb\x85c", "é.", "한"]
    odd += [f"ab{chr(c)}cd {chr(c)}x x{chr(c)}." for c in range(0x300) if chr(c).isalpha()]
    for text in odd + ["".join(draw.choices(" \n.,!'stva1<|>é", k=25)) for _ in range(300)]:
        expected = known.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(known.of_text(text), "<u4").tolist() == expected, text


def test_pieces_cover_the_text(documents, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL)
    encoder = PieceEncoder(path)
    for text in ("", " a  b ", "日本 é\n👧", "x▁y"):
        ids = encoder.encode(text)
        spans, data = encoder.spans(text, ids), text.encode()
        assert b"".join(data[a:b] for a, b in spans) == data and encoder.decode(ids) == text.replace("▁", " ")
    rows = sentence_pieces.piece_spans(documents.where("doc_id is not null"), path).collect()
    texts = {key: (text or "").encode() for key, text, *_ in made_up_documents()}
    for row in rows:
        data = texts[row["doc_id"]]
        assert b"".join(data[a:b] for a, b in zip(row["starts"], row["ends"], strict=True)) == data
    digests = {row["doc_id"]: row for row in sentence_pieces.encode_digests(documents, path).collect()}
    for row in rows:
        found = digests[row["doc_id"]]
        assert found["ids_sha256"] == sha256(np.array(row["ids"], "<u4").tobytes()).hexdigest()
        assert found["decoded_sha256"] == sha256(texts[row["doc_id"]]).hexdigest()
    assert sentence_pieces.encode_digests(documents, path).count() == documents.count()
    assert sentence_pieces.encode_digests(empty, path).count() == 0


def test_digests_follow_the_located_pieces(documents, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL)
    located = sentence_pieces.piece_spans
    monkeypatch.setattr(sentence_pieces, "piece_spans", lambda docs, path: located(docs, path).where("doc_id is null"))
    assert [row["doc_id"] for row in sentence_pieces.encode_digests(documents, path).collect()] == [None]


def test_normalisation_equals_the_library():
    from sentencepiece import SentencePieceNormalizer
    library = SentencePieceNormalizer(rule_name="nmt_nfkc")
    own = Normalizer.of_model(library.serialized_model_proto())
    for text in ("ｶﾞ x ﬁ  ① ½", "  é ... …  ", "㌀", ""):
        normal, places = own(text)
        assert normal.decode() == library.normalize(text) and len(places) == len(normal) + 1


def test_shards_are_gapless_and_grow_into_themselves(documents, empty):
    rows = sharding.shard_documents(documents).toPandas()
    assert len(rows) == documents.count()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert ((rows.shard == rows.grown_shard) | (rows.grown_shard == 16)).all()
    assert sharding.shard_documents(empty).count() == 0


def test_shards_follow_their_weights(spark):
    tree = {"a": {"r": {0: 1.0, 1: 3.0}}, "b": {"s": {2: 4.0, 3: 0.0}}}
    shards = lambda tree: dict(sharding.place(spark.range(20_000), "id", tree).select("id", "shard").collect())
    before = shards(tree)
    counts = Counter(before.values())
    assert set(counts) == {0, 1, 2}
    assert all(abs(counts[shard] / 20_000 - share) < 0.02 for shard, share in {0: 1 / 8, 1: 3 / 8, 2: 1 / 2}.items())
    # More weight in one region takes keys into it, and moves none between shards of the other.
    tree["b"] = {"s": {2: 2.0, 3: 2.0}}
    even = shards(tree)
    assert all(even[key] == shard for key, shard in before.items() if shard < 2)
    tree["a"] = {"r": {0: 1.0, 1: 3.0}, "q": {4: 4.0}}
    after = shards(tree)
    moved = {(even[key], after[key]) for key in even if even[key] != after[key]}
    assert moved == {(0, 4), (1, 4), *((old, new) for old in (2, 3) for new in (0, 1, 4))}


def test_one_more_shard_takes_keys_only_into_itself(spark):
    for shards in (1, 5, 16, 18):
        tree = sharding.even_tree(shards)
        rows = sharding.place(spark.range(3_000), "id", tree).select("id", sharding.F.col("shard").alias("old"))
        moved = sharding.place(rows, "id", sharding.grown(tree, shards)).where("shard != old")
        assert {row["shard"] for row in moved.collect()} == {shards}


def test_quality_measures_and_rules(documents, empty):
    assert quality_rules.measure("a b c a b c\n\nx | y\nx | y") == (12, 12, 2, 1, 12)
    rows = {r["doc_id"]: r for r in quality_rules.judge_quality(documents).collect()}
    assert not rows[0]["kept"] and rows[8]["kept"] and rows[8]["n_words"] == 30_000
    assert quality_rules.judge_quality(empty).count() == 0


def test_few_labels_and_clashing_columns(documents, spark):
    named = documents.selectExpr("*", "'a' lowest", "'b' highest", "'c' n_words")
    plain = {(r["doc_id"], r["kept"]) for r in quality_rules.judge_quality(documents).collect()}
    for good in (0, 1, 19, 20):
        labels = spark.range(20, 20 + good).selectExpr("id doc_id", "1 quality")
        rows = quality_rules.judge_quality(named, labels).collect()
        assert len(rows) == documents.count() and {(r["lowest"], r["highest"]) for r in rows} == {("a", "b")}
        # A few labels more or less change few verdicts.
        assert len(plain ^ {(r["doc_id"], r["kept"]) for r in rows}) <= 8


def test_slices_answer_in_order():
    from jerarca.llm import language_model as lm
    hashes = np.sort(np.random.default_rng(1).integers(-2**63, 2**63 - 1, 5_000))
    places, parts = lm.by_slice(hashes, 7)
    assert places.tolist() == list(range(7)) and np.array_equal(parts.flatten().to_numpy(), hashes)
    for place, part in zip(places, parts):
        known = pa.table({"ngrams": [part], "logs": [list(range(len(part)))]})
        asked = pa.table({"_group": pa.array([3, 4], pa.int32()), "slice": pa.array([place] * 2, pa.int32()),
                          "asked": pa.array([part.as_py()[::2], part.as_py()[5:9]])})
        assert lm.look_up(asked, known)["logs"].to_pylist() == [list(range(0, len(part), 2)), [5, 6, 7, 8]]
    assert len(lm.by_slice(np.empty(0, np.int64), 7)[1]) == 0


def test_language_model_counts_every_occurrence(documents):
    from jerarca.llm import language_model as lm
    characters = documents.selectExpr("sum(length(text))").first()[0]
    assert lm.count_ngrams(documents).selectExpr("sum(seen)").first()[0] == characters


def brute_force_model(text: str, alphabet: set[str]):
    """Modified Kneser-Ney over characters: a function from context and character to probability."""
    text = "   " + text
    levels = [Counter(text[i:i + 4] for i in range(len(text) - 3))]
    while len(levels) < 4:
        levels.append(Counter(gram[1:] for gram in levels[-1]))
    discounts = []
    for level in levels:
        n = [max(1, list(level.values()).count(i)) for i in range(5)]
        raw = [i - (i + 1) * n[1] / (n[1] + 2 * n[2]) * n[i + 1] / n[i] for i in (1, 2, 3)]
        discounts.append([0, *(min(max(d, 0.1), i - 0.1) for i, d in enumerate(raw, 1))])

    def probability(context: str, last: str) -> float:
        at = 3 - len(context)
        level, cut = levels[at], discounts[at]
        after = [count for gram, count in level.items() if gram[:-1] == context]
        lower = probability(context[1:], last) if context else 1 / len(alphabet)
        if not after:
            return lower
        count = level[context + last]
        freed = sum(cut[min(c, 3)] for c in after)
        return (count - cut[min(count, 3)] + freed * lower) / sum(after)
    return probability


def test_language_model_equals_brute_force(spark):
    from jerarca.llm import language_model as lm
    text = "The cat sat on the mat, and that was THAT. Это кот, а это кит. 猫が好き" * 2
    other = "The dog? 犬が好き"
    alphabet = set(text + other)
    expected = brute_force_model(text, alphabet)
    docs = spark.createDataFrame([(text, "x"), (other, "x")], "text string, lang string")
    counts = lm.count_ngrams(docs, docs.where("text not like '%dog%'"))
    assert counts.selectExpr("sum(seen)", "sum(taught)").first() == (len(text + other), len(text))
    rows = lm.smooth(counts.withColumnRenamed("taught", "count")).collect()
    for row in rows:
        context = "".join(chr(row["context"] >> shift & (1 << lm.BITS) - 1) for shift in (42, 21, 0))
        assert abs(row["probability"] - expected(context, chr(row["last"]))) < 1e-9
        assert abs(sum(expected(context, last) for last in alphabet) - 1) < 1e-6


def test_scrambled_letters_fail_in_any_script(spark):
    draw = random.Random(2)
    words = "кошка собака дерево молоко человек работа город дорога письмо вечер утро книга школа".split()
    texts = [" ".join(draw.choices(words, k=80)) for _ in range(60)]
    # Deliberately corrupted for the test: the letters of each word in random order.
    texts += [" ".join("".join(draw.sample(word, len(word))) for word in text.split()) for text in texts[:3]]
    docs = spark.createDataFrame([(i, text, "ru") for i, text in enumerate(texts)],
                                 "doc_id long, text string, lang string")
    rows = {row["doc_id"]: row for row in quality_rules.judge_quality(docs).collect()}
    worst = max(rows[i]["log_perplexity"] for i in range(60))
    assert all(rows[i]["log_perplexity"] > worst + 0.5 and not rows[i]["kept"] for i in range(60, 63))


def test_one_source_of_junk_does_not_set_the_bands(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("etaoinshr", k=draw.randint(2, 7))) for _ in range(300)]
    good = [(" ".join(draw.choices(words, k=100)), f"site{i % 8}") for i in range(160)]
    # Made up for the test: a third of the rows is random letters from one source.
    junk = [(" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(100)), "hot")
            for _ in range(80)]
    docs = spark.createDataFrame([(i, text, "en", source) for i, (text, source) in enumerate(good + junk)],
                                 "doc_id long, text string, lang string, source string")
    kept = {row["doc_id"] for row in quality_rules.judge_quality(docs).where("kept").collect()}
    assert kept == set(range(160))


def test_classifier_on_held_out_documents(spark, data_root, documents, empty):
    base = f"{data_root}/sf0.01"
    scores = quality_classifier.document_scores(spark, base)
    labels = spark.read.parquet(f"{base}/labels.parquet").where("quality is not null")
    right = scores.where("held_out").join(labels, "doc_id").selectExpr("avg(int(predicted = quality))").first()[0]
    assert right > 0.95
    none = labels.where("false")
    assert {r["score"] for r in quality_classifier.score_quality(documents, none).collect()} == {0.5}
    assert quality_classifier.score_quality(empty, none).count() == 0
