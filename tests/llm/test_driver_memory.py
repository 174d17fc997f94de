"""What the driver receives stays small."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from jerarca.llm import quality_classifier
from jerarca.llm.repeated_passages import repeated_keys


def made_up_texts(number: int) -> list[tuple[int, str]]:
    """Invented texts; every third is shouted, and two share each number of words."""
    draw = random.Random(6)
    words = ["red", "stone", "river", "cold", "lamp", "seven"]
    texts = [" ".join(draw.choices(words, k=40 + i // 2)) for i in range(number)]
    return [(i, text.upper() + "!!!" if i % 3 == 0 else text) for i, text in enumerate(texts)]


def test_training_sends_only_the_model_to_the_driver(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_texts(300), "doc_id long, text string").repartition(4)
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    received = []

    def counted(method):
        def call(frame):
            rows = method(frame)
            received.append(len(rows))
            return rows
        return call

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(type(docs), name, counted(getattr(type(docs), name)))
    model = quality_classifier.train(docs, labels)
    assert max(received) == 1
    shouted, calm = (quality_classifier.features(text) for _, text in made_up_texts(2))
    low, high = model.scores([shouted, calm])
    assert low < quality_classifier.THRESHOLD < high


def test_filter_of_repeated_keys_follows_the_text(spark):
    rows = made_up_texts(300)
    size = sum(len(text) for _, text in rows)
    found = repeated_keys(spark.createDataFrame(rows, "doc_id long, text string"), size)
    assert found.any()
    assert len(found) <= size / 4
