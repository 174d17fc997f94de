"""Scoring a group of texts takes little memory besides the texts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from jerarca.llm.language_model import distinct_ngrams, log_perplexities


def test_lookups_take_little_memory():
    draw = random.Random(4)
    # Made-up words.
    texts = [" ".join(draw.choices(["red", "stone", "river", "cold", "lamp"], k=400)) for _ in range(1_000)]
    langs = ["en"] * len(texts)
    tracemalloc.start()
    try:
        known = distinct_ngrams(texts, langs)
        scores = log_perplexities(texts, langs, known, np.full(len(known), -2.0, np.float32))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.allclose(scores, 2.0)
    assert peak < 40_000_000, f"{peak:,} bytes"
