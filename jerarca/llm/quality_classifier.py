"""A quality classifier learnt from trusted good texts and unlabelled web text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.llm.tables import read

#: At most about this many rows each of trusted positives and of unlabelled texts train the model.
TRAINING_ROWS = 20_000
THRESHOLD = 0.3
HELD_OUT_FOLDS = 5
STEPS = 1_500
RATE = 0.05
DECAY = 1e-4

_KINDS = {"upper": str.isupper, "lower": str.islower, "digit": str.isdigit, "space": str.isspace}
_SINGLE = "!?.,;:'\"-|#*$%&<>()[]{}/\\_=+@~^"


def _kind_table() -> np.ndarray:
    """For each code point up to 0x3000, its column among the character shares."""
    kinds = list(_KINDS.values())
    table = np.full(0x3001, len(kinds), np.int64)
    for point in range(0x3000):
        for column, test in enumerate(kinds):
            if test(chr(point)):
                table[point] = column
                break
    for column, char in enumerate(_SINGLE, len(kinds) + 1):
        table[ord(char)] = column
    return table


_KIND_OF = _kind_table()
_SHARES = len(_KINDS) + 1 + len(_SINGLE)
FEATURES = _SHARES + 7


def features(text: str) -> np.ndarray:
    """Numbers that describe the form of a text: shares of characters, repetition, word lengths."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    shares = np.bincount(_KIND_OF[np.minimum(points, 0x3000)], minlength=_SHARES) / max(1, len(points))
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    repeats = sum(map(str.__eq__, words, words[1:]))
    form = (repeats / n, len(set(words)) / n, np.log1p(len(words)) / 10, len(set(lines)) / len(lines),
            lengths.mean() / 10, lengths.std() / 10, np.log1p(n / len(lines)) / 10)
    # Square roots spread out the many shares near 0.
    return np.concatenate([np.sqrt(shares), form]).astype(np.float32)


def _feature_rows(docs: DataFrame) -> DataFrame:
    """``text`` turned into ``features``; the other columns stay."""
    kinds = {name: kind for name, kind in docs.dtypes if name != "text"}

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kinds), pa.array(rows, pa.list_(pa.float32()))],
                [*kinds, "features"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items())
    return docs.mapInArrow(described, f"{schema}, features array<float>")


class QualityModel(NamedTuple):
    """A logistic model over scaled features and their squares."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(expand(rows, self.mean, self.scale) @ self.weights, -30, 30)))


def expand(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    scaled = np.clip((rows - mean) / scale, -8, 8)
    return np.hstack([scaled, scaled ** 2 / 4, np.ones((len(rows), 1))])


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss.

    The risk on bad texts is what unlabelled texts lose when called bad, less the
    share ``prior`` of it that good texts cause. That difference can't truly be
    negative; where it is, the model overfits, and the step goes back on it.
    """
    mean, scale = unlabelled.mean(0), np.maximum(unlabelled.std(0), 1e-3)
    good, mixed = expand(positive, mean, scale), expand(unlabelled, mean, scale)
    weights = np.zeros(good.shape[1])
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, STEPS + 1):
        of_good, of_mixed = good @ weights, mixed @ weights
        bad_risk = np.logaddexp(0, of_mixed).mean() - prior * np.logaddexp(0, of_good).mean()
        bad_slope = (sigmoid(of_mixed) @ mixed / len(mixed) - prior * (sigmoid(of_good) @ good) / len(good))
        if bad_risk >= 0:
            slope = bad_slope - prior * (sigmoid(-of_good) @ good) / len(good)
        else:
            slope = -bad_slope
        slope += DECAY * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        weights -= RATE * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, weights, prior)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are kept for measuring."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % HELD_OUT_FOLDS == 0


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Learn from labels outside the held-out fifth, or return None without any positives.

    Texts labelled good are the trusted positives; a sample of all texts, labels
    unseen, is the unlabelled side. The share of good ones among the labelled
    estimates the class prior. Both samples are chosen by a hash of the id and
    hold at most about ``rows`` rows. One task fits them, so that the driver gets
    the weights only.
    """
    known = (labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    good, total = known.agg(F.sum("quality"), F.count(F.lit(1))).first()
    if not good:
        return None
    prior = min(good / total, 0.99)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000.0
    trusted = known.where((F.col("quality") == 1) & (draw < rows / good)).select("doc_id")
    documents = docs.select("doc_id", "text")
    mixed = documents.where(draw < rows / max(1, docs.count())).select("text", F.lit(False).alias("trusted"))
    chosen = documents.join(F.broadcast(trusted), "doc_id").select("text", F.lit(True).alias("trusted"))
    # The order of the rows decides how sums are rounded.
    sample = _feature_rows(chosen.unionByName(mixed)).withColumn("place", F.monotonically_increasing_id())

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (parts := list(batches)):
            return
        table = pa.Table.from_batches(parts).sort_by("place")
        matrix = table.column("features").combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
        is_good = table.column("trusted").to_numpy()
        if is_good.any() and not is_good.all():
            mean, scale, weights, _ = fit(matrix[is_good], matrix[~is_good], prior)
            yield pa.RecordBatch.from_pydict({"mean": [mean], "scale": [scale], "weights": [weights]})

    found = sample.repartition(1).mapInArrow(fitted, "mean array<float>, scale array<float>, weights array<double>")
    for mean, scale, weights in found.collect():
        return QualityModel(np.array(mean, np.float32), np.array(scale, np.float32), np.array(weights), prior)
    return None


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted`` to ``docs``; all rows and columns stay.

    Only the text counts. A NULL text counts as empty. Without positive labels
    nothing can be learnt, and every text scores 0.5.
    """
    known = docs.sparkSession.sparkContext.broadcast(train(docs, labels))
    kept = docs.drop("score", "predicted")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            if model and texts:
                scores = model.scores(np.array([features(text or "") for text in texts]))
            else:
                scores = np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()),
                 pa.array((scores >= THRESHOLD).astype(np.int32))], [*batch.schema.names, "score", "predicted"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes)
    return kept.mapInArrow(scored, f"{schema}, score double, predicted int")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of all documents."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, read(spark, base_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
