"""Quality rules: counts over words, lines and symbols, and bands of perplexity by language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jerarca.llm.language_model import (by_slice, count_ngrams, distinct_ngrams, log_perplexities,
                                        log_probabilities, look_up, sorted_slices)
from jerarca.llm.tables import read, saved, text_or_empty
from jerarca.operators.membership import key_filter, may_have_key

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: How far, in interquartile ranges, the bands reach from a language's quartiles.
BAND_REACH = 3.0
#: Nats a character to which the quartiles are exact.
BAND_STEP = 0.001
#: The least width taken for an interquartile range, in nats a character.
LEAST_SPREAD = 0.02
#: Widens the bands for short texts, whose mean over n characters strays by about 1/sqrt(n).
SHORT_TEXT_MARGIN = 2.5
#: Typical documents that weigh as much in the bands as all documents of the language.
PRIOR_DOCUMENTS = 10
#: Characters of text that are scored together.
GROUP_CHARS = 8_000_000
#: About so many n-grams make a slice of the model.
SLICE_NGRAMS = 100_000
GROUPS_A_COPY = 64
SYMBOLS = b"#*$%&|<>"

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SCHEMA = ", ".join(f"{name} long" for name in _MEASURES)


def repeated_words(words: list[bytes]) -> int:
    """Words in 3-word windows that occur twice or more, the first occurrence included."""
    if len(words) < 4:
        return 0
    keys = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (keys[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ keys[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ keys[2:]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(words), bool)
    twice = np.concatenate([order[1:][same], order[:-1][same]])
    for i in range(3):
        again[twice + i] = True
    return int(again.sum())


def measure(text: str) -> tuple[int, ...]:
    """The measures of one text; words are what ASCII white space separates."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode("utf-8")), len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def good_documents(labels: DataFrame, teachers: bool) -> DataFrame:
    """Ids labelled good: the half that teaches the model, or the half that sets the bands."""
    draw = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 2
    return labels.where((F.col("quality") == 1) & (draw == int(not teachers))).select("doc_id").distinct()


def ngram_counts(docs: DataFrame, labels: DataFrame | None) -> DataFrame:
    """N-gram counts of all texts, and of those that teach; only the latter are shuffled, to meet their labels."""
    texts = docs.select("doc_id", "text", "lang")
    if labels is None:
        return count_ngrams(texts)
    ids = good_documents(labels, teachers=True).select(F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    likely = may_have_key(texts, ["doc_id"], key_filter(ids, ["doc_id"]))
    return count_ngrams(texts, likely.join(ids, "doc_id", "left_semi"))


def with_perplexity(docs: DataFrame, columns: list[str], labels: DataFrame | None) -> DataFrame:
    """The measures and ``log_perplexity`` of every row of ``docs``, with its own ``columns``.

    Texts are dealt into groups of about ``GROUP_CHARS`` characters. A group asks
    each slice of the model once for its n-grams there, and is scored with the
    answers. So that no slice answers all groups in one task, it is copied for
    every ``GROUPS_A_COPY`` of them.
    """
    counts = saved(ngram_counts(docs, labels), "ngrams")
    characters, known = counts.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count(F.lit(1))).first()
    groups, slices = 1 + characters // GROUP_CHARS, 1 + known // SLICE_NGRAMS
    model = saved(sorted_slices(log_probabilities(counts), slices), "model")
    group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int")
    kept = [name for name in columns if name not in (*_MEASURES, "log_perplexity")]
    dealt = docs.select(*dict.fromkeys([*kept, "text", "lang"]), group.alias("_group"))

    def texts_of(rows: pa.Table) -> tuple[list[str], list[str]]:
        return tuple([value or "" for value in rows[name].to_pylist()] for name in ("text", "lang"))

    def asked(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        places, parts = by_slice(distinct_ngrams(*texts_of(rows)), slices)
        return pa.table({"_group": pa.array(np.full(len(places), key[0].as_py(), np.int32)),
                         "slice": pa.array(places), "asked": parts})

    def scored(rows: pa.Table, answers: pa.Table) -> pa.Table:
        texts, langs = texts_of(rows)
        columns = np.array([measure(text) for text in texts], np.int64).reshape(-1, len(_MEASURES)).T
        logs = answers.sort_by("slice")["logs"].combine_chunks().flatten().to_numpy()
        scores = log_perplexities(texts, langs, distinct_ngrams(texts, langs), logs)
        return pa.table([*(rows[name] for name in kept), *map(pa.array, columns), pa.array(scores, from_pandas=True)],
                        [*kept, *_MEASURES, "log_perplexity"])

    copy = (F.col("_group") / GROUPS_A_COPY).cast("int")
    copies = model.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(groups // GROUPS_A_COPY))))
    requests = dealt.groupBy("_group").applyInArrow(asked, "_group int, slice int, asked array<long>")
    answers = (requests.withColumn("_copy", copy).groupBy("slice", "_copy").cogroup(copies.groupBy("slice", "_copy"))
               .applyInArrow(look_up, "_group int, slice int, logs array<float>"))
    schema = "".join(f"`{name}` {kind}, " for name, kind in docs.select(*kept).dtypes)
    return (dealt.groupBy("_group").cogroup(answers.groupBy("_group"))
            .applyInArrow(scored, f"{schema}{_SCHEMA}, log_perplexity double"))


def perplexity_bands(scored: DataFrame) -> DataFrame:
    """``_lowest`` and ``_highest`` log perplexity that pass in each language.

    Documents with ``_typical`` set the quartiles. All documents of the language
    together count as ``PRIOR_DOCUMENTS`` more, so they decide where few typical ones
    are known and fade where many are. Every source weighs the same, however many
    documents it has, so that one large source of junk does not set the bands.
    """
    source = text_or_empty("source") if "source" in scored.columns else F.lit("")
    sets = F.when(F.col("_typical"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    steps = (scored.select(text_or_empty("lang").alias("_lang"), source.alias("_source"), F.explode(sets).alias("_good"),
                           F.round(F.col("log_perplexity") / BAND_STEP).alias("_step"))
             .groupBy("_lang", "_good", "_source", "_step").count())
    sizes = steps.groupBy("_lang", "_good", "_source").agg(F.sum("count").alias("_size"))
    weights = (steps.join(sizes, ["_lang", "_good", "_source"]).groupBy("_lang", "_good", "_step")
               .agg(F.sum(F.col("count") / F.col("_size")).alias("_weight"), F.sum("count").alias("_docs")))
    # As many rows a language as there are steps in use.
    language, same = Window.partitionBy("_lang"), Window.partitionBy("_lang", "_good")
    typical = F.coalesce(F.sum(F.when(F.col("_good"), F.col("_docs"))).over(language), F.lit(0))
    part = F.when(F.col("_good"), typical).otherwise(PRIOR_DOCUMENTS) / (typical + PRIOR_DOCUMENTS)
    mixed = (weights.withColumn("_weight", part * F.col("_weight") / F.sum("_weight").over(same))
             .groupBy("_lang", "_step").agg(F.sum("_weight").alias("_weight")))
    share = F.sum("_weight").over(language.orderBy("_step"))
    low, high = (BAND_STEP * F.min(F.when(F.col("_share") >= part - 1e-9, F.col("_step"))) for part in (0.25, 0.75))
    spread = F.greatest(F.col("_high") - F.col("_low"), F.lit(LEAST_SPREAD))
    return (mixed.withColumn("_share", share).groupBy("_lang").agg(low.alias("_low"), high.alias("_high"))
            .select("_lang", (F.col("_low") - BAND_REACH * spread).alias("_lowest"),
                    (F.col("_high") + BAND_REACH * spread).alias("_highest")))


def judge_quality(docs: DataFrame, labels: DataFrame | None = None, columns: list[str] | None = None) -> DataFrame:
    """Add the measures, the base verdict ``base_failed`` and the final verdict ``kept``.

    The base rules reject short texts and those that mostly repeat themselves.
    The others must lie within the bands of their language. Half of the documents
    that ``labels`` call good teach the model and the other half set the bands, so
    that the bands come from texts new to the model; a NULL language is one of its
    own. A NULL text counts as empty. All rows stay, repeated rows included, with
    the other columns or those named in ``columns``.
    """
    wanted = docs.columns if columns is None else [
        *columns, *(name for name in ("doc_id", "lang", "source") if name in docs.columns and name not in columns)]
    scored = saved(with_perplexity(docs, wanted, labels), "scored")
    texts = scored.where(F.col("n_words") >= MIN_WORDS)
    texts = texts.select(*(name for name in ("doc_id", "lang", "source", "log_perplexity") if name in texts.columns))
    if labels is None:
        texts = texts.withColumn("_typical", F.lit(False))
    else:
        good = good_documents(labels, teachers=False).select(F.col("doc_id").alias("_of"))
        texts = texts.join(good, F.col("doc_id") == F.col("_of"), "left").withColumn("_typical", F.col("_of").isNotNull())
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    # One row a language.
    bands = F.broadcast(perplexity_bands(texts))
    judged = scored.join(bands, F.coalesce("lang", F.lit("")) == F.col("_lang"), "left")
    margin = SHORT_TEXT_MARGIN / F.sqrt(F.greatest("word_chars", F.lit(1)))
    inside = F.col("log_perplexity").between(F.col("_lowest") - margin, F.col("_highest") + margin)
    return (judged.withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
            .drop("_lang", "_lowest", "_highest"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The measures and verdicts of all documents."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(docs, read(spark, base_dir, "labels"), ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "log_perplexity")
