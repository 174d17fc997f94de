"""A character n-gram model with modified Kneser-Ney smoothing, counted and kept by Spark.

Every character counts as itself, in any script, so the model grows with the
texts. It is kept as arrays of sorted hashes, each of one range of hashes and of
bounded size; texts send the sorted hashes of their n-grams to those ranges and
get log probabilities in the same order. An n-gram is its last character and, as
one number of 21 bits a character, the context before it; its key is a hash of
both and the language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jerarca.llm.shingles import mix
from jerarca.llm.tables import text_or_empty

ORDER = 4
BITS = 21
#: Characters of text that are counted at once.
_CHUNK = 1 << 20
#: Characters of text that are looked up at once: fewer, as tasks then hold the texts of their group too.
_LOOKUP_CHUNK = 1 << 18
#: Characters of trusted text that weigh as much as the model of all texts.
PRIOR_CHARS = 10_000


@lru_cache(maxsize=1024)
def _seed(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(lang.encode("utf-8", "replace"), digest_size=8).digest(), "little"))


def ngrams(texts: list[str], lang: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, contexts and last characters of the n-grams that end at each character.

    Those of one text follow those of the text before it; each text starts after spaces.
    """
    start = " " * (ORDER - 1)
    points = np.frombuffer((start + start.join(texts)).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    at = np.arange(lengths.sum()) + np.repeat(np.arange(len(texts)) * (ORDER - 1), lengths)
    contexts = np.zeros(len(at), np.uint64)
    for i in range(ORDER - 1):
        contexts = contexts << np.uint64(BITS) | points[at + i]
    last = points[at + ORDER - 1]
    return mix(mix(contexts ^ _seed(lang)) ^ last).view(np.int64), contexts.view(np.int64), last.astype(np.int32)


def chunks[Kind](texts: list[str], langs: list[Kind], size: int = _CHUNK) -> Iterator[tuple[Kind, list[int]]]:
    """Places of texts of one language, about ``size`` characters at a time."""
    places: dict[Kind, list[int]] = {}
    sizes: dict[Kind, int] = {}
    for place, (text, lang) in enumerate(zip(texts, langs, strict=True)):
        places.setdefault(lang, []).append(place)
        sizes[lang] = sizes.get(lang, 0) + len(text)
        if sizes[lang] >= size:
            yield lang, places.pop(lang)
            del sizes[lang]
    yield from places.items()


def count_ngrams(docs: DataFrame, trusted: DataFrame | None = None) -> DataFrame:
    """``ngram, lang, context, last`` and how often each is ``seen`` in all texts and ``taught`` by trusted ones."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = (column.to_pylist() for column in batch.columns)
            for lang, places in chunks(texts, langs):
                keys, contexts, last = ngrams([texts[i] for i in places], lang)
                found = pa.array(keys).dictionary_encode()
                of = found.indices.to_numpy()
                example = np.empty(len(found.dictionary), np.int64)
                example[of] = np.arange(len(of))
                yield pa.RecordBatch.from_arrays(
                    [found.dictionary, pa.array([lang] * len(example), pa.string()), pa.array(contexts[example]),
                     pa.array(last[example]), pa.array(np.bincount(of, minlength=len(example)))],
                    ["ngram", "lang", "context", "last", "count"])

    def parts(texts: DataFrame) -> DataFrame:
        return texts.select(text_or_empty("lang").alias("lang"), text_or_empty().alias("text")).mapInArrow(
            counted, "ngram long, lang string, context long, last int, count long")

    none = F.lit(0).cast("long")
    found = parts(docs).withColumn("taught", none)
    if trusted is not None:
        found = found.unionByName(parts(trusted).withColumns({"taught": F.col("count"), "count": none}))
    return found.groupBy("ngram", "lang", "context", "last").agg(
        F.sum("count").alias("seen"), F.sum("taught").alias("taught"))


def _discounted(counts: DataFrame) -> DataFrame:
    """Add ``discount``, one each for counts of one, two and more, by how often counts occur in a language."""
    times = [F.greatest(F.count_if(F.col("count") == n), F.lit(1)).alias(f"n{n}") for n in (1, 2, 3, 4)]
    share = F.expr("n1 / (n1 + 2 * n2)")
    wanted = [n - (n + 1) * share * F.col(f"n{n + 1}") / F.col(f"n{n}") for n in (1, 2, 3)]
    limited = [F.least(F.greatest(d, F.lit(0.1)), F.lit(n - 0.1)) for n, d in enumerate(wanted, 1)]
    discounts = counts.groupBy("lang").agg(*times).select("lang", F.array(*limited).alias("_discounts"))
    # One row a language.
    return (counts.join(F.broadcast(discounts), "lang")
            .withColumn("discount", F.when(F.col("count") == 0, 0.0).otherwise(
                F.get("_discounts", F.least("count", F.lit(3)).cast("int") - 1)))
            .drop("_discounts"))


def smooth(counts: DataFrame) -> DataFrame:
    """Add ``probability`` of the last character after its context to n-grams of the highest order.

    Lower orders count the different characters seen before an n-gram. What the
    discounts take from a context's counts goes to the next lower order, and at
    the end to all characters of the language alike.
    """
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("context").bitwiseAND(F.lit((1 << BITS * (order - 1)) - 1))
        levels.append(levels[-1].groupBy("lang", shorter.alias("context"), "last")
                      .agg(F.count_if(F.col("count") > 0).alias("count")))
    lower = None
    for order, level in enumerate(reversed(levels), 1):
        same = Window.partitionBy("lang", "context")
        level = (_discounted(level).withColumn("_total", F.greatest(F.sum("count").over(same), F.lit(1)))
                 .withColumn("_freed", F.when(F.sum("count").over(same) == 0, 1.0)
                             .otherwise(F.sum("discount").over(same) / F.col("_total"))))
        if lower is None:
            level = level.withColumn("_lower", 1 / F.count("*").over(same))
        else:
            level = (level.withColumn("_context", F.col("context").bitwiseAND(F.lit((1 << BITS * (order - 2)) - 1)))
                     .join(lower, ["lang", "_context", "last"]))
        level = level.withColumn("probability", (F.col("count") - F.col("discount")) / F.col("_total")
                                 + F.col("_freed") * F.col("_lower"))
        lower = level.select("lang", F.col("context").alias("_context"), "last", F.col("probability").alias("_lower"))
    return level.select(*counts.columns, "probability")


def log_probabilities(counts: DataFrame) -> DataFrame:
    """``ngram`` and ``log``, from a model of the trusted texts mixed with one of all texts.

    The model of all texts weighs as much as ``PRIOR_CHARS`` characters of trusted
    text, in every language, so it fades as trusted text grows.
    """
    models = F.array(F.struct(F.struct("lang", F.lit(True).alias("trusted")).alias("lang"), F.col("taught").alias("count")),
                     F.struct(F.struct("lang", F.lit(False).alias("trusted")).alias("lang"), F.col("seen").alias("count")))
    smoothed = smooth(counts.select("ngram", "context", "last", F.inline(models)))
    of = [F.max(F.when(F.col("lang.trusted") == trusted, F.col("probability"))) for trusted in (True, False)]
    mixed = smoothed.groupBy("ngram", F.col("lang.lang").alias("lang")).agg(of[0].alias("_trusted"), of[1].alias("_any"))
    weights = counts.groupBy("lang").agg((F.sum("taught") / (F.sum("taught") + PRIOR_CHARS)).alias("_weight"))
    return mixed.join(weights, "lang").select("ngram", F.log(
        F.col("_weight") * F.col("_trusted") + (1 - F.col("_weight")) * F.col("_any")).cast("float").alias("log"))


def sorted_slices(model: DataFrame, slices: int) -> DataFrame:
    """The model as ``slices`` rows ``slice, ngrams, logs``: arrays in order of the hashes, each of its own range."""
    place = F.shiftright((F.shiftright("ngram", 32) + F.lit(1 << 31)) * F.lit(slices), 32).cast("int")
    rows = model.groupBy(place.alias("slice")).agg(F.sort_array(F.collect_list(F.struct("ngram", "log"))).alias("_rows"))
    return rows.select("slice", F.col("_rows.ngram").alias("ngrams"), F.col("_rows.log").alias("logs"))


def by_slice(found: np.ndarray, slices: int) -> tuple[np.ndarray, pa.ListArray]:
    """Sorted hashes cut into the slices of the model that hold them, with the slices' numbers."""
    place = ((found >> 32) + (1 << 31)) * slices >> 32
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    offsets = pa.array(np.append(starts, len(found)), pa.int32())
    return place[starts].astype(np.int32), pa.ListArray.from_arrays(offsets, pa.array(found))


def look_up(asked: pa.Table, model: pa.Table) -> pa.Table:
    """Answer rows ``_group, slice, asked`` of one slice with ``logs`` in the same order."""
    if not asked.num_rows:
        return pa.table({"_group": pa.array([], pa.int32()), "slice": pa.array([], pa.int32()),
                         "logs": pa.array([], pa.list_(pa.float32()))})
    known = model["ngrams"].combine_chunks().flatten().to_numpy()
    logs = model["logs"].combine_chunks().flatten().to_numpy()
    wanted = asked["asked"].combine_chunks()
    lengths = wanted.value_lengths().to_numpy()
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    found = logs[np.searchsorted(known, wanted.flatten().to_numpy())]
    return pa.table({"_group": asked["_group"], "slice": asked["slice"],
                     "logs": pa.ListArray.from_arrays(offsets, pa.array(found, pa.float32()))})


def distinct_ngrams(texts: list[str], langs: list[str]) -> np.ndarray:
    """Keys of all n-grams of the texts, each once, in order."""
    found = [pc.unique(pa.array(ngrams([texts[i] for i in places], lang)[0]))
             for lang, places in chunks(texts, langs, _LOOKUP_CHUNK)]
    return np.sort(pc.unique(pa.chunked_array(found, pa.int64())).to_numpy())


def log_perplexities(texts: list[str], langs: list[str], known: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Mean negative log probability of a character of each text; NaN without text.

    ``logs`` are the log probabilities of the n-grams ``known``, which hold all of the texts.
    """
    known = pa.array(known)
    result = np.full(len(texts), np.nan)
    for lang, places in chunks(texts, langs, _LOOKUP_CHUNK):
        own = [texts[i] for i in places]
        lengths = np.fromiter(map(len, own), np.int64, len(own))
        at = pc.index_in(pa.array(ngrams(own, lang)[0]), value_set=known).to_numpy()
        sums = np.bincount(np.repeat(np.arange(len(own)), lengths), logs[at], len(own))
        result[places] = np.where(lengths > 0, -sums / np.maximum(lengths, 1), np.nan)
    return result
