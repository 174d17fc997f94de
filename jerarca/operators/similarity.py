"""The most similar set of words for each given one, through an index of words.

Similarity is the number of words two sets share divided by the number of words in
either. A set is only compared with others that can still be the best:

- Each set probes its rarest word first. What that finds is a bound for the rest.
- A set first met through a later word shares at most the words from there on, so
  later (commoner) words are probed only while that could reach the bound.
- For the same reason, sets with too many other words are left out of every probe.

So common words don't pair everything, and no possible best match is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jerarca.runtime import reliable_checkpoint

#: Keeps equal scores from falling below a bound by rounding.
_SLACK = 1e-9


def _at_best(shared: Column, asked: Column, other: Column) -> Column:
    """The highest similarity of sets of these sizes that share at most ``shared`` words."""
    most = F.least(shared, other)
    return most / (asked + other - most)


def _best(matches: DataFrame) -> DataFrame:
    """The highest ``score`` of each ``words``, with its lowest ``id``.

    Matches are first reduced to one for each score, so that what a task holds grows
    with the number of sets and not with that of their matches.
    """
    return (matches.groupBy("words", "score").agg(F.min("id").alias("id"))
            .groupBy("words").agg(F.max_by("id", "score").alias("id"), F.max("score").alias("score")))


def _probe(sets: DataFrame, index: DataFrame, first: Column) -> DataFrame:
    """The best match of each set among those that hold one of its words in the slice ``first``."""
    words = (sets.select("words", "known", "bound", F.posexplode(first).alias("_i", "_w"))
             .select("words", "bound", F.size("words").alias("_size"), F.col("_w.word").alias("word"),
                     (F.size("known") - F.col("_w.place")).alias("_left"), F.col("_w.shortest").alias("_shortest")))
    # A word whose shortest set could not reach the bound is not looked up at all.
    useful = _at_best(F.col("_left"), F.col("_size"), F.greatest("_shortest", "_left"))
    words = words.where(useful >= F.col("bound") - _SLACK)
    met = words.join(index, "word").where(
        _at_best(F.col("_left"), F.col("_size"), F.size("members")) >= F.col("bound") - _SLACK)
    shared = F.size(F.array_intersect("words", "members"))
    score = shared / (F.col("_size") + F.size("members") - shared)
    return _best(met.select("words", "id", score.alias("score")))


def most_similar(sets: DataFrame, others: DataFrame) -> DataFrame:
    """``words, id, score`` for each distinct array ``words`` of ``sets`` that shares a word with ``others``.

    ``others`` has ``id`` and ``words``. Arrays hold no word twice. Equal scores go to
    the lowest ``id``.
    """
    members = others.select("id", F.col("words").alias("members"))
    index = members.select(F.explode("members").alias("word"), "id", "members")
    words = index.groupBy("word").agg(F.count(F.lit(1)).alias("sets"), F.min(F.size("members")).alias("shortest"))
    by_rarity = F.sort_array(F.collect_list(F.struct("sets", "word", "shortest")))
    numbered = F.transform("known", lambda w, i: F.struct(w["word"].alias("word"), w["shortest"].alias("shortest"),
                                                          i.alias("place")))
    known = (sets.select("words").distinct().select("words", F.explode("words").alias("word")).join(words, "word")
             .groupBy("words").agg(by_rarity.alias("known")).withColumn("known", numbered))
    # Any set with a given word is at least this similar to the shortest one that holds it.
    least = F.array_max(F.transform("known", lambda w: 1 / (F.size("words") + w["shortest"] - 1)))
    asked = reliable_checkpoint(known.withColumn("bound", least))
    rarest = reliable_checkpoint(_probe(asked, index, F.slice("known", 1, 1)))
    raised = (asked.join(rarest, "words", "left")
              .withColumn("bound", F.greatest("bound", F.coalesce("score", F.lit(0.0)))).drop("id", "score"))
    rest = _probe(raised, index, F.slice("known", F.lit(2), F.greatest(F.size("known") - 1, F.lit(0))))
    return _best(rarest.unionByName(rest))
