"""URL filter: explicit host rules first, gradient-boosted trees on lexical features for the rest."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.llm.tables import read


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
#: At most about this many labelled URLs train the trees.
TRAINING_ROWS = 50_000
#: Weight of a host suffix's prior against its own labelled URLs.
SUFFIX_PRIOR = 20.0


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty without ``://`` or a URL."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": lowered,
                              "path": F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)})


def longest_rule(rules: Sequence[Rule]) -> Column:
    """struct(rule, verdict) of the longest rule that fits ``host`` and ``path``, or NULL."""
    ordered = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    fits = [F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host))
                   & F.col("path").startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in ordered]
    return F.coalesce(*fits)


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    total = F.size(chars)
    shares = F.transform(F.array_distinct(chars),
                         lambda c: F.size(F.filter(chars, lambda x: x == c)) / total)
    return F.coalesce(F.aggregate(shares, F.lit(0.0), lambda a, p: a - p * F.log2(p)), F.lit(0.0))


def lexical_features() -> dict[str, Column]:
    """Numbers read off the URL alone: length, depth, digits, entropy and parameters."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    digits = F.length(F.regexp_replace(url, "[^0-9]", ""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return {
        "f_length": F.length(url).cast("double"),
        "f_host_length": F.length(host).cast("double"),
        "f_depth": F.length(F.regexp_replace(path, "[^/]", "")).cast("double"),
        "f_labels": F.length(F.regexp_replace(host, "[^.]", "")).cast("double"),
        "f_hyphens": F.length(F.regexp_replace(host, "[^-]", "")).cast("double"),
        "f_digit_ratio": digits / F.greatest(F.length(url), F.lit(1)),
        "f_entropy": _entropy(host),
        "f_parameters": F.when(query == "", 0.0).otherwise(
            F.length(F.regexp_replace(query, "[^&]", "")) + 1.0),
    }


def suffix_statistics(labelled: DataFrame) -> DataFrame:
    """Share of blocked URLs per host suffix, drawn towards the overall share when few."""
    overall = labelled.agg(F.avg("label").alias("overall"))
    by_suffix = labelled.groupBy("suffix").agg(F.sum("label").alias("blocked"),
                                               F.count(F.lit(1)).alias("urls"))
    share = (F.col("blocked") + F.lit(SUFFIX_PRIOR) * F.col("overall")) / (F.col("urls") + SUFFIX_PRIOR)
    return by_suffix.crossJoin(F.broadcast(overall)).select("suffix", share.alias("f_suffix"))


def train(labelled: DataFrame, features: Sequence[str]) -> GBTClassificationModel:
    """Fit boosted trees to rows with ``features`` and ``label`` (1: block)."""
    rows = VectorAssembler(inputCols=list(features), outputCol="features").transform(labelled)
    trees = GBTClassifier(labelCol="label", featuresCol="features", maxIter=10, maxDepth=4, seed=7)
    return trees.fit(rows.select("features", "label"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES,
               training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Allow or block every URL.

    URLs that a rule fits get the longest rule's verdict and are the labelled
    URLs from which the trees learn; the trees judge the others. The sample for
    training keeps at most about ``training_rows`` labelled URLs, chosen by
    their hash. Where the labelled URLs don't hold both verdicts, nothing can be
    learnt and the others are allowed. A NULL URL, or one without ``://``, has
    an empty host and path and is judged like any other.
    """
    judged = with_host_and_path(pages.select("page_id", "url")).withColumn("_rule", longest_rule(rules))
    suffix = F.regexp_extract("host", r"([^.]*)$", 1)
    rows = judged.withColumns(lexical_features() | {"suffix": suffix})
    labelled = rows.where("_rule is not null").withColumn(
        "label", (F.col("_rule.verdict") == "block").cast("double"))
    counts = labelled.agg(F.count(F.lit(1)), F.sum("label")).first()
    total, blocked = counts[0], counts[1] or 0
    result = ["page_id", "host", "path", F.col("_rule.rule").alias("rule")]
    if not 0 < blocked < total:
        return judged.select(*result, F.coalesce("_rule.verdict", F.lit("allow")).alias("verdict"))
    share = min(1.0, training_rows / total)
    hashed = F.pmod(F.xxhash64("url", "page_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    stats = suffix_statistics(labelled)
    features = [*lexical_features(), "f_suffix"]
    overall = blocked / total
    known = lambda df: df.join(stats, "suffix", "left").fillna(overall, ["f_suffix"])
    model = train(known(labelled.where(hashed)), features)
    scored = model.transform(VectorAssembler(inputCols=features, outputCol="features").transform(known(rows)))
    learnt = F.when(vector_to_array("probability")[1] >= 0.5, "block").otherwise("allow")
    return scored.select(*result, F.coalesce("_rule.verdict", learnt).alias("verdict"),
                         vector_to_array("probability")[1].alias("block_probability"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's URL, allowed or blocked."""
    return judge_urls(read(spark, base_dir, "pages"))
