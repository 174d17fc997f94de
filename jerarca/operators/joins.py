"""Lookup joins of a large fact table against a per-key table, safe under skew.

One key may hold a large share of the facts (a popular item, or NULL). Where the
join shuffles, keys known to be heavy are salted: their fact rows spread
over ``salts`` sub-keys and the matching lookup rows are copied once per salt.
NULL keys never match, so their rows are spread the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_safe_left_join(facts: DataFrame, lookup: DataFrame, key: str, spread_by: str,
                        heavy_keys: DataFrame | None = None, salts: int = 64,
                        partitions: int | None = None) -> DataFrame:
    """Left join ``facts`` to ``lookup`` (one row per ``key``) on ``key``.

    ``spread_by`` is a fact column that varies within a key (such as the fact's
    own id) and picks the salt. ``heavy_keys`` lists the keys to salt. Spark picks
    each join's strategy by the measured size of its sides. With ``partitions`` the
    facts are shuffled into so many parts.
    """
    salt_range = F.lit(salts)
    spread = F.pmod(F.xxhash64(F.col(spread_by)), salt_range).cast("int")
    if heavy_keys is not None:
        heavy = heavy_keys.select(F.col(key).alias("_heavy_key")).distinct()
        facts = facts.join(heavy.withColumn("_is_heavy", F.lit(True)),
                           facts[key] == F.col("_heavy_key"), "left").drop("_heavy_key")
        is_heavy = F.coalesce(F.col("_is_heavy"), F.lit(False))
        lookup = (lookup.join(heavy.withColumn("_is_heavy", F.lit(True)),
                              lookup[key] == F.col("_heavy_key"), "left").drop("_heavy_key"))
        lookup = lookup.withColumn(
            "_salt",
            F.explode(F.when(F.col("_is_heavy"), F.sequence(F.lit(0), F.lit(salts - 1)))
                      .otherwise(F.array(F.lit(0))))).drop("_is_heavy")
    else:
        is_heavy = F.lit(False)
        lookup = lookup.withColumn("_salt", F.lit(0))
    salted = facts.withColumn(
        "_salt", F.when(F.col(key).isNull() | is_heavy, spread).otherwise(F.lit(0)))
    if "_is_heavy" in salted.columns:
        salted = salted.drop("_is_heavy")
    if partitions is not None:
        salted = salted.repartition(partitions, key, "_salt")
    return salted.join(lookup, [key, "_salt"], "left").drop("_salt")
