"""Full-text search jobs over families: postings, incremental refresh and term search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.functions.lexemes import positioned_lexemes, postings, text_lexemes
from jerarca.operators.audit import distinct_changes
from jerarca.operators.hierarchy import assign_family_by_prefix
from jerarca.operators.similarity import most_similar
from jerarca.runtime import run_dir, write_table
from jerarca.sources.tables import read_table

FAMILY_COLUMNS = ["id_familia", "codigo_familia", "secuencia_familia", "nombre_familia", "id_clase",
                  "activo"]


def family_text(code: str = "codigo_familia", name: str = "nombre_familia") -> F.Column:
    """The search text of a family: code, a space and name, NULLs read as ''."""
    return F.concat(F.coalesce(F.col(code), F.lit("")), F.lit(" "), F.coalesce(F.col(name), F.lit("")))


def family_postings(families: DataFrame) -> DataFrame:
    """(id_familia, lexeme, positions) for every family."""
    return postings(families, "id_familia", family_text())


def write_postings(df: DataFrame, path: str) -> DataFrame:
    """Write postings sorted by lexeme, so lookups by term skip row groups."""
    return write_table(df.repartitionByRange("lexeme").sortWithinPartitions("lexeme", "id_familia"),
                       path)


def family_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spanish postings of every family, written sorted by lexeme."""
    out = family_postings(read_table(spark, base_dir, "item_familia"))
    return write_postings(out, f"{run_dir(spark, 'family_search_index')}/postings")


def families_after_feed(families: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Families after the feed, and the keys whose code or name changed or that are new.

    Each key takes the after image of its highest-seq change; a DELETE as last
    change removes the family. Changes without the image they need are skipped.
    """
    fam = changes.where(F.col("table_name") == F.lit("item_familia"))
    key = F.when(F.col("op") == F.lit("DELETE"), F.col("before.id_familia")).otherwise(
        F.col("after.id_familia"))
    keyed = fam.select("seq", "op", key.alias("id_familia"), "after").where(F.col("id_familia").isNotNull())
    last = (keyed.groupBy("id_familia").agg(F.max(F.struct("seq", "op", "after")).alias("_l"))
            .select("id_familia", F.col("_l.op").alias("op"), F.col("_l.after").alias("after")))
    current = families.select(*FAMILY_COLUMNS)
    touched = last.select(F.col("id_familia").alias("_t"))
    untouched = current.join(touched, current["id_familia"] == F.col("_t"), "left_anti")
    upserts = last.where(F.col("op") != F.lit("DELETE")).select(
        *[F.col(f"after.{c}").alias(c) if c != "id_familia" else F.col("id_familia").cast("int")
          for c in FAMILY_COLUMNS])
    after = untouched.unionByName(upserts)
    old = current.select(F.col("id_familia").alias("_o"), F.col("codigo_familia").alias("_oc"),
                         F.col("nombre_familia").alias("_on"))
    cmp = upserts.join(old, upserts["id_familia"] == F.col("_o"), "left")
    changed = cmp.where(F.col("_o").isNull()
                        | ~F.col("codigo_familia").eqNullSafe(F.col("_oc"))
                        | ~F.col("nombre_familia").eqNullSafe(F.col("_on")))
    return after, changed.select(*FAMILY_COLUMNS)


def refresh_postings(postings_df: DataFrame, families: DataFrame, changes: DataFrame) -> DataFrame:
    """Postings after the feed: kept for unchanged families, rebuilt only for changed ones."""
    after, changed = families_after_feed(families, changes)
    unchanged = after.select(F.col("id_familia").alias("_keep")).join(
        changed.select(F.col("id_familia").alias("_c")), F.col("_keep") == F.col("_c"), "left_anti")
    kept = postings_df.join(unchanged, postings_df["id_familia"] == F.col("_keep"), "left_semi")
    return kept.unionByName(family_postings(changed))


def search_vector_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Family postings brought up to date after the feed, written as a new table."""
    families = read_table(spark, base_dir, "item_familia")
    out = run_dir(spark, "search_vector_refresh")
    existing = write_postings(family_postings(families), f"{out}/postings_0")
    changes = distinct_changes(read_table(spark, base_dir, "catalog_changes"))
    return write_postings(refresh_postings(existing, families, changes), f"{out}/postings_1")


def term_search(postings_df: DataFrame, families: DataFrame, terms: list[str]) -> DataFrame:
    """Families whose postings hold every lexeme of ``terms`` (none when no lexeme remains)."""
    lexemes = sorted({lx for t in terms for lx in text_lexemes(t)})
    if not lexemes:
        return families.select("id_familia", "codigo_familia", "nombre_familia").limit(0)
    hits = (postings_df.where(F.col("lexeme").isin(lexemes))
            .groupBy("id_familia").agg(F.count_distinct("lexeme").alias("_n"))
            .where(F.col("_n") == len(lexemes)).select(F.col("id_familia").alias("_hit")))
    return (families.join(hits, families["id_familia"] == F.col("_hit"), "left_semi")
            .select("id_familia", "codigo_familia", "nombre_familia"))


def family_term_search(spark: SparkSession, base_dir: str, terms: tuple[str, ...] = ("tornillos", "acero"),
                       index_path: str | None = None) -> DataFrame:
    """Families whose search text contains all the given terms.

    ``index_path`` names postings stored by an earlier run; without it they are written first.
    """
    return term_search(stored_postings(spark, base_dir, index_path), read_table(spark, base_dir, "item_familia"),
                       list(terms))


def stored_postings(spark: SparkSession, base_dir: str, index_path: str | None) -> DataFrame:
    """The postings at ``index_path``, or those of a new search index."""
    return family_search_index(spark, base_dir) if index_path is None else spark.read.parquet(index_path)


def phrase_search(postings_df: DataFrame, families: DataFrame, phrases: list[str]) -> DataFrame:
    """``phrase, id_familia, nombre_familia, positions`` for each family that holds a phrase word for word.

    A family holds a phrase where all its lexemes stand at the phrase's own distances, so
    a stop word between them stands for any one word. ``positions`` tells where the first
    lexeme stands each time. Only the phrases' lexemes are read from the postings.
    """
    rows = []
    for phrase in set(phrases):
        lexemes = positioned_lexemes(phrase)
        rows += [(phrase, lexeme, place - lexemes[0][0], len(lexemes)) for place, lexeme in lexemes]
    wanted = families.sparkSession.createDataFrame(rows, "phrase string, _lexeme string, _offset int, _size int")
    hits = postings_df.where(F.col("lexeme").isin(sorted({row[1] for row in rows})))
    starts = (hits.join(F.broadcast(wanted), F.col("lexeme") == F.col("_lexeme"))
              .select("phrase", "id_familia", "_offset", "_size", F.explode("positions").alias("_place"))
              .groupBy("phrase", "id_familia", "_size", (F.col("_place") - F.col("_offset")).alias("_start"))
              .agg(F.count(F.lit(1)).alias("_met")).where("_met = _size"))
    found = starts.groupBy("phrase", "id_familia").agg(F.sort_array(F.collect_list("_start")).alias("positions"))
    return found.join(families.select("id_familia", "nombre_familia"), "id_familia").select(
        "phrase", "id_familia", "nombre_familia", "positions")


def family_phrase_search(spark: SparkSession, base_dir: str,
                         phrases: tuple[str, ...] = ("tornillo de acero", "uso exclusivo"),
                         index_path: str | None = None) -> DataFrame:
    """Families whose search text contains the given phrases, answered from the stored postings."""
    return phrase_search(stored_postings(spark, base_dir, index_path), read_table(spark, base_dir, "item_familia"),
                         list(phrases))


def name_words(df: DataFrame, key: str, name: str) -> DataFrame:
    """``key`` and ``words``, the distinct lexemes of ``name`` in order; names without any give no row."""
    return (postings(df, key, F.coalesce(F.col(name), F.lit("")))
            .groupBy(key).agg(F.sort_array(F.collect_list("lexeme")).alias("words")))


def suggest_families(items: DataFrame, families: DataFrame) -> DataFrame:
    """For each item the family whose name is most similar: ``id_item, nomb_item, id_familia, score``.

    The unknown family 1 is never suggested. Without a family that shares a word,
    ``id_familia`` is NULL and ``score`` 0. Each distinct name is looked up once.
    """
    words = name_words(items.select("nomb_item").distinct(), "nomb_item", "nomb_item")
    named = name_words(families.where("id_familia <> 1"), "id_familia", "nombre_familia")
    best = most_similar(words, named.withColumnRenamed("id_familia", "id"))
    found = words.join(best, "words").select(F.col("nomb_item").alias("_name"), "id", "score")
    return items.join(found, items["nomb_item"] == found["_name"], "left").select(
        "id_item", "nomb_item", F.col("id").alias("id_familia"), F.coalesce("score", F.lit(0.0)).alias("score"))


def unclassified_item_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """A family by name for every item whose code leads to none."""
    families = read_table(spark, base_dir, "item_familia")
    items = assign_family_by_prefix(read_table(spark, base_dir, "item_master"), families)
    return suggest_families(items.where("id_familia is null or id_familia = 1"), families)
