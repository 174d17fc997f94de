"""From raw documents to packed training sequences, one operator a stage.

Every stage takes (spark, docs, sf_dir) and works on all rows that the stage before
it kept. All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.llm.near_duplicates import near_duplicates
from jerarca.llm.packing import TOKENIZER, pack, token_pieces
from jerarca.llm.quality_classifier import score_quality
from jerarca.llm.quality_rules import judge_quality
from jerarca.llm.repeated_passages import remove_repeats
from jerarca.llm.tables import read, saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = score_quality(docs, read(spark, sf_dir, "labels"))
    return scored.where("predicted = 1").select(*docs.columns)


def keep_regular(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_quality(docs, read(spark, sf_dir, "labels")).where("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near-duplicates."""
    extra = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold too; characters cut in two go as well."""
    rest = F.replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), F.lit("�"), F.lit(""))
    cut = remove_repeats(docs).withColumn("text", F.when(F.col("n_removed") == 0, F.col("text")).otherwise(rest))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 2048."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))


STAGES = [
    ("quality_classifier", keep_good),
    ("quality_rules", keep_regular),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
