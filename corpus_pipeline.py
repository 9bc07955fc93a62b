"""Prepare a corpus for training: judge quality, drop near copies, drop leaked benchmark text, mix sources, encode.

Each stage takes (spark, docs, sf_dir), docs being what the stage before it kept, and
returns documents in the columns of the ``documents`` table; the last returns where each
document stands in the token files. Columns beyond these are dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline.llm import decontaminate, mixing, near_dedup, quality, token_codes
from sieveline.session import fresh_dir, read_table, shared_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_verdicts(docs: DataFrame, verdicts: DataFrame, *columns: str) -> DataFrame:
    """Documents beside the verdict on their id and text; rows that repeat both share one."""
    one = verdicts.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), *columns).dropDuplicates(["_id", "_key"])
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return docs.select(*COLUMNS).join(one, same)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = quality.score_quality(docs, read_table(spark, sf_dir, "labels"))
    return _with_verdicts(docs, scores, "score").where(F.col("score") >= quality.ACCEPT).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and every text without words."""
    kept = near_dedup.group_near_duplicates(docs.where(near_dedup.has_words())).where("kept")
    # several rows of a group can bear its smallest id, or none
    first = kept.groupBy("root").agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select("root", "first.*")
    one = _with_verdicts(docs, first, "root").dropDuplicates(["doc_id", "text"]).select(*COLUMNS)
    return one.union(docs.where(~near_dedup.has_words()).select(*COLUMNS))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    found = decontaminate.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    clean = found.where(~decontaminate.is_contaminated())
    return _with_verdicts(docs, clean, "n_hit").select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weights; one that the mix takes several times stands in as many rows."""
    taken = _with_verdicts(docs, mixing.mix_sources(docs), "copies")
    return taken.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*COLUMNS)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and list each document's place in them."""
    return token_codes.encode_corpus(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed_sources),
    ("token codes", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(f"{shared_dir(spark)}/corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
