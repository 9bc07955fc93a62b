"""Many texts without an id: each loses only what it shares with another one."""

from __future__ import annotations

from pyspark.sql import functions as F

from sieveline.llm.substring_dedup import remove_repeats


def test_texts_with_one_short_key(spark):
    # made-up texts of 25 to 64 words, so many that some share their short key
    texts = spark.range(70_000).select(
        F.lit(None).cast("long").alias("doc_id"),
        F.array_join(F.transform(F.sequence(F.lit(0), 24 + F.col("id") % 40), lambda i: F.concat(F.col("id"), F.lit("-"), i)), " ").alias("text"),
    )
    shared = spark.createDataFrame([(None, " ".join(f"w{i}" for i in range(30))), (7, " ".join(f"w{i}" for i in range(40)))], "doc_id long, text string")
    found = remove_repeats(texts.union(shared)).agg(F.count("*"), F.sum("n_removed"), F.count("doc_id")).first()
    assert tuple(found) == (70_002, 30, 1)
