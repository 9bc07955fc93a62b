"""Benchmark passages with words put in between."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from sieveline.llm import decontaminate as d


def test_rare_terms_may_stand_a_few_words_astray(spark, tmp_path):
    words = [f"b{i}" for i in range(20)]
    loose = " ".join(w + (" extra" if i % 6 == 5 else "") for i, w in enumerate(words))
    far = " ".join(words[:2] + ["pad"] * 60 + words[15:])
    docs = spark.createDataFrame([(1, loose), (2, far), (3, " ".join(words)), (4, None)], "doc_id long, text string")
    items = d.benchmark_items(spark.createDataFrame([(7, " ".join(words))], "item_id long, text string"))
    terms = items.select(F.explode("item_words").alias("term")).distinct().withColumn("term_id", F.xxhash64("term"))
    postings = d.build_postings(docs, terms, str(tmp_path / "postings"))
    found = d.near_matches(postings, d.rare_places(items, postings, terms, d.WINDOW))
    assert {1, 3} <= {r["doc_id"] for r in found.collect()} <= {1, 2, 3}
    assert {r["doc_id"]: r["n_hit"] for r in d.find_passages(docs, items.select("item_id", F.array_join("item_words", " ").alias("text"))).collect()} == {1: 0, 2: 0, 3: 20, 4: 0}


def test_loose_copies_are_listed_apart_from_exact_ones(spark):
    words = [f"b{i}" for i in range(20)]
    loose = " ".join(w + (" extra" if i % 6 == 5 else "") for i, w in enumerate(words))
    rare_only = " ".join(["b0", "b1"] + ["pad"] * 30)
    rows = [(1, "pad " * 50 + loose), (2, rare_only), (3, " ".join(words)), (4, None), (None, loose), (None, " ".join(words)), (None, "pad")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, "pad b3 b9")], "item_id long, text string")
    found = sorted((r["doc_id"] or 0, r["n_hit"], r["item_ids"], r["near_ids"]) for r in d.find_passages(docs, items, near=True).collect())
    assert found == [(0, 0, [], []), (0, 0, [], ["7"]), (0, 20, ["7"], []), (1, 0, [], ["7"]), (2, 0, [], []), (3, 20, ["7"], []), (4, 0, [], [])]


def plain_overlap(docs: dict, items: dict, n: int) -> dict:
    """Every window of every item searched at every place of every document."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = {}
    for i, text in docs.items():
        words, hit, seen = split(text), set(), set()
        for item, passage in items.items():
            wanted = split(passage)
            size = min(n, len(wanted))
            windows = {tuple(wanted[w : w + size]) for w in range(len(wanted) - size + 1)} if wanted else set()
            at = [p for p in range(len(words) - size + 1) if tuple(words[p : p + size]) in windows]
            hit |= {q for p in at for q in range(p, p + size)}
            seen |= {str(item)} if at else set()
        found[i] = (len(words), len(hit), sorted(seen))
    return found


def test_exact_matches_equal_a_plain_search(spark):
    rng = random.Random(8)
    vocabulary = [*"abcdefghij", "É", "Tür", "x1"]
    some = lambda k: " ".join(rng.choices(vocabulary, k=k))
    items = {i: some(rng.choice([1, 2, 5, 9])) for i in range(12)} | {20: None, 21: "", 22: "- ."}
    docs = {i: some(rng.choice([0, 3, 30])) for i in range(60)} | {100: None, 101: some(9) + "!" + items[3].upper()}
    docs[102] = some(60_000)  # a very long text
    given = lambda d, name: spark.createDataFrame(list(d.items()), f"{name} long, text string")
    found = d.find_passages(given(docs, "doc_id"), given(items, "item_id"), n=4).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in found} == plain_overlap(docs, items, 4)
