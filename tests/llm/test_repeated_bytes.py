"""Removal of repeated passages against a plain count of all windows, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sieveline.llm.repeated_bytes import remove_repeated_bytes, suffix_array

SCHEMA = "doc_id long, text string, places string, start long"


def plain_removal(texts, window=400):
    texts = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - window + 1):
            if counts[t[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)


def made_up_texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé ", k=rng.randint(1, 9))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = [prose(rng.choice([20, 150, 400])) for _ in range(30)]
    shared = [prose(n) for n in (66, 70, 76, 90, 200)]
    texts += [f"{prose(30)}{rng.choice(shared)}{rng.choice(' .x')}{prose(30)}" for _ in range(120)]  # one passage in many surroundings
    for text in texts[:12]:
        edited = list(text)
        for _ in range(3):
            edited[rng.randrange(len(edited))] = "#"
        texts.append("".join(edited))
    return texts + [texts[1], None, "", "x" * 399, "x" * 1500, "xy" * 700, "漢字" * 100, shared[4] + shared[4], prose(20_000)]


def test_suffix_order():
    rng = random.Random(2)
    for _ in range(500):
        text = "".join(rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(0, 30)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("pack", [2_000, 3])
def test_repeated_passages_are_removed(spark, pack):
    texts = made_up_texts()
    rows = [(i if i % 10 else None, t, "p", 1) for i, t in enumerate(texts)] + [(5, texts[5], "p", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = remove_repeated_bytes(docs, pack).collect()
    want = [(row[0], *found) for row, found in zip(rows, plain_removal([t for _, t, *_ in rows]))]
    assert sorted(((*r[:4], bytes(r[4])) for r in got), key=lambda r: (r[0] or -1, *r[1:])) == sorted(want, key=lambda r: (r[0] or -1, *r[1:]))


def test_no_documents(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
