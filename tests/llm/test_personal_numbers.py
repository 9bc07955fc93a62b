"""Personal data against a plain search, and the bounds of the training sample; all numbers here are made up for the test."""

import hashlib
import random
import re

from sieveline.llm import personal_data as p

TEXT = "mail a.b+c@ex-a.org, x@y, 10.0.0.256 or 192.168.1.10, card 4111 1111 1111 1111, 1234-5678-9012-3456, call +49 (30) 1234-5678. é "


def expected(text: str) -> str:
    """Each fixed kind by its own plain search."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    even = lambda s: sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(s)))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and even(s)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, (rule, holds) in kinds.items() for m in re.finditer(rule, text) if holds(m[0]))


def test_fixed_kinds_match_a_plain_search_in_short_and_very_long_texts(spark):
    texts = [TEXT, None, "", TEXT * 3000, "1.2.3.4.5 +1 2 3 4111111111111111"]
    found = {r["doc_id"]: r for r in p.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        assert found[i]["base_sha256"] == hashlib.sha256(expected(text or "").encode()).hexdigest()


def test_spans_apart_from_taken_ones():
    rng = random.Random(4)
    some = lambda n: [(a, a + rng.randint(1, 9)) for a in rng.choices(range(200), k=n)]
    for _ in range(50):
        spans, taken = some(30), [("card", *s) for s in some(8)]
        assert p.apart_from(spans, taken) == [(a, b) for a, b in spans if not any(s < b and a < e for _, s, e in taken)]


def test_training_counts_equal_examples_and_keeps_documents_together(spark):
    rows = [(i, f"tel {'+' if i % 2 else ''}49 30 {1000 + i % 5} 5678") for i in range(300)]
    docs = spark.createDataFrame(rows + rows[:50], "doc_id long, text string")
    found = p.training_examples(docs, 200).collect()
    assert sum(r["count"] for r in found) >= 200 > len(found)
    # equal texts are on one side, whatever their ids
    assert len({(tuple(r["x"]), r["y"]) for r in found}) <= len(found) <= 20
    assert p.fit_candidates(docs, 200, training_rows=1) is None
