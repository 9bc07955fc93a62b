"""Secrets without a fixed format, and the digest of those that have one; all keys here are made up for the test."""

import hashlib
import os
import re

from sieveline.llm import secrets

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SHORT_KEY, LETTER_KEY, LOWER_KEY = "q7Zp0Kx9Wv3RtB5m", "qZpKxWvRtBmLsJdHgNcY", "xqzvkjwpfhgbtrmdlqcx"


def spans_of(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: r for r in secrets.find_secrets(rows, RANKS).collect()}


def test_random_keys_are_found_and_identifiers_are_not(spark):
    plain = [
        "internationalization of getUserAuthenticationToken",
        "see some-long-slug/with/path-parts on 2024-01-02-11-22-33",
        "123e4567-e89b-12d3-a456-426614174000 ==================== zzzzzzzzzzzzzzzzzzzz",
    ]
    found = spans_of(spark, [f"é key {k} end" for k in (SHORT_KEY, LETTER_KEY, LOWER_KEY)] + plain)
    for i, key in enumerate((SHORT_KEY, LETTER_KEY, LOWER_KEY)):
        assert found[i]["spans"] == f"random:6:{6 + len(key)}"
    assert [found[i]["spans"] for i in (3, 4, 5)] == [""] * 3


def expected_base(text: str) -> str:
    """The fixed kinds, each searched by its own loop."""
    found = []
    for m in re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[1]) >= 12:
            found.append((m.start(), 0, f"assign:{m.start()}:{m.end()}"))
    for kind, (name, pattern, least) in enumerate([("access", "AKIA[A-Z0-9]+", 18), ("hex", "[0-9a-f]+", 16)], 1):
        found += [(m.start(), kind, f"{name}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if m.end() - m.start() >= least]
    return ",".join(span for *_, span in sorted(found))


def test_fixed_kinds_match_a_plain_search_in_short_and_very_long_texts(spark):
    some = f"Password = '{SHORT_KEY}' AKIA{'Q7' * 8} {'0af' * 8} token: short api_key={'0123456789abcdef' * 2} 🙂"
    texts = [some, "", None, some * 4000, "AKIA" + "A" * 13, "secret=" + "f" * 16]
    found = spans_of(spark, texts)
    for i, text in enumerate(texts):
        assert found[i]["base_sha256"] == hashlib.sha256(expected_base(text or "").encode()).hexdigest()
        assert set(filter(None, expected_base(text or "").split(","))) <= set(found[i]["spans"].split(","))
