"""Token counts of words without end, against the tokenizer library."""

from __future__ import annotations

import os
import random
import time

from tokenizers import Tokenizer

from sieveline.llm.token_counts import MergeTable, TokenCounter

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_long_words_count_as_in_the_library():
    rng, library, counter = random.Random(6), Tokenizer.from_file(VOCABULARY), TokenCounter(VOCABULARY)
    letters = ["a", "ab", "aaaa", "etaoinshrdlu", "漢字仮名交文", "แมวกินปลา"]
    texts = ["".join(rng.choices(chars, k=n)) for chars in letters for n in (1_001, 5_000)] + ["".join(rng.choices(letters[3], k=1_000_000))]
    start = time.monotonic()
    got = counter.count(texts)
    assert time.monotonic() - start < 120
    assert got == [len(e.ids) for e in library.encode_batch_fast(texts, add_special_tokens=False)]


def test_both_ways_agree():
    table, rng = MergeTable(VOCABULARY), random.Random(7)
    words = [bytes(rng.choices(b"aaeenst\xc3\xa9", k=rng.randint(2, 60))) for _ in range(2_000)]
    assert [table.count_long(w) for w in words] == table.count_together(words).tolist()
