"""Token alignment against a plain statement of it, on small made-up texts."""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sieveline.llm import alignment, text as tx
from sieveline.llm.alignment import RUNS, align_tokens, write_runs
from sieveline.llm.token_counts import byte_letters

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_alignment(texts):
    first, second = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    values = {c: b for b, c in enumerate(byte_letters())}
    with open(BYTES, encoding="utf-8") as f:
        names = {i: t for t, i in json.load(f)["model"]["vocab"].items()}
    documents = []
    for text in texts:
        ids = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        sides = [[bytes(values[c] for c in names[i]) for i in ids[0]], []]
        for i in ids[1]:
            piece = second.id_to_piece(i)
            sides[1].append(bytes.fromhex(piece[3:5]) if piece.startswith("<0x") else piece.replace("▁", " ").encode())
        if not text or any(b"".join(side) != f" {text}".encode() for side in sides):
            documents.append(([], [], [], ""))
            continue
        ends = []
        for side in sides:
            at, found = 0, []
            for token in side:
                at += len(token)
                found.append(at)
            ends.append(found)
        groups, links = defaultdict(lambda: ([], [])), []
        common = sorted(set(ends[0]) & set(ends[1]))
        for side in (0, 1):
            for i, end in zip(ids[side], ends[side]):
                groups[min(c for c in common if c >= end)][side].append(str(i))
        links = [(a, b) for a, ea in zip(ids[0], ends[0]) for b, eb in zip(ids[1], ends[1]) if ea == eb]
        documents.append((*ids, links, ";".join("|".join(map(",".join, g)) for _, g in sorted(groups.items()))))
    counts = Counter(link for d in documents for link in d[2])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for a, b, links, groups in documents:
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        yield len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest


def test_alignment(spark, monkeypatch):
    monkeypatch.setattr(tx.row_slices, "__defaults__", (300,))  # several runs in each task
    rng = random.Random(3)
    words = ["the", "The", "naïve", "漢字", "🙂", "tokenizers", "  ", "\n\n", "<|endoftext|>", "</s>", "it's", "1234", "zqxj", "\t", "don't."]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "▁ mark", texts[0], "x" * 5000, "\x00\x7f", "word " * 4000]
    rows = [(i if i % 9 else None, t, i, "p") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, run long, pair string").repartition(3)
    got = sorted(tuple(r)[1:] for r in align_tokens(docs, BYTES, PIECES).collect())
    assert got == sorted(plain_alignment(texts))
    assert align_tokens(docs.limit(0), BYTES, PIECES).count() == 0


def test_links_stay_compressed_in_runs(spark, tmp_path):
    # made-up text that repeats, so that its links are far more than its pairs
    docs = spark.createDataFrame([(i, "one word and another " * 500) for i in range(20)], "doc_id long, text string")
    write_runs(docs.coalesce(1), BYTES, PIECES, str(tmp_path / "runs"))
    run = spark.read.schema(RUNS).parquet(str(tmp_path / "runs")).first()
    assert 10 * len(run["links"]) < 4 * sum(d["n_groups"] for d in run["documents"])


def test_known_words_are_bounded_by_their_bytes(monkeypatch):
    monkeypatch.setattr(alignment, "KNOWN_BYTES", 1000)
    tokens = alignment.TokenPair(BYTES, PIECES)
    tokens.align(["x" * 5000])
    tokens.align(["short"])
    assert list(tokens.known) == ["short"]
