"""Count byte-level BPE tokens by merging many words at once in NumPy arrays.

The distinct words of a batch are laid out in one array of symbols with a row number
for each. In every round, each word applies its own lowest-ranked pair, wherever it
occurs in that word; words without a pair left are done. What is left of a word's
symbols is its number of tokens. Long words keep lists of places for each rank instead.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from sieveline.llm import text as tx
from sieveline.session import read_table

# how the vocabulary's texts are split into words before any merge
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
LIMIT = 512
LONG_WORD = 1_000  # bytes; a longer word, such as text without spaces, is merged by itself
KNOWN_WORDS = 400_000  # words whose counts a task remembers; beyond it starts afresh


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class MergeTable:
    """A vocabulary's merges as sorted arrays: pair -> rank and merged symbol."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.known = dict(zip(keys.tolist(), range(len(pairs))))
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.first = np.array([ids[c] for c in byte_letters()], np.int64)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; the number of merges if it has none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], len(self.keys))

    def count_long(self, word: bytes) -> int:
        """Tokens of one long word, from lists of places per rank: a round touches only what it merges."""
        symbols = self.first[np.frombuffer(word, np.uint8)]
        ranks, none = self.ranks(symbols[:-1], symbols[1:]), len(self.keys)
        by_rank = np.argsort(ranks, kind="stable")
        found, starts = np.unique(ranks[by_rank], return_index=True)
        places = {r: p.tolist() for r, p in zip(found.tolist(), np.split(by_rank, starts[1:])) if r < none}
        queue, n, left = sorted(places), len(word), len(word)
        symbols, after, before = symbols.tolist(), [*range(1, n + 1)], [*range(-1, n - 1)]
        while queue:
            rank = heappop(queue)
            merged = int(self.merged[rank])
            for i in sorted(places.pop(rank)):
                j = after[i]
                # an earlier merge may have taken either half
                if symbols[i] < 0 or j >= n or self.known.get(symbols[i] << 32 | symbols[j]) != rank:
                    continue
                symbols[i], symbols[j], after[i], left = merged, -1, after[j], left - 1
                if after[i] < n:
                    before[after[i]] = i
                for a, b in ((before[i], i), (i, after[i])):
                    new = self.known.get(symbols[a] << 32 | symbols[b]) if a >= 0 and b < n else None
                    if new is not None:
                        if new not in places:
                            places[new] = []
                            heappush(queue, new)
                        places[new].append(a)
        return left

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word."""
        out = np.array([self.count_long(w) if len(w) > LONG_WORD else 0 for w in words], np.int64)
        short = np.flatnonzero(out == 0)
        out[short] = self.count_together([words[i] for i in short])
        return out

    def count_together(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word, a round merging the lowest pair of every word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        out = lengths.copy()
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        row = np.repeat(np.arange(len(words)), lengths)
        none = len(self.keys)
        while len(symbols) > 1:
            rank = np.full(len(symbols), none)
            rank[:-1] = np.where(row[:-1] == row[1:], self.ranks(symbols[:-1], symbols[1:]), none)
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(row)))
            hit = (rank == np.repeat(lowest, sizes)) & (rank < none)
            # of overlapping hits (a a a) every second one counts, from the left
            at = np.flatnonzero(hit)
            fresh = np.diff(at, prepend=-2) != 1
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.repeat(lowest < none, sizes)  # finished words leave
            keep[at + 1] = False
            done = row[starts[lowest == none]]
            out[done] = sizes[lowest == none]
            left = np.bincount(row[at], minlength=len(words))
            touched = row[starts[lowest < none]]
            out[touched] = sizes[lowest < none] - left[touched]
            symbols, row = symbols[keep], row[keep]
        return out


class TokenCounter:
    """Counts texts, remembering the words it has met."""

    def __init__(self, path: str):
        self.table = MergeTable(path)
        self.known: dict[str, int] = {}
        special = sorted(self.table.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's own string counts as one."""
        pieces, extra = [], []
        for text in texts:
            parts = [text]
            if self.special and any(s in text for s in self.table.special):
                parts = self.special.split(text)
            extra.append(len(parts) - 1)
            pieces.append([w for part in parts for w in WORDS.findall(part)])
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        fresh = list({w for words in pieces for w in words}.difference(self.known))
        if fresh:
            self.known.update(zip(fresh, self.table.count([w.encode() for w in fresh]).tolist()))
        return [n + sum(map(self.known.__getitem__, words)) for n, words in zip(extra, pieces)]


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = LIMIT) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit.

    ``vocabulary`` is the path of a byte-level BPE file in JSON that every executor can
    read. Null texts have no bytes and no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            texts = tx.text_column(batch)
            for lo, hi in tx.row_slices(texts):
                part = texts[lo:hi]
                tokens = pa.array(counter.count(part.to_pylist()), pa.int64())
                n_bytes = pa.array(tx.flat(part)[1], pa.int64())
                n_bytes = pa.compute.subtract(n_bytes[1:], n_bytes[:-1])
                columns = [batch.column(0)[lo:hi], n_bytes, tokens, pa.compute.greater(tokens, limit)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def text_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens does each document take, and does it exceed a model's context?"""
    return count_tokens(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
