"""Align the tokens of two tokenizers over a corpus and count which ids end together.

1. Texts are encoded by both vocabularies. Where tokens of both end at one byte, a link
   joins the two. The pairs of ids linked within ``tx.SLICE_BYTES`` of text are counted and
   sorted there, by the second vocabulary's id first: a run. Runs are written to the shared
   folder, and a document's links in them are places in the run's pairs. The links are most
   of a run, so they stay compressed until its totals are known: readers hold many runs at once.
2. Counts of all runs are dealt out by pair and merged. Sorted by the second id, the pairs
   of one id stand together, which gives its highest count.
3. Totals go back to the runs that hold the pair, and from there to each document.

A run names a pair once, however often it occurs. Totals are copied ``SPREAD`` times for
their way back, so a pair that stands in every run doesn't meet all of them in one task.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieveline.llm import text as tx
from sieveline.llm.token_counts import byte_letters
from sieveline.session import fresh_dir, read_table, shared_dir

SPREAD = 16
KNOWN_WORDS = 400_000  # words whose alignment a task remembers; beyond it starts afresh
KNOWN_BYTES = 64_000_000  # the same for the bytes of these words and of their groups
LEARNED_AT_ONCE = 20_000  # the encoders' results take a hundred times the memory of the words
SPACE = "\u2581"  # stands for a space in pieces
WORD_END = re.compile(r"(?<=\S) (?!\Z)")
SIDE = 32  # a pair is the second vocabulary's id in the high bits and the first one's in the low ones
DOCUMENT = "n_a: long, n_b: long, n_groups: long, groups_sha256: string"
RUNS = f"run long, documents array<struct<doc_id: long, {DOCUMENT}>>, links binary, pairs array<long>, counts array<long>"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class TokenPair:
    """Both vocabularies, and the alignment of every word met so far.

    Neither side joins what a space separates, so texts are aligned word by word. A word is
    what follows a space up to the next one; white space of several characters belongs to
    the word after it.
    """

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_vocabulary)
        self.first.encode_special_tokens = True  # their strings are text here
        self.second = SentencePieceProcessor(model_file=piece_vocabulary)
        with open(byte_vocabulary, encoding="utf-8") as f:
            ids = json.load(f)["model"]["vocab"]
        values = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.bytes_a = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.bytes_a[i] = bytes(values[c] for c in token if c in values)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the vocabulary has pieces that go on after a space")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        # every id followed by each separator
        self.names = [b"%d%c" % (i, mark) for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in b",|;"]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0  # bytes of the known words and their groups
        self.groups: list[bytes] = []
        self.sizes = np.zeros((0, 3), np.int64)  # tokens of both sides and groups; -1 for a word that isn't given back
        self.pairs = np.zeros(0, np.int64)  # those of a word stand together

    def learn(self, words: list[str]) -> None:
        """Align words, all at once: the ends of both sides' tokens are compared in one row of bytes."""
        side_a = [e.ids for e in self.first.encode_batch_fast([f" {w}" for w in words], add_special_tokens=False)]
        side_b = self.second.encode(words, num_threads=1)  # adds the space itself
        whole = [f" {w}".encode() for w in words]
        given_back = np.ones(len(words), bool)
        for side, table in ((side_a, self.bytes_a), (side_b, self.bytes_b)):
            given_back &= [b"".join(map(table.__getitem__, ids)) == w for ids, w in zip(side, whole)]
        for i in np.flatnonzero(~given_back):
            side_a[i], side_b[i] = [], []
        (a, bounds_a), (b, bounds_b) = _joined(side_a), _joined(side_b)
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        last_a, last_b = np.isin(ends_a, ends_b, kind="table"), np.isin(ends_b, ends_a, kind="table")

        # a group lists its tokens of the first side, then those of the second
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        after_a, before_b = np.flatnonzero(last_a) + 1, np.append(0, np.flatnonzero(last_b) + 1)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[group_a]] = a * 3 + last_a
        order[np.arange(len(b)) + after_a[group_b]] = b * 3 + 2 * last_b
        named, bounds = list(map(self.names.__getitem__, order.tolist())), (bounds_a + bounds_b).tolist()
        n_groups = np.diff(np.append(0, np.cumsum(last_a))[bounds_a])

        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        groups = [b"".join(named[lo:hi])[:-1] for lo, hi in pairwise(bounds)]
        self.groups += groups
        self.held += sum(map(len, whole)) + sum(map(len, groups))
        sizes = np.stack([np.where(given_back, np.diff(bounds_a), -1), np.diff(bounds_b), n_groups], 1)
        self.sizes = np.concatenate([self.sizes, sizes])
        self.pairs = np.concatenate([self.pairs, b[last_b] << SIDE | a[last_a]])

    def align(self, texts: list[str]) -> tuple[list[tuple], np.ndarray]:
        """Each text's (n_a, n_b, n_groups, digest of its groups), and the linked pairs of all texts in order."""
        if len(self.known) > KNOWN_WORDS or self.held > KNOWN_BYTES:
            self.forget()
        split = [WORD_END.split(t) if t else [] for t in texts]
        fresh = list(set(chain.from_iterable(split)).difference(self.known))
        for lo in range(0, len(fresh), LEARNED_AT_ONCE):
            self.learn(fresh[lo : lo + LEARNED_AT_ONCE])
        found, linked = [], []
        for words in split:
            at = list(map(self.known.__getitem__, words))
            sizes = self.sizes[at]
            if not at or sizes[:, 0].min() < 0:
                found.append((0, 0, 0, ""))
                continue
            digest = hashlib.sha256(b";".join(map(self.groups.__getitem__, at))).hexdigest()
            found.append((*sizes.sum(0).tolist(), digest))
            linked.append(at)
        at = np.fromiter(chain.from_iterable(linked), np.int64)
        counts = self.sizes[:, 2]
        starts, n = np.cumsum(counts) - counts, counts[at]
        return found, self.pairs[np.repeat(starts[at] - np.cumsum(n) + n, n) + np.arange(n.sum())]


def _joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
    return np.fromiter(chain.from_iterable(ids), np.int64, bounds[-1]), bounds


def write_runs(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, path: str) -> None:
    """Encode and align ``docs`` (doc_id, text) and write one row per run to ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, number = TokenPair(byte_vocabulary, piece_vocabulary), TaskContext.get().partitionId() << 32
        names = ["n_a", "n_b", "n_groups", "groups_sha256"]
        for batch in batches:
            texts = tx.text_column(batch)
            for lo, hi in tx.row_slices(texts):
                found, linked = tokens.align(texts[lo:hi].to_pylist())
                pairs, links, counts = np.unique(linked, return_inverse=True, return_counts=True)
                documents = pa.StructArray.from_arrays([batch.column(0)[lo:hi], *map(pa.array, zip(*found))], ["doc_id", *names])
                arrays = [pa.array([number], pa.int64()), _one_list(documents), pa.array([_squeezed(links)]), _one_list(pa.array(pairs)), _one_list(pa.array(counts))]
                yield pa.RecordBatch.from_arrays(arrays, names=["run", "documents", "links", "pairs", "counts"])
                number += 1

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, RUNS).write.option("compression", "zstd").parquet(path)


def _squeezed(links: np.ndarray) -> bytes:
    return pa.compress(links.astype("<u4").tobytes(), codec="zstd", asbytes=True)


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def pair_totals(runs: DataFrame) -> DataFrame:
    """How often each pair is linked in all runs, and whether no other pair of its second id is linked more often."""
    listed = runs.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p")).select("p.pairs", "p.counts")
    totals = listed.groupBy(F.col("pairs").alias("pair")).agg(F.sum("counts").alias("total"))
    # an id has at most one pair for each id of the other vocabulary
    second = Window.partitionBy(F.shiftright("pair", SIDE))
    return totals.withColumn("best", F.col("total") == F.max("total").over(second))


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, tokens of both sides, groups, links and what the links' pairs count.

    ``byte_vocabulary`` is a byte-level BPE file in JSON, ``piece_vocabulary`` a SentencePiece
    model; every executor must be able to read both. The first gets the text after a space,
    which the second adds itself. ``n_best`` counts links whose pair is the most frequent one
    of its second id (ties included), ``count_sum`` adds up their pairs' corpus-wide counts.

    Texts that are null or empty, or that a side doesn't give back byte by byte, have no
    tokens: zeros and an empty digest. Repeated rows count each. Null ids are kept.
    """
    spark = docs.sparkSession
    path = fresh_dir(f"{shared_dir(spark)}/alignment")
    write_runs(docs, byte_vocabulary, piece_vocabulary, path)
    runs = spark.read.schema(RUNS).parquet(path)

    # the copies are far larger than Spark's estimate of them, so they are never broadcast
    held = runs.select("run", F.posexplode("pairs").alias("at", "pair")).withColumn("copy", F.pmod(F.xxhash64("run"), F.lit(SPREAD)).cast("int"))
    copies = pair_totals(runs).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    # a run has no more pairs than its slice of text has tokens
    back = held.join(copies.hint("merge"), ["pair", "copy"]).groupBy("run").agg(F.collect_list(F.struct("at", "total", "best")).alias("totals"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                documents, links, totals = (batch.column(i)[row] for i in range(3))
                columns = dict(zip(["doc_id", "n_a", "n_b", "n_groups", "digest"], documents.values.flatten()))
                values = np.zeros((2, 0), np.int64)
                if totals.is_valid:
                    at, total, best = (c.to_numpy(zero_copy_only=False) for c in totals.values.flatten())
                    values = np.empty((2, len(at)), np.int64)
                    values[:, at] = best, total
                bounds = np.append(0, np.cumsum(columns["n_groups"].to_numpy()))
                linked = values[:, np.frombuffer(pa.decompress(links.as_buffer(), 4 * int(bounds[-1]), "zstd"), "<u4")]
                sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(linked, 1)], 1)
                n_best, count_sum = np.diff(sums[:, bounds])
                # tokens are never empty, so one pair of them ends at the end of each group
                arrays = [columns[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(n_best), pa.array(count_sum), columns["digest"]], names=[c.split(" ")[0] for c in ALIGNED.split(", ")])

    return runs.join(back, "run", "left").select("documents", "links", "totals").mapInArrow(finish, ALIGNED)


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How do two vocabularies cut each document, and do its token pairs follow the corpus?"""
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(read_table(spark, sf_dir, "documents"), *files)
