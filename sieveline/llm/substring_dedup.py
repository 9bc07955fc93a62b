"""Remove passages that an earlier document, or an earlier part of the same one, already holds.

A passage is a window of ``WINDOW`` consecutive words. Seeds are winnowed anchors: each
window picks the lowest hash among its short word grams, so equal windows pick the same
gram. Neighbouring windows with one anchor form a run.

1. Runs are sorted by anchor and content. A run that equals an earlier one is repeated as
   a whole. Where an anchor stands in differing runs, a repeated stretch begins or ends.
2. Only there, the seed is extended window by window, and the windows are sorted in turn.
3. Repeated runs and windows of a document merge into its maximal repeated stretches.

Sorting deals rows out by range, with the document as last key, so a passage found in a
third of all documents spreads over many tasks, and no pairs are formed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline.llm import text as tx
from sieveline.session import checkpoint, read_table

WINDOW = 20
GRAM = 4
# a place is 31 bits of the text's key, 27 bits of word number, 5 bits of run length
RUN_BITS, PLACE_BITS = 5, 32
NO_ID = -(2**63)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The first position of the lowest value among each ``width`` neighbours."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at = np.where(values[left] <= values[right], left, right)
        span += step
    return at


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = tx.flat(texts)
    starts, ends, word_bounds = tx.word_spans(data, bounds)
    return tx.span_hashes(data, starts, ends, tx.BASE_A), word_bounds


def anchor_runs(texts: pa.Array, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: text, first word in it, windows, anchor hash, content hash."""
    words, bounds = _words(texts)
    if len(words) < window:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    first = np.arange(len(words) - window + 1)
    row = np.searchsorted(bounds, first, "right") - 1
    inside = first + window <= bounds[row + 1]
    grams = tx.span_hashes(words, np.arange(len(words) - GRAM + 1), np.arange(GRAM, len(words) + 1), tx.BASE_B)
    anchor = _lowest(grams, window - GRAM + 1)
    first, row, anchor = first[inside], row[inside], anchor[inside]
    begins = np.flatnonzero(np.diff(anchor, prepend=-1))
    length = np.diff(np.append(begins, len(anchor)))
    start = first[begins]
    content = tx.span_hashes(words, start, start + length + window - 1, tx.BASE_A)
    return row[begins], start - bounds[row[begins]], length, grams[anchor[begins]], content


def _whole(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """All rows of a range partition, as one array per column."""
    table = list(batches)
    return [np.concatenate([b.column(i).to_numpy() for b in table]) for i in range(table[0].num_columns)] if table else []


def _without_copies(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Equal rows once: they come from repeated documents, which count as one. Sorting put them side by side."""
    fresh = np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))
    return [c[fresh] for c in columns]


def _sorted_by(rows: DataFrame, *keys: str) -> DataFrame:
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def _judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep repeated runs, and first runs of an anchor that has several contents.

    At the ends of a partition an anchor may go on in the next one, so its first runs
    count as the latter there; their windows settle the matter.
    """
    columns = _whole(batches)
    if not columns or not len(columns[0]):
        return
    anchor, content, doc, place = _without_copies(columns)
    same_anchor = np.append(False, anchor[1:] == anchor[:-1])
    same = same_anchor & np.append(False, content[1:] == content[:-1])
    group = np.cumsum(~same_anchor) - 1
    several = np.bincount(group, same_anchor & ~same) > 0
    several[[0, -1]] = True
    keep = same | several[group]
    yield pa.RecordBatch.from_arrays([pa.array(doc[keep]), pa.array(place[keep]), pa.array(same[keep])], names=["doc", "place", "repeated"])


def _judge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep repeated windows; the partition's first and last row are kept too, to be joined with its neighbours'."""
    columns = _whole(batches)
    if not columns or not len(columns[0]):
        return
    a, b, doc, place = _without_copies(columns)
    repeated = np.append(False, (a[1:] == a[:-1]) & (b[1:] == b[:-1]))
    picked = [np.flatnonzero(repeated), np.array([0]), np.array([len(a) - 1])]
    at = np.concatenate(picked)
    role = np.repeat([0, 1, 2], [len(p) for p in picked])
    part = np.full(len(at), TaskContext.get().partitionId())
    arrays = [pa.array(x) for x in (a[at], b[at], doc[at], place[at], part.astype(np.int64), role.astype(np.int64))]
    yield pa.RecordBatch.from_arrays(arrays, names=["a", "b", "doc", "place", "part", "role"])


def repeated_stretches(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc, place) of every run of windows that also starts earlier; ``docs`` has doc, text_key, text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = tx.text_column(batch)
            for lo, hi in tx.row_slices(texts):
                row, start, length, anchor, content = anchor_runs(texts[lo:hi], window)
                doc, key = (batch.column(i)[lo:hi].to_numpy()[row] for i in (0, 1))
                place = key << PLACE_BITS | start << RUN_BITS | length
                arrays = [pa.array(x) for x in (anchor.view(np.int64), content.view(np.int64), doc, place)]
                yield pa.RecordBatch.from_arrays(arrays, names=["anchor", "content", "doc", "place"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = tx.text_column(batch)
            for lo, hi in tx.row_slices(texts):
                words, bounds = _words(texts[lo:hi])
                runs = batch.column(3)[lo:hi]
                sizes = np.diff(runs.offsets.to_numpy())
                places = runs.flatten().to_numpy()
                row = np.repeat(np.arange(hi - lo), sizes)
                length = places & (1 << RUN_BITS) - 1
                row, first = np.repeat(row, length), np.repeat((places & (1 << PLACE_BITS) - 1) >> RUN_BITS, length)
                first = first + np.arange(len(first)) - np.repeat(np.cumsum(length) - length, length)
                at = first + bounds[row]
                a, b = (tx.span_hashes(words, at, at + window, base).view(np.int64) for base in (tx.BASE_A, tx.BASE_B))
                doc, key = (batch.column(i)[lo:hi].to_numpy()[row] for i in (0, 1))
                arrays = [pa.array(x) for x in (a, b, doc, key << PLACE_BITS | first << RUN_BITS | 1)]
                yield pa.RecordBatch.from_arrays(arrays, names=["a", "b", "doc", "place"])

    runs = docs.select("doc", "text_key", "text").mapInArrow(find, "anchor long, content long, doc long, place long")
    judged = checkpoint(_sorted_by(runs, "anchor", "content", "doc", "place").mapInArrow(_judge_runs, "doc long, place long, repeated boolean"))
    edges = _by_document(judged.where("not repeated"))
    seeded = docs.join(edges, ["doc", "text_key"]).select("doc", "text_key", "text", "places")
    windows = seeded.mapInArrow(extend, "a long, b long, doc long, place long")
    found = checkpoint(
        _sorted_by(windows, "a", "b", "doc", "place").mapInArrow(_judge_windows, "a long, b long, doc long, place long, part long, role long")
    )
    last = found.where("role = 2").select("a", "b", F.col("part").alias("before"))
    carried = found.where("role = 1").join(last, ["a", "b"]).where("before < part").select("doc", "place")
    return judged.where("repeated").select("doc", "place").union(found.where("role = 0").select("doc", "place")).union(carried)


def _by_document(places: DataFrame) -> DataFrame:
    """All places of a document in one row; there are no more than it has words."""
    key = F.shiftright("place", PLACE_BITS).alias("text_key")
    return places.groupBy("doc", key).agg(F.collect_list("place").alias("places"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_text, the words left joined by spaces.

    Documents are ordered by doc_id, null ids first and by their content, and under one id by
    a key of the text; rows that repeat both are the same document and get equal results. Null texts
    have no words.
    """
    # texts without id get one from their content, so that none meet by the short text_key alone
    made_up = F.lit(NO_ID) + F.shiftrightunsigned(F.xxhash64("text", F.lit("no id")), 1)
    key = F.pmod(F.xxhash64("text"), F.lit(2**31 - 1)).alias("text_key")
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("doc_id", made_up).alias("doc"), key, "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = tx.text_column(batch)
            for lo, hi in tx.row_slices(texts):
                counts, removed, left = [], [], []
                for text, places in zip(texts[lo:hi].cast(pa.large_binary()).to_pylist(), batch.column(3)[lo:hi]):
                    words = text.split()
                    if places.is_valid:
                        run = places.values.to_numpy()
                        first = (run & (1 << PLACE_BITS) - 1) >> RUN_BITS
                        change = np.zeros(len(words) + 1, np.int64)
                        np.add.at(change, first, 1)
                        np.add.at(change, first + (run & (1 << RUN_BITS) - 1) + window - 1, -1)
                        keep = np.cumsum(change[:-1]) == 0
                        removed.append(len(words) - int(keep.sum()))
                        left.append(b" ".join(compress(words, keep)))
                    else:
                        removed.append(0)
                        left.append(b" ".join(words))
                    counts.append(len(words))
                arrays = [batch.column(0)[lo:hi], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "n_removed", "kept_text"])

    repeats = _by_document(repeated_stretches(rows, window))
    cuts = rows.join(repeats, ["doc", "text_key"], "left").select("id", "text_key", "text", "places")
    return cuts.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the passages that stand earlier in the corpus?"""
    left = remove_repeats(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
