"""Group near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

1. Each document's set of word shingles becomes registers that keep the leading zeros and
   a few further bits of a minimum hash. (Every register reads the whole set: registers
   that share a set out between them stay empty on short texts.) Equal sets are one node.
2. Nodes that agree in a band of registers are compared by all registers; the estimate is
   corrected for registers that agree by chance. This gives candidate groups.
3. Within a candidate group, the full sets decide. Large groups are compared in blocks of
   bounded size, so no task holds a whole one, and pairs are never listed: a block returns
   each member with the smallest member it is linked to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline.llm import text as tx
from sieveline.llm.components import component_roots
from sieveline.llm.statistics import _seen_before
from sieveline.session import checkpoint, read_table

SHINGLE = 5  # words
PERCENT = 80  # least similarity, intersection to union
BAND_ROWS, BANDS = 4, 32  # a pair at 80 % shares no band once in 20 million times
MANTISSA = 10
CHANCE = 2.0**-MANTISSA / 3  # different minima that agree in leading zeros and mantissa
LEAST_ESTIMATE = 0.62  # five standard errors below 80 %
BLOCK = 1_000
SKETCHED_BYTES = 250_000  # texts sketched at once; their hashes stay in a core's cache over all registers

_U = np.uint64
_TURNS = tx.mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=_U)) | _U(1)


def has_words() -> Column:
    """Whether the text has anything but ASCII white space; other texts have no shingles."""
    return F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct word shingles, and each text's bounds among them.

    A text of fewer words than ``size`` has its whole word sequence as one shingle.
    """
    data, bounds = tx.flat(texts)
    data = tx.LOWER[data]
    starts, ends, word_bounds = tx.word_spans(data, bounds)
    words = tx.span_hashes(data, starts, ends, tx.BASE_A)
    counts = np.diff(word_bounds)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(texts)), per_text)
    first = np.arange(len(row)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + word_bounds[row]
    hashes = tx.span_hashes(words, first, np.minimum(first + size, word_bounds[row + 1]), tx.BASE_B)
    fresh = ~_seen_before(hashes ^ tx.mix(row.astype(_U) + _U(1)))
    return hashes[fresh], np.searchsorted(row[fresh], np.arange(len(texts) + 1))


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of 16-bit registers per non-empty set: leading zeros, then the next bits.

    The hashes are well spread already, so an odd factor per register gives each a new order.
    """
    low, turned = np.empty((len(bounds), len(_TURNS)), _U), np.empty_like(hashes)
    for i, turn in enumerate(_TURNS):
        np.multiply(hashes, turn, out=turned)
        low[:, i] = np.minimum.reduceat(turned, bounds)
    zeros = 63 - np.floor(np.log2(np.maximum(low, _U(1)).astype(np.float64))).astype(np.int64)
    zeros = np.clip(zeros, 0, 63)
    mantissa = (low << zeros.astype(_U) << _U(1)) >> _U(64 - MANTISSA)
    return (zeros.astype(_U) << _U(MANTISSA) | mantissa).astype(np.uint16)


def estimate(mine: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one sketch to each of the others, corrected for chance agreement."""
    return ((others == mine).mean(1) - CHANCE) / (1 - CHANCE)


def sketch(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, node (16 bytes that name the set) and registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = tx.text_column(batch)
            for lo, hi in tx.row_slices(texts, SKETCHED_BYTES):
                hashes, bounds = shingle_sets(texts[lo:hi], shingle)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                nodes, sketches = [None] * (hi - lo), [None] * (hi - lo)
                if len(full):
                    starts = bounds[:-1][full]
                    name = np.stack([np.add.reduceat(tx.mix(hashes * _U(c)), starts) for c in (tx.BASE_A, tx.BASE_B)], 1)
                    for i, n, r in zip(full, name, registers(hashes, starts)):
                        nodes[i], sketches[i] = n.tobytes(), r.tobytes()
                columns = [batch.column(0)[lo:hi], batch.column(1)[lo:hi], pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(sketches, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "n_shingles", "node", "registers"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return checkpoint(rows.mapInArrow(run, "doc_id long, text_key long, n_shingles long, node binary, registers binary"))


def linked(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For members 0..n-1: the first member of each one's linked group.

    ``similar(i, others)`` tells which of the others member i is linked to. A member is
    compared only with those that no group has taken yet.
    """
    group = np.arange(n)
    rest = np.arange(n)
    while len(rest):
        root, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            hit = similar(queue.pop(), rest)
            group[rest[hit]] = root
            queue.extend(rest[hit])
            rest = rest[~hit]
    return group


def _links_in_blocks(members: DataFrame, payload: str, link: Callable[[list], np.ndarray], block: int) -> DataFrame:
    """Edges (a, b) found within each ``grp`` of ``members`` (grp, n, node, payload), n being the group's size.

    A group of more than ``block`` members is dealt into parts, and each two parts meet in one block.
    """
    parts = F.ceil(F.col("n") / block).cast("int")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: (j != F.col("part")) | (F.col("parts") == 1)))
    dealt = members.withColumn("parts", parts).withColumn("part", part).withColumn("other", other)
    low, high = F.least("part", "other").cast("string"), F.greatest("part", "other").cast("string")
    keyed = dealt.select(F.concat_ws("|", F.hex("grp"), low, high).alias("block"), "node", payload)

    def solve(keys: list, values: list) -> Iterator[tuple[bytes, bytes]]:
        for i, g in enumerate(link(values)):
            if g != i:
                yield keys[i], keys[g]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, keys, values = None, [], []
        for batch in batches:
            found = []
            for name, node, value in zip(*(c.to_pylist() for c in batch.columns)):
                if name != current:
                    found += solve(keys, values) if keys else []
                    current, keys, values = name, [], []
                if not keys or keys[-1] != node:
                    keys.append(node)
                    values.append(value)
            yield _edges(found)
        if keys:
            yield _edges(list(solve(keys, values)))

    return keyed.repartition("block").sortWithinPartitions("block", "node").mapInArrow(run, "a binary, b binary")


def _edges(found: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([e[i] for e in found], pa.binary()) for i in (0, 1)], names=["a", "b"])


def link_by_registers(values: list[bytes]) -> np.ndarray:
    table = np.stack([np.frombuffer(v, np.uint16) for v in values])
    return linked(len(values), lambda i, others: estimate(table[i], table[others]) >= LEAST_ESTIMATE)


def link_by_sets(values: list[str], shingle: int = SHINGLE) -> np.ndarray:
    """Exact: 100 * intersection >= PERCENT * union on the full shingle sets."""
    hashes, bounds = shingle_sets(pa.array(values, pa.large_string()), shingle)
    _, names = np.unique(hashes, return_inverse=True)
    sizes, marked = np.diff(bounds), np.zeros(names.max() + 1, bool)

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        mine = names[bounds[i] : bounds[i + 1]]
        marked[mine] = True
        near = (sizes[others] * 100 >= sizes[i] * PERCENT) & (sizes[i] * 100 >= sizes[others] * PERCENT)
        out = np.zeros(len(others), bool)
        if near.any():
            own = others[near]
            at = np.repeat(bounds[own] - np.cumsum(sizes[own]) + sizes[own], sizes[own]) + np.arange(sizes[own].sum())
            common = np.add.reduceat(marked[names[at]], np.cumsum(sizes[own]) - sizes[own], dtype=np.int64)
            out[near] = common * 100 >= (sizes[i] + sizes[own] - common) * PERCENT
        marked[mine] = False
        return out

    return linked(len(values), similar)


def group_near_duplicates(docs: DataFrame, block: int = BLOCK, shingle: int = SHINGLE) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, root, component_id, kept.

    Texts are compared by their runs of ``shingle`` words; fewer words link looser copies.
    ``root`` names the group, also where ids are null or shared; it is null for texts
    without words. ``component_id`` is the smallest doc_id of all documents reachable
    over links; ``kept`` marks the document that bears it. Null and wordless texts are
    linked with nothing.
    Repeated rows share their component; a null id is never kept unless it stands alone.
    """
    sketches = sketch(docs, shingle)
    full = sketches.where("node is not null")
    nodes = checkpoint(
        full.groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("sample"), F.min("doc_id").alias("first_id"), F.min("registers").alias("registers"))
    )
    width = BAND_ROWS * 2
    keys = F.array(*[F.xxhash64(F.lit(b), F.substring("registers", b * width + 1, width)) for b in range(BANDS)])
    bands = nodes.select("node", F.explode(keys).alias("key"))
    shared = bands.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = bands.join(shared, "key").join(nodes.select("node", "registers"), "node")
    likely = _links_in_blocks(members.withColumn("grp", F.col("key")), "registers", link_by_registers, block)
    near = component_roots(likely)

    groups = near.union(near.select(F.col("root").alias("node"), "root").distinct())
    sizes = groups.groupBy("root").agg(F.count("*").alias("n"))
    chosen = groups.join(sizes, "root").join(nodes.select("node", "sample.*"), "node").withColumnRenamed("root", "grp")
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), "text")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    compared = texts.join(chosen, same).select("grp", "n", "node", "text")
    confirmed = component_roots(_links_in_blocks(compared, "text", lambda values: link_by_sets(values, shingle), block))

    rooted = nodes.select("node", "first_id").join(confirmed, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("least"))
    named = rooted.join(least, "root").select("node", "root", "least")
    return sketches.join(named, "node", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        "root",
        F.coalesce("least", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("least", "doc_id")).alias("kept"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are near copies of each other by their word pairs, and which one of each group stays?"""
    grouped = group_near_duplicates(read_table(spark, sf_dir, "documents"), shingle=2)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")
