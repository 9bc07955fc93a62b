"""Remove every passage of ``WINDOW`` bytes that also stands anywhere else in the corpus.

Windows that share their lowest gram hash, the anchor, form a run.

1. Runs are sorted by anchor and content. Equal runs are repeated as a whole. A run that
   stands beside another content of its anchor may be repeated in part: it is split.
2. The windows of a split run have most of their bytes in common, a core. They are sorted by
   core, and a core counts as one symbol between the few bytes around it. A suffix array
   over these short texts puts equal windows side by side.
3. Cores that more than one task or ``PACK`` holds send each of their distinct windows once
   more, by hash, so no group has to fit in a task.

Sorting deals rows out by range, and no step lists pairs.
"""

from __future__ import annotations

import hashlib
from bisect import insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline.llm import text as tx
from sieveline.session import checkpoint, read_table

WINDOW = 400
GRAM = 32
STEP = 16  # windows that share a core
PACK = 2_000  # texts in one suffix array
PLACE_BITS = 32
PLACE = "doc_id long, text_key long, start long, length long"
NO_ID = -(2**63)

_U = np.uint64


def suffix_array(text: str) -> list[int]:
    """Suffixes in order, by grouping them by their longest Lyndon prefix.

    Groups are taken from the highest prefix to the lowest. Each member extends the prefix
    of the previous smaller suffix, which moves to a higher group. When all prefixes are
    whole, one pass over the order found so far gives the order within each group: a suffix
    goes on, after its prefix, with a smaller one that has its place already.
    """
    prefix, done, previous = list(text), [False] * len(text), [-1] * len(text)
    groups = defaultdict(list)
    for i, c in enumerate(text):
        groups[c].append(i)
    order, final = sorted(groups), []
    while order:
        name = order.pop()
        members = [i for i in groups.pop(name) if prefix[i] == name]
        if not members:
            continue
        final.append((name, len(members)))
        for i in members:
            done[i] = True
        for i in members:
            j = i - 1
            while j >= 0 and done[j]:
                j = previous[j]
            previous[i] = j
        for j, n in Counter(previous[i] for i in members).items():
            if j >= 0:
                prefix[j] += name * n
                if prefix[j] not in groups:
                    insort(order, prefix[j])
                groups[prefix[j]].append(j)
    free, at = {}, 0
    for name, n in reversed(final):
        free[name], at = at, at + n
    out = [0] * len(text)

    def place(end: int) -> None:
        """All suffixes whose prefix ends at ``end``."""
        i = end - 1
        while i >= 0 and i + len(prefix[i]) == end:
            out[free[prefix[i]]] = i
            free[prefix[i]] += 1
            i = previous[i]

    place(len(text))
    for k in range(len(text)):
        place(out[k])
    return out


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    blocks = np.full((len(values) // width + 1, width), np.iinfo(np.uint64).max, _U)
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows within one text: first byte, text, and the place of the anchor."""
    if len(data) < WINDOW:
        return (np.zeros(0, np.int64),) * 3
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data).tobytes(), strides=(1,))
    n = len(data) - GRAM + 1
    grams = words[:n] * _U(tx.BASE_A)
    for i, factor in enumerate((tx.BASE_B, tx.BASE_A ^ tx.BASE_B, tx.BASE_A + 2), 1):
        grams = (grams ^ grams >> _U(29)) + words[8 * i : 8 * i + n] * _U(factor)
    # the place in the low bits makes the first of equal hashes the lowest
    low = _U((1 << PLACE_BITS) - 1)
    least = _sliding_least(tx.mix(grams) & ~low | np.arange(n, dtype=_U), WINDOW - GRAM + 1)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(least)]
    first = np.flatnonzero(np.arange(len(least)) + WINDOW <= bounds[row + 1])
    return first, row[first], (least[first] & low).astype(np.int64)


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal keys begin, and their lengths."""
    change = np.ones(len(keys[0]), bool)
    change[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    begins = np.flatnonzero(change)
    return begins, np.diff(np.append(begins, len(change)))


def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one anchor, from doc_id, text_key and text."""
    for batch in batches:
        texts = tx.text_column(batch)
        for lo, hi in tx.row_slices(texts):
            data, bounds = tx.flat(texts[lo:hi])
            first, row, anchor = anchors(data, bounds)
            begins, length = _runs(anchor)
            start, at = first[begins], anchor[begins]
            gram = tx.span_hashes(data, at, at + GRAM, tx.BASE_A)
            content = tx.span_hashes(data, start, start + length + WINDOW - 1, tx.BASE_B)
            ids = (batch.column(i)[lo:hi].to_numpy()[row[begins]] for i in (0, 1))
            arrays = [gram.view(np.int64), content.view(np.int64), *ids, start - bounds[row[begins]], length]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=["anchor", "content", "doc_id", "text_key", "start", "length"])


def judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted runs, those that are repeated, and those beside another content of their anchor.

    Only neighbours are compared. The first and last run of a task have unknown ones and
    are split too, which settles them.
    """
    held, before = None, (False, True)  # the last row, and whether it equals or differs from the one before
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([c.to_numpy() for c in batch.columns])
        rows = rows if held is None else np.concatenate([held, rows], 1)
        same_anchor = rows[0, 1:] == rows[0, :-1]
        equal = same_anchor & (rows[1, 1:] == rows[1, :-1])
        equal, other = np.append(before[0], equal), np.append(before[1], same_anchor & ~equal)
        yield _judged(rows[:, :-1], equal[:-1] | equal[1:], other[:-1] | other[1:])
        held, before = rows[:, -1:], (equal[-1], other[-1])
    if held is not None:
        yield _judged(held, np.array([before[0]]), np.array([True]))


def _judged(rows: np.ndarray, repeated: np.ndarray, split: np.ndarray) -> pa.RecordBatch:
    keep = repeated | split
    arrays = [*map(pa.array, rows[2:, keep]), pa.array(repeated[keep]), pa.array(split[keep])]
    return pa.RecordBatch.from_arrays(arrays, names=["doc_id", "text_key", "start", "length", "repeated", "split"])


def find_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of split runs by core, from doc_id, text_key, text and the runs' places.

    ``edge`` holds the bytes around the core, after the number of those before it.
    """
    for batch in batches:
        texts = tx.text_column(batch)
        for lo, hi in tx.row_slices(texts):
            data, bounds = tx.flat(texts[lo:hi])
            first, row, anchor = anchors(data, bounds)
            runs = batch.column(3)[lo:hi]
            start, length = (c.to_numpy() for c in runs.flatten().flatten())
            start = start + np.repeat(bounds[:-1], np.diff(runs.offsets.to_numpy()))
            chosen = np.zeros(len(data) + 1, np.int64)
            np.add.at(chosen, start, 1)
            np.add.at(chosen, start + length, -1)
            chosen = np.cumsum(chosen)[first] > 0
            first, row, anchor = first[chosen], row[chosen], anchor[chosen]
            begins, length = _runs(anchor, (anchor - first) // STEP)
            start, row = first[begins], row[begins]
            core = anchor[begins] - (anchor[begins] - start) // STEP * STEP
            # a run may begin within a step; the core is what all windows of the whole step share
            end = core + WINDOW - STEP + 1
            hashes = [tx.span_hashes(data, core, end, base).view(np.int64) for base in (tx.BASE_A, tx.BASE_B)]
            raw = data.tobytes()
            stop = start + length + WINDOW - 1
            edges = [bytes([c - s]) + raw[s:c] + raw[e:t] for s, c, e, t in zip(start.tolist(), core.tolist(), end.tolist(), stop.tolist())]
            ids = (batch.column(i)[lo:hi].to_numpy()[row] for i in (0, 1))
            arrays = [*map(pa.array, hashes), pa.array(edges, pa.binary()), *map(pa.array, (*ids, start - bounds[row], length))]
            yield pa.RecordBatch.from_arrays(arrays, names=["core_a", "core_b", "edge", "doc_id", "text_key", "start", "length"])


def equal_windows(edges: list[bytes]) -> list[list[tuple[int, int]]]:
    """Classes of equal windows around one core, each window as (edge, number within it)."""
    text, owner = [], []
    for i, edge in enumerate(edges):
        left, right = edge[1 : edge[0] + 1], edge[edge[0] + 1 :]
        windows = len(left) + len(right) + 2 - STEP
        text += [left.decode("latin-1"), "Ā", right.decode("latin-1"), "ā"]
        owner += [(i, n) for n in range(windows)] + [None] * (len(left) + len(right) + 2 - windows)
    text, classes, last = "".join(text), [], None
    for at in suffix_array(text):
        if owner[at] is not None:
            if text[at : at + STEP] != last:
                classes.append([])
                last = text[at : at + STEP]
            classes[-1].append(owner[at])
    return classes


def judge_cores(batches: Iterator[pa.RecordBatch], pack: int = PACK) -> Iterator[pa.RecordBatch]:
    """From windows sorted by core and edge, places that are repeated, and hashes of windows that other tasks may hold."""
    core, held, cut, out = None, [], True, []

    def settle(cut: bool) -> None:
        if len(held) == 1 and not cut:
            return
        for windows in equal_windows([edge for edge, *_ in held]):
            for i, n in windows if len(windows) > 1 else []:
                if not held[i][2]:
                    out.append((*held[i][1][:2], held[i][1][2] + n, 1, None))
            if cut:
                i, n = windows[0]
                edge, place, _ = held[i]
                window = (edge[1 : edge[0] + 1] + b"\0" + edge[edge[0] + 1 :])[n : n + STEP]
                name = hashlib.blake2b(repr((core, edge[0] - n, window)).encode(), digest_size=16).digest()
                out.append((*place[:2], place[2] + n, 1, name))

    def found() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 5
        arrays = [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())]
        out.clear()
        return pa.RecordBatch.from_arrays(arrays, names=["doc_id", "text_key", "start", "length", "window"])

    for batch in batches:
        for a, b, edge, *place in zip(*(c.to_pylist() for c in batch.columns)):
            if (a, b) != core:
                if held:
                    settle(cut)
                    cut = False
                core, held = (a, b), []
            if held and held[-1][0] == edge:
                if not held[-1][2]:
                    out.append((*held[-1][1], None))
                    held[-1][2] = True
                out.append((*place, None))
                continue
            if len(held) == pack:
                cut = True
                settle(cut)
                held = []
            held.append([edge, place, False])
        yield found()
    if held:
        settle(True)
    yield found()


def _sorted_by(rows: DataFrame, *keys: str) -> DataFrame:
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def _by_document(places: DataFrame) -> DataFrame:
    """All places of a document in one row; there are no more than it has bytes."""
    return places.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "length")).alias("places"))


def repeated_places(docs: DataFrame, pack: int = PACK) -> DataFrame:
    """Runs of repeated windows (doc_id, text_key, start, length); ``docs`` has doc_id, text_key and text."""
    runs = docs.mapInArrow(find_runs, f"anchor long, content long, {PLACE}")
    judged = checkpoint(_sorted_by(runs, "anchor", "content", "doc_id", "start").mapInArrow(judge_runs, f"{PLACE}, repeated boolean, split boolean"))
    split = docs.join(_by_document(judged.where("split")), ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "places")
    cores = split.mapInArrow(find_cores, f"core_a long, core_b long, edge binary, {PLACE}")
    windows = _sorted_by(cores, "core_a", "core_b", "edge", "doc_id", "start").mapInArrow(lambda b: judge_cores(b, pack), f"{PLACE}, window binary")
    windows = checkpoint(windows)
    # a pack sends each window once, so a group has no more rows than there are packs
    met = windows.where("window is not null").groupBy("window").agg(F.collect_list(F.struct("doc_id", "text_key", "start", "length")).alias("p"))
    met = met.where("size(p) > 1").select(F.explode("p").alias("p")).select("p.*")
    columns = ["doc_id", "text_key", "start", "length"]
    return judged.where("repeated").select(*columns).union(windows.where("window is null").select(*columns)).union(met)


def remove_repeated_bytes(docs: DataFrame, pack: int = PACK) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes left.

    A byte goes if a window that covers it also starts elsewhere, in any text or the same
    one; the first occurrence goes too. What is left may end within a character. Null texts
    are empty. Rows that repeat both id and text are copies of each other.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, left = [], [], [], []
            for text, places in zip(batch.column(1).cast(pa.large_binary()), batch.column(2)):
                data = np.frombuffer(text.as_py(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if places.is_valid:
                    start, length = (c.to_numpy() for c in places.values.flatten())
                    np.add.at(change, start, 1)
                    np.add.at(change, start + length + WINDOW - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()))
                left.append(data[~gone].tobytes())
            arrays = [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = rows.join(_by_document(repeated_places(rows, pack)), ["doc_id", "text_key"], "left")
    done = found.select("doc_id", "text", "places").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def unrepeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the passages that stand anywhere else?"""
    left = remove_repeated_bytes(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
