"""Exact ROC and PR areas and accuracy of many fitted models over the same rows.

The curves are those of ``metrics``. Rows are scored in batches, and equal scores of a
batch are counted there. The counts are dealt out once, by model and score, so that a
task holds a slice of each curve; the slices before it tell where it begins. Only sums of
slices reach the driver: fewer than there are models and tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieveline.operators.models import ScoreSpec, scored_batches, scoring_columns

_COUNTS = ["spec", "place", "pos", "neg", "hits"]


def _places(scores: np.ndarray) -> np.ndarray:
    """Whole numbers that are lower for higher scores, and equal for equal ones."""
    bits = (scores + 0.0).view(np.int64)  # -0.0 equals 0.0
    return ~(bits ^ (bits >> 63 & np.int64(2**63 - 1)))


def _merged(rows: np.ndarray) -> np.ndarray:
    """Neighbours with equal spec and place as one, their counts added up."""
    begins = np.append(0, np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(0)) + 1)
    return np.vstack([rows[:2, begins], np.add.reduceat(rows[2:], begins, axis=1)])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted counts, pieces of curves: part, spec, their sums, and the counts at each distinct score."""
    part, held = TaskContext.get().partitionId(), np.zeros((5, 0), np.int64)

    def pieces(rows: np.ndarray) -> pa.RecordBatch:
        specs, begins = np.unique(rows[0], return_index=True)
        own = np.split(rows[2:], begins[1:], axis=1) if len(specs) else []
        sums = [pa.array([int(x[i].sum()) for x in own], pa.int64()) for i in range(3)]
        points = pa.array([x[:2].astype("<i8").tobytes() for x in own], pa.binary())
        arrays = [pa.array([part] * len(own), pa.int64()), pa.array(specs), *sums, points]
        return pa.RecordBatch.from_arrays(arrays, names=["part", "spec", "pos", "neg", "hits", "points"])

    for batch in batches:
        if batch.num_rows:
            rows = _merged(np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1))
            yield pieces(rows[:, :-1])
            held = rows[:, -1:]  # the next batch may go on with this score
    yield pieces(held)


def model_areas(df: DataFrame, specs: Sequence[ScoreSpec], label_col: str = "label") -> list[tuple[str, int, float, float, float]]:
    """(model, k, auroc, aupr, accuracy) of each spec over the rows of ``df`` that it gives a score."""
    specs = list(specs)
    columns = scoring_columns(specs)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, label, score, prediction in scored_batches(batches, specs, columns):
            label = label.to_numpy(zero_copy_only=False)
            positive, right = label == 1.0, prediction == label
            places = _places(score)
            order = np.argsort(places)
            order = order[~np.isnan(score[order])]
            if len(order):
                rows = np.stack([np.full(len(order), i), places[order], positive[order], ~positive[order], right[order]]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in _merged(rows)], names=_COUNTS)

    read = df.select(*[F.col(c).cast("double").alias(c) for c in (label_col, *columns)])
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = read.mapInArrow(counts, ", ".join(f"{c} long" for c in _COUNTS)).repartitionByRange(n, "spec", "place")
    slices = dealt.sortWithinPartitions("spec", "place").mapInArrow(_slices, "part long, spec long, pos long, neg long, hits long, points binary")
    slices = slices.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sums = slices.groupBy("spec", "part").agg(*[F.sum(c).alias(c) for c in ("pos", "neg", "hits")]).collect()
        before, whole = {}, {}
        for r in sorted(sums):
            before[r["part"], r["spec"]] = reached = whole.get(r["spec"], (0, 0, 0))
            whole[r["spec"]] = tuple(a + r[c] for a, c in zip(reached, ("pos", "neg", "hits")))

        def areas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reached, found = {key: at[:2] for key, at in before.items()}, {}
            for batch in batches:
                for part, spec, points in zip(*(c.to_pylist() for c in batch.columns)):
                    key, (all_pos, all_neg, _) = (part, spec), whole[spec]
                    pos, neg = np.frombuffer(points, "<i8").reshape(2, -1)
                    tp, fp = (np.cumsum(np.append(at, x)) for at, x in zip(reached[key], (pos, neg)))
                    reached[key] = int(tp[-1]), int(fp[-1])
                    precision = tp / np.maximum(tp + fp, 1)
                    if tp[0] + fp[0] == 0:
                        precision[0] = precision[1]
                    roc = (neg * (tp[1:] + tp[:-1])).sum(dtype=float) / (2.0 * max(all_pos, 1) * max(all_neg, 1))
                    pr = (pos * (precision[1:] + precision[:-1])).sum() / (2.0 * max(all_pos, 1))
                    found[key] = found.get(key, np.zeros(2)) + (roc, pr)
            columns = [*zip(*found)] or [(), ()]
            arrays = [*(pa.array(c, pa.int64()) for c in columns), *(pa.array([float(v[i]) for v in found.values()], pa.float64()) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(arrays, names=["part", "spec", "roc", "pr"])

        found = slices.select("part", "spec", "points").mapInArrow(areas, "part long, spec long, roc double, pr double").collect()
    finally:
        slices.unpersist()
    out = []
    for i, (pos, neg, hits) in sorted(whole.items()):
        own = [r for r in sorted(found) if r["spec"] == i]
        both = (1.0, 1.0) if neg == 0 else (0.0, 0.0) if pos == 0 else (sum(r["roc"] for r in own), sum(r["pr"] for r in own))
        out.append((specs[i].model, specs[i].k, *both, hits / (pos + neg)))
    return out
