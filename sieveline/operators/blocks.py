"""Training rows packed into matrices, for fits that read them many times.

A pass over packed rows needs no conversion of columns: each task reads its matrices,
and their sums are added in a tree, always in the same order. Held rows are dealt out to
as many tasks as their size is worth, since a fit starts them again for each of its steps.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors that one node of the summing tree, or the driver, adds up.
SUM_WIDTH = 256
# Bytes of vectors that the driver takes from one pass, unless a single one is larger.
DRIVER_BYTES = 2_000_000
# Packed rows that are worth a task of their own.
TASK_BYTES = 16_000_000
_SUMS = "part long, v binary"


@dataclass(frozen=True)
class Blocks:
    """Matrices of doubles, one column for each of ``columns`` and one row per training row."""

    frame: DataFrame
    columns: tuple[str, ...]
    partitions: int


def pack(rows: DataFrame, columns: Sequence[str], held: bool = False) -> Blocks:
    """Numeric columns of ``rows`` as one matrix per Arrow batch, persisted if ``held``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for at, batch in enumerate(batches):
            if batch.num_rows:
                matrix = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                arrays = [pa.array([matrix.astype("<f8").tobytes()]), pa.array([part], pa.int64()), pa.array([at], pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, names=["block", "part", "at"])

    frame = rows.select(*[F.col(c).cast("double").alias(c) for c in columns]).mapInArrow(run, "block binary, part long, at long")
    if held:
        frame.persist(StorageLevel.MEMORY_AND_DISK)  # before its partitions are counted, which runs its shuffles
    return Blocks(frame, tuple(columns), frame.rdd.getNumPartitions())


def gathered(blocks: Blocks) -> Blocks:
    """Held blocks in fewer partitions when most have little to read; the same ones always meet in the same order."""
    size = blocks.frame.agg(F.sum(F.length("block"))).first()[0] or 0
    tasks = max(1, math.ceil(size / TASK_BYTES))
    if 2 * tasks > blocks.partitions:
        return blocks
    place = F.floor(F.col("part") * tasks / blocks.partitions).cast("int")
    frame = blocks.frame.repartitionById(tasks, place).sortWithinPartitions("part", "at").persist(StorageLevel.MEMORY_AND_DISK)
    frame.count()
    blocks.frame.unpersist()
    return Blocks(frame, blocks.columns, tasks)


@contextmanager
def held_blocks(rows: DataFrame | Blocks, columns: Sequence[str]) -> Iterator[Blocks]:
    """Packed and persisted rows for many passes; blocks that the caller holds are used as they are."""
    if isinstance(rows, Blocks):
        yield rows
        return
    blocks = pack(rows, list(dict.fromkeys(columns)), held=True)
    try:
        blocks = gathered(blocks)
        yield blocks
    finally:
        blocks.frame.unpersist()


def _in_order(vectors: Iterable[tuple[int, bytes]], size: int) -> np.ndarray:
    """Sum of (part, vector) pairs in part order, so repeated fits give identical weights."""
    total = np.zeros(size)
    for _, v in sorted(vectors, key=lambda pair: pair[0]):
        total += np.frombuffer(v)
    return total


def _node(taken: int, size: int) -> Callable[[pa.Table], pa.Table]:
    """Adds up the vectors of ``taken`` neighbouring parts."""

    def add_up(rows: pa.Table) -> pa.Table:
        total = _in_order(zip(rows["part"].to_pylist(), rows["v"].to_pylist()), size)
        return pa.table({"part": [rows["part"][0].as_py() // taken], "v": [total.tobytes()]})

    return add_up


def block_sums(
    blocks: Blocks, columns: Sequence[str], kernel: Callable[[np.ndarray], np.ndarray], size: int, width: int = SUM_WIDTH
) -> np.ndarray:
    """Sum ``kernel(matrix)`` over all blocks, the matrix holding ``columns``.

    ``kernel`` returns a vector of ``size`` partial sums. Each task adds up its blocks; the
    tasks' vectors are then added in a tree whose nodes take up to ``width`` of them, until
    the driver has at most ``width`` and ``DRIVER_BYTES`` left to add.
    """
    at, stored = [blocks.columns.index(c) for c in columns], len(blocks.columns)

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for block in batch.column(0):
                matrix = np.frombuffer(block.as_buffer()).reshape(-1, stored)
                total += kernel(matrix if at == list(range(stored)) else matrix[:, at])
        arrays = [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([total.tobytes()])]
        yield pa.RecordBatch.from_arrays(arrays, names=["part", "v"])

    partial, parts = blocks.frame.select("block").mapInArrow(per_partition, _SUMS), blocks.partitions
    most = max(1, min(width, DRIVER_BYTES // (8 * max(size, 1))))
    while parts > most:
        taken = min(width, math.ceil(parts / most))
        partial = partial.groupBy(F.floor(F.col("part") / taken)).applyInArrow(_node(taken, size), _SUMS)
        parts = math.ceil(parts / taken)
    return _in_order(((r["part"], r["v"]) for r in partial.collect()), size)
