"""Sums over many partitions, and text logs that only grow."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sieveline.operators import blocks
from sieveline.operators.blocks import block_sums, held_blocks, pack
from sieveline.operators.models import fit_linear_svm
from sieveline.plans import files


def _rows(spark):
    return spark.range(1000).select((F.col("id") % 2).cast("double").alias("label"), (F.col("id") / 8).alias("a")).repartition(23)


def test_sums_are_the_same_in_a_deep_tree(spark):
    for width in (2, 5, 256):
        sums = block_sums(pack(_rows(spark), ["label", "a"]), ["a", "label"], lambda x: x.sum(0), 2, width)
        assert list(sums) == [499500 / 8, 500.0]


def test_fit_is_the_same_on_rows_the_caller_persisted(spark):
    rows = _rows(spark)
    fresh = fit_linear_svm(rows, {1: ["a"]}, max_steps=5)[1].weights
    rows.persist()
    assert fit_linear_svm(rows, {1: ["a"]}, max_steps=5)[1].weights == fresh
    assert rows.is_cached
    rows.unpersist()


def test_result_logs_only_grow(spark, tmp_path):
    # made-up results of two runs
    first = ["Dataset: d", "Train dataset: a; Test dataset: b"] + [f"chiSqNum: {k} 0.5 0.25" for k in range(4, 41)]
    second = ["Dataset: e", "Train dataset: a; Test dataset: c", "chiSqNum: 4 NaN 0.125"]

    def run(lines):
        rows = [(i, "svm.log", line) for i, line in enumerate(lines)]
        table = spark.createDataFrame(rows, "line_id long, log_file string, line string")
        table.write.mode("overwrite").parquet(str(tmp_path / "data/result_lines.parquet"))
        assert files.results_sink(spark, str(tmp_path / "data"), str(tmp_path / "out")).count() == len(lines)
        return {p: p.read_text() for p in sorted((tmp_path / "out").rglob("part-*"))}

    before = run(first)
    assert "".join(before.values()).splitlines() == first
    assert run(first) == before
    after = run(first + second)
    assert before.items() <= after.items()
    assert "".join(text for p, text in after.items() if p not in before).splitlines() == second


def test_a_pass_starts_no_more_tasks_than_its_rows_are_worth(spark, monkeypatch):
    rows = _rows(spark)
    with held_blocks(rows, ["label", "a"]) as held:
        assert held.partitions == 1 == held.frame.rdd.getNumPartitions()
        assert list(block_sums(held, ["a"], lambda x: x.sum(0), 1)) == [499500 / 8]
    monkeypatch.setattr(blocks, "TASK_BYTES", 2000)
    with held_blocks(rows, ["label", "a"]) as held:
        assert held.partitions == 8
        found = held.frame.select(F.spark_partition_id().alias("task"), "part").distinct().collect()
        assert {r["task"] for r in found} == set(range(8)) and len(found) == 23
        assert list(block_sums(held, ["a"], lambda x: x.sum(0), 1)) == [499500 / 8]


def test_the_driver_takes_few_large_vectors(spark, monkeypatch):
    packed, taken = pack(_rows(spark), ["a"]), []
    add = blocks._in_order
    monkeypatch.setattr(blocks, "DRIVER_BYTES", 5 * 8 * 1000)
    monkeypatch.setattr(blocks, "_in_order", lambda vectors, size: add(taken.append(list(vectors)) or taken[-1], size))
    assert list(block_sums(packed, ["a"], lambda x: np.full(1000, x.sum()), 1000)) == [499500 / 8] * 1000
    assert len(taken[-1]) == 5
