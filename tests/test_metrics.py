"""Exact ROC and PR areas, curve points and the distributed running sums behind them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sieveline.operators import quantiles, running
from sieveline.operators.running import running_totals


def _scored(spark, pairs, groups=None):
    rows = [(g if groups else "all", float(s), float(y)) for (s, y), g in zip(pairs, groups or [None] * len(pairs))]
    return spark.createDataFrame(rows, "g string, score double, label double")


def _brute_areas(pairs):
    scores = sorted({s for s, _ in pairs}, reverse=True)
    P = sum(1 for _, y in pairs if y == 1)
    N = len(pairs) - P
    roc = pr = 0.0
    tp = fp = 0
    prev_prec = None
    for t in scores:
        dtp = sum(1 for s, y in pairs if s == t and y == 1)
        dfp = sum(1 for s, y in pairs if s == t and y != 1)
        ntp, nfp = tp + dtp, fp + dfp
        roc += (nfp - fp) / N * (ntp + tp) / (2 * P)
        prec = ntp / (ntp + nfp)
        pr += (ntp - tp) / P * (prec + (prec if prev_prec is None else prev_prec)) / 2
        prev_prec, tp, fp = prec, ntp, nfp
    return roc, pr


def test_quantiles_of_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MERGE_WIDTH", 5)
    n = 400_000
    rows = spark.range(n, numPartitions=40).select(F.pmod(F.col("id") * 7919, F.lit(n)).alias("v"), F.lit(None).cast("int").alias("none"))
    shares = [0.001, 0.25, 0.5, 0.999]
    sketches = quantiles.quantile_sketches(rows, {"v": F.col("v"), "none": F.col("none")})
    found = {r["name"]: r["q"] for r in sketches.select("name", quantiles.quantiles_of("sketch", "n", shares).alias("q")).collect()}
    assert found["none"] is None
    assert found["v"] == pytest.approx([s * n for s in shares], abs=0.001 * n)


def test_running_totals_match_window(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["x", "y", None]), i, rnd.randint(0, 5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = running_totals(df, ["g"], [F.col("o").desc()], ["v"], num_partitions=7)
    w = Window.partitionBy("g").orderBy(F.col("o").desc()).rowsBetween(Window.unboundedPreceding, 0)
    ref = df.withColumn("ref", F.sum("v").over(w))
    joined = got.join(ref, ["o"])
    assert joined.count() == 2000
    assert joined.where(F.col("cum_v") != F.col("ref")).count() == 0
