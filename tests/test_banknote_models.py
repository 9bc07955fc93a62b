"""The jobs over banknote models against plain NumPy fits on the same readings."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from sieveline.plans import banknote

FEATURES = ["variance", "skewness", "curtosis", "entropy"]


@pytest.fixture(scope="module")
def readings(spark, small_dir):
    """ids, scaled features and labels of both sides; test values are clipped."""
    frame = spark.read.parquet(f"{small_dir}/banknote_readings.parquet").toPandas().dropna(subset=FEATURES)
    share = frame["reading_id"].map(lambda i: int(hashlib.md5(f"11:{i}".encode()).hexdigest()[:8], 16))
    train = (share < 0.6 * 2**32).to_numpy()
    x, y = frame[FEATURES].to_numpy(), frame["class"].to_numpy()
    low, high = x[train].min(0), x[train].max(0)
    x = (x - low) / (high - low)
    return x[train], y[train], frame["reading_id"].to_numpy()[~train], np.clip(x[~train], 0, 1), y[~train]


def svm(x, y):
    s, w = 2 * y - 1, np.zeros(x.shape[1])
    for t in range(1, 101):
        g = -(s * (s * (x @ w) < 1)) @ x / len(x)
        new = w * (1 - 0.01 / np.sqrt(t)) - g / np.sqrt(t)
        step, w = np.linalg.norm(new - w), new
        if t > 1 and step < 0.001 * max(np.linalg.norm(w), 1):
            break
    return w


def logistic(x, y):
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w)))
        w = w + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    return w


def bayes(x, y, rows):
    joint = []
    for c in (0, 1):
        sums = x[y == c].sum(0) + 1
        joint.append(np.log(((y == c).sum() + 1) / (len(y) + 2)) + rows @ np.log(sums / sums.sum()))
    return (joint[1] > joint[0]).astype(float)


@pytest.fixture(scope="module")
def scores(readings):
    x, y, _, rows, _ = readings
    return {"svm": rows @ svm(x, y), "logistic": 1 / (1 + np.exp(-(rows @ logistic(x, y)))), "bayes": bayes(x, y, rows)}


def test_weights(spark, small_dir, readings):
    x, y, *_ = readings
    for job, fit, name in ((banknote.linear_svm, svm, "weight"), (banknote.logistic_regression, logistic, "coefficient")):
        got = {r["feature"]: r[name] for r in job(spark, small_dir).collect()}
        assert [got[f] for f in FEATURES] == pytest.approx(fit(x, y).tolist(), rel=1e-6)


def test_every_model_scores_every_test_row(spark, small_dir, readings, scores):
    ids = readings[2]
    got = {}
    for r in banknote.score_rows(spark, small_dir).collect():
        got.setdefault(r["model"], []).append((r["reading_id"], r["score"], r["prediction"]))
    for model, cut in (("svm", 0), ("logistic", 0.5), ("bayes", 0.5)):
        want = sorted(zip(ids.tolist(), scores[model].tolist(), (scores[model] > cut).astype(float).tolist()))
        assert np.array(sorted(got[model])) == pytest.approx(np.array(want), abs=1e-6)


def test_confusion_matrix(spark, small_dir, readings, scores):
    y = readings[4]
    got = {r["model"]: (r["tp"], r["fp"], r["fn"], r["tn"]) for r in banknote.confusion_matrix(spark, small_dir).collect()}
    for model, cut in (("svm", 0), ("logistic", 0.5), ("bayes", 0.5)):
        p = scores[model] > cut
        assert got[model] == ((p & (y == 1)).sum(), (p & (y == 0)).sum(), (~p & (y == 1)).sum(), (~p & (y == 0)).sum())


def test_no_weights_beat_the_best_svm(spark, small_dir, readings):
    x, y, *_ = readings
    got = {r["model"]: r for r in banknote.svm_optimum_gap(spark, small_dir).collect()}
    w = svm(x, y)
    loss = np.maximum(0, 1 - (2 * y - 1) * (x @ w)).mean() + 0.005 * w @ w
    assert got["steps"]["objective"] == pytest.approx(loss, rel=1e-9)
    assert got["optimum"]["objective"] <= loss + 1e-3 and 0 <= got["optimum"]["auroc"] <= 1
