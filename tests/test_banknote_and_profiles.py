"""Banknote models and the approximate profiles against brute force."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest

from sieveline.plans import banknote, connections

FEATS = ["variance", "skewness", "curtosis", "entropy"]


@pytest.fixture(scope="module")
def readings(data_root):
    return pd.read_parquet(os.path.join(data_root, "sf0.01", "banknote_readings.parquet"))


def _keyed_train(reading_id: int) -> bool:
    h = int(hashlib.md5(f"11:{reading_id}".encode()).hexdigest()[:8], 16)
    return h < 0.6 * 2**32


def _prepared(readings):
    kept = readings.dropna(subset=FEATS).copy()
    kept["is_train"] = [_keyed_train(int(i)) for i in kept.reading_id]
    train = kept[kept.is_train]
    for c in FEATS:
        lo, hi = train[c].min(), train[c].max()
        v = (kept[c] - lo) / (hi - lo) if hi != lo else 0.5
        kept[c] = np.where(kept.is_train, v, np.clip(v, 0.0, 1.0))
    return kept


def test_svm_weights_and_trace(spark, data_root, readings):
    kept = _prepared(readings)
    train = kept[kept.is_train]
    x = train[FEATS].to_numpy(dtype=float)
    s = 2.0 * train["class"].to_numpy() - 1.0
    w = np.zeros(4)
    trace = []
    for t in range(1, 101):
        margin = np.zeros(len(x))
        for j in range(4):
            margin = margin + x[:, j] * w[j]
        g = -((s * (s * margin < 1.0)) @ x) / len(x)
        new = w * (1 - 0.01 / math.sqrt(t)) - g / math.sqrt(t)
        delta, norm = np.linalg.norm(new - w), np.linalg.norm(new)
        stop = t >= 2 and delta < 0.001 * max(norm, 1.0)
        trace.append((t, norm, delta, stop))
        w = new
        if stop:
            break
    d = os.path.join(data_root, "sf0.01")
    got = {r["feature"]: r["weight"] for r in banknote.linear_svm(spark, d).collect()}
    assert [got[f] for f in FEATS] == pytest.approx(w.tolist(), rel=1e-9)
    steps = sorted(tuple(r) for r in banknote.svm_training_trace(spark, d).collect())
    assert [r[0] for r in steps] == [t[0] for t in trace]
    assert [r[1] for r in steps] == pytest.approx([t[1] for t in trace], rel=1e-9)
    assert [r[3] for r in steps] == [t[3] for t in trace]


def test_random_split_size_bound(spark, data_root, readings):
    rows = banknote.random_split(spark, os.path.join(data_root, "sf0.01")).collect()
    n = len(readings)
    assert len(rows) == n
    train = sum(1 for r in rows if r["is_train"])
    assert abs(train - 0.6 * n) <= 5 * math.sqrt(0.24 * n)


def test_approx_distinct_within_five_percent(spark, data_root):
    net = pd.read_parquet(os.path.join(data_root, "sf0.01", "netconn.parquet"))
    got = {(r["feature"], r["source"]): r["approx_distinct"]
           for r in connections.approx_distinct_values(spark, os.path.join(data_root, "sf0.01")).collect()}
    for (feature, source), est in got.items():
        exact = net.loc[net.source == source, feature].dropna().nunique()
        assert abs(est - exact) <= 0.05 * exact + 1e-9, (feature, source, est, exact)


def test_approx_quantiles_rank_error(spark, data_root):
    net = pd.read_parquet(os.path.join(data_root, "sf0.01", "netconn.parquet"))
    for r in connections.approx_feature_quantiles(spark, os.path.join(data_root, "sf0.01")).collect():
        values = net[r["feature"]].dropna().to_numpy()
        n = len(values)
        below = (values < r["value"]).sum()
        at_or_below = (values <= r["value"]).sum()
        assert below <= r["q"] * n + 0.001 * n
        assert at_or_below >= r["q"] * n - 0.001 * n


def test_binned_chi_square_matches_brute_force(spark, data_root):
    net = pd.read_parquet(os.path.join(data_root, "sf0.01", "netconn.parquet"))
    train = net[net.source == "train_full"].copy()
    train["label"] = np.where(train["class"] == "normal", 0.0, 1.0)
    got = {r["feature"]: r for r in connections.binned_chi_square_scores(spark, os.path.join(data_root, "sf0.01")).collect()}
    for feature in ["duration", "src_bytes", "count", "serror_rate", "dst_host_srv_count"]:
        frame = train[train[feature].notna()][[feature, "label"]]
        n = len(frame)
        first = frame[feature].rank(method="min")
        bins = np.floor(10 * (first - 1) / n)
        ct = pd.crosstab(bins, frame["label"])
        e = ct.sum(1).values[:, None] * ct.sum(0).values[None, :] / ct.values.sum()
        stat = float(((ct.values - e) ** 2 / e).sum())
        assert got[feature]["bins"] == ct.shape[0]
        assert got[feature]["statistic"] == pytest.approx(stat, rel=1e-9)
