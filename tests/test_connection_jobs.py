"""Connection-record jobs against a pandas brute force of the same rules."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from sieveline.functions.stats import chi2_survival
from sieveline.plans import connections

TEXT = ["protocol_type", "service", "flag"]
META = {"conn_id", "source", "capture_ts", "class", "level"}


def _prepared(net: pd.DataFrame):
    feats = [c for c in net.columns if c not in META]
    numeric = [c for c in feats if c not in TEXT]
    train_all = net[net.source == "train_full"]
    codes = {}
    for c in TEXT:
        counts = train_all[c].dropna().value_counts()
        order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
        codes[c] = {k: i for i, (k, _) in enumerate(order)}
    kept = net[net.source.isin(["train_full", "test_full"])].dropna(subset=numeric).copy()
    kept["label"] = np.where(kept["class"] == "normal", 0.0, 1.0)
    for c in TEXT:
        size = len(codes[c])
        kept[c] = [float(codes[c].get(v, size)) if isinstance(v, str) else float(size) for v in kept[c]]
    train = kept[kept.source == "train_full"]
    for c in feats:
        s = train[c].std(ddof=1)
        kept[c] = kept[c] / s if (s == s and s != 0) else 0.0
    return kept, feats


def _chi(frame, col):
    ct = pd.crosstab(frame[col], frame["label"])
    n = ct.values.sum()
    e = ct.sum(1).values[:, None] * ct.sum(0).values[None, :] / n
    dof = (ct.shape[0] - 1) * (ct.shape[1] - 1)
    stat = float(((ct.values - e) ** 2 / e).sum()) if dof > 0 else 0.0
    return stat, dof


@pytest.fixture(scope="module")
def net(data_root):
    return pd.read_parquet(os.path.join(data_root, "sf0.01", "netconn.parquet"))


def test_flagship_matches_brute_force(spark, data_root, net):
    kept, feats = _prepared(net)
    train, test = kept[kept.source == "train_full"], kept[kept.source == "test_full"]
    ranked = []
    for i, c in enumerate(feats, 1):
        stat, dof = _chi(train, c)
        ranked.append((round(chi2_survival(stat, dof) if dof > 0 else 1.0, 6), -stat, i, c))
    top = [r[3] for r in sorted(sorted(ranked)[:4], key=lambda r: r[2])]
    joint = {}
    for lab in (0.0, 1.0):
        part = train[train.label == lab]
        s = part[top].sum().values
        joint[lab] = math.log((len(part) + 1) / (len(train) + 2)) + test[top].values @ np.log((s + 1) / (s.sum() + len(top)))
    pred = (joint[1.0] > joint[0.0]).astype(float)
    y = test["label"].values
    tp, fp = int(((pred == 1) & (y == 1)).sum()), int(((pred == 1) & (y == 0)).sum())
    fn, tn = int(((pred == 0) & (y == 1)).sum()), int(((pred == 0) & (y == 0)).sum())
    r = connections.attack_detection_bayes_top4(spark, os.path.join(data_root, "sf0.01")).collect()[0]
    assert (r["n_test"], r["tp"], r["fp"], r["fn"], r["tn"]) == (len(test), tp, fp, fn, tn)
    p, n = tp + fn, fp + tn
    # hard 0/1 scores: two thresholds, so the areas have a closed form
    assert r["auroc"] == pytest.approx(0.5 * (tp / p) * (fp / n) + (tp / p) * (1 - fp / n) + 0.5 * (1 - tp / p) * (1 - fp / n))
    assert r["accuracy"] == pytest.approx((tp + tn) / len(test))


def test_chi_square_scores_match_brute_force(spark, data_root, net):
    train = net[net.source == "train_full"].copy()
    train["label"] = np.where(train["class"] == "normal", 0.0, 1.0)
    got = {r["feature"]: r for r in connections.chi_square_scores(spark, os.path.join(data_root, "sf0.01")).collect()}
    for c in [c for c in net.columns if c not in META]:
        frame = train[train[c].notna()]
        stat, dof = _chi(frame, c)
        assert got[c]["rows"] == len(frame)
        assert got[c]["dof"] == dof
        assert got[c]["statistic"] == pytest.approx(stat, rel=1e-9, abs=1e-9)


def _top_features(train, feats, k):
    ranked = []
    for i, c in enumerate(feats, 1):
        stat, dof = _chi(train, c)
        ranked.append((round(chi2_survival(stat, dof) if dof > 0 else 1.0, 6), -stat, i, c))
    return [r[3] for r in sorted(sorted(ranked)[:k], key=lambda r: r[2])]


def test_top10_svm_matches_numpy_recurrence(spark, data_root, net):
    kept, feats = _prepared(net)
    train = kept[kept.source == "train_full"]
    top = _top_features(train, feats, 10)
    x = train[top].to_numpy(dtype=float)
    s = 2.0 * train["label"].to_numpy() - 1.0
    w = np.zeros(len(top))
    for t in range(1, 101):
        margin = np.zeros(len(x))
        for j in range(len(top)):
            margin = margin + x[:, j] * w[j]
        g = -((s * (s * margin < 1.0)) @ x) / len(x)
        new = w * (1 - 0.01 / math.sqrt(t)) - g / math.sqrt(t)
        done = t >= 2 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    got = {r["feature"]: r["weight"] for r in connections.kdd_svm_top10(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert list(got) == top
    assert [got[f] for f in top] == pytest.approx(w.tolist(), rel=1e-6, abs=1e-9)


def test_top10_logistic_matches_newton(spark, data_root, net):
    kept, feats = _prepared(net)
    train = kept[kept.source == "train_full"]
    top = _top_features(train, feats, 10)
    x = train[top].to_numpy(dtype=float)
    y = train["label"].to_numpy()
    w = np.zeros(len(top))
    for _ in range(60):
        p = 1 / (1 + np.exp(-(x @ w)))
        step = np.linalg.lstsq(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p), rcond=1e-12)[0]
        w = w + step
    gradient = x.T @ (y - 1 / (1 + np.exp(-(x @ w))))
    if np.max(np.abs(gradient)) > 1e-6 * len(x):
        pytest.skip("no finite maximiser on these rows")
    got = {r["feature"]: r["coefficient"] for r in connections.kdd_logistic_top10(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert [got[f] for f in top] == pytest.approx(w.tolist(), rel=1e-3, abs=1e-6)


def test_selected_features_are_nested_and_ranked(spark, data_root):
    rows = connections.selected_features_by_k(spark, os.path.join(data_root, "sf0.01")).collect()
    ranking = {
        (r["train_source"], r["rank"]): r["feature"]
        for r in connections.chi_square_top_k(spark, os.path.join(data_root, "sf0.01")).collect()
    }
    for source in ("train_full", "train_20pct"):
        by_k = {}
        for r in rows:
            if r["train_source"] == source:
                by_k.setdefault(r["k"], []).append((r["position"], r["feature"]))
        for k, chosen in by_k.items():
            assert len(chosen) == min(k, 41)
            assert {f for _, f in chosen} == {ranking[(source, i)] for i in range(1, min(k, 41) + 1)}
        assert all(set(by_k[k]) <= set(by_k[k + 2]) for k in range(4, 39, 2))


def _rows_by_id(rows):
    out = {}
    for r in rows:
        out.setdefault(r[0], []).append(r)
    return {k: sorted(v, key=str) for k, v in out.items()}


def test_feature_preparation_matches_brute_force(spark, data_root, net):
    kept, feats = _prepared(net)
    want = _rows_by_id(
        (int(cid), src == "train_full", float(lab), tuple(float(v) for v in vals))
        for cid, src, lab, vals in zip(kept.conn_id, kept.source, kept.label, kept[feats].to_numpy())
    )
    got = _rows_by_id(
        (r["conn_id"], r["is_train"], r["label"], tuple(r["features"]))
        for r in connections.feature_preparation(spark, os.path.join(data_root, "sf0.01")).collect()
    )
    assert got.keys() == want.keys()
    for cid, rows in want.items():
        for g, w in zip(got[cid], rows):
            assert g[:3] == w[:3]
            assert list(g[3]) == pytest.approx(list(w[3]), rel=1e-12, abs=1e-15)


def test_vector_assemble_codes(spark, data_root, net):
    got = connections.vector_assemble(spark, os.path.join(data_root, "sf0.01"))
    rows = got.collect()
    feats = [c for c in net.columns if c not in META]
    numeric = [c for c in feats if c not in TEXT]
    kept = net[net.source.isin(["train_full", "test_full"])].dropna(subset=numeric)
    assert len(rows) == len(kept)
    codes = {r["category"]: r["code"] for r in connections.category_index(spark, os.path.join(data_root, "sf0.01")).collect()
             if r["column"] == "service"}
    pos = feats.index("service")
    unseen = float(len(codes))
    by_id = {int(c): s for c, s in zip(kept.conn_id, kept.service)}
    for r in rows[:2000]:
        s = by_id[r["conn_id"]]
        assert r["features"][pos] == (float(codes[s]) if isinstance(s, str) and s in codes else unseen)
