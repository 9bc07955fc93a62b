"""Quasi-Newton fits against Newton's method and against dual coordinate ascent."""

from __future__ import annotations

import numpy as np
import pytest

from sieveline.operators.models import fit_logistic
from sieveline.operators.solvers import fit_best_svm, fit_wide_logistic, minimise


def rows(n=300, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [1.0, 20.0, 0.3] + [0.5, 0.0, 1.0]
    y = (rng.random(n) < 1 / (1 + np.exp(-(x @ np.array([1.0, -0.1, 0.5]))))).astype(float)
    return x, y


def test_minimise_reaches_the_lowest_point():
    """A curved valley: its lowest point is (1, 1)."""

    def losses(points):
        found = {}
        for key, (a, b) in points.items():
            slope = np.array([-2 * (1 - a) - 400 * a * (b - a * a), 200 * (b - a * a)])
            found[key] = (1 - a) ** 2 + 100 * (b - a * a) ** 2, slope
        return found

    search = minimise(losses, {"valley": 2})["valley"]
    assert search.converged and search.point == pytest.approx([1, 1], abs=1e-6) and search.passes < 100


def test_wide_logistic_equals_newton(spark):
    x, y = rows()
    train = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, label double")
    sets = {3: ["a", "b", "c"], 1: ["b"]}
    newton, found = fit_logistic(train, sets), fit_wide_logistic(train, sets)
    for key in sets:
        assert found[key].converged and found[key].coefficients == pytest.approx(newton[key].coefficients, rel=1e-5)


def objective(w, x, s, reg):
    return np.maximum(0, 1 - s * (x @ w)).mean() + reg / 2 * (w @ w)


def test_best_svm_reaches_the_optimum(spark):
    x, y = rows(80)
    s, reg = 2 * y - 1, 0.1
    share, w, norms = np.zeros(len(x)), np.zeros(3), (x * x).sum(1)
    for _ in range(3000):
        for i in range(len(x)):
            new = min(1.0, max(0.0, share[i] + (1 - s[i] * (x[i] @ w)) * reg * len(x) / norms[i]))
            w, share[i] = w + (new - share[i]) * s[i] * x[i] / (reg * len(x)), new
    lowest = share.mean() - reg / 2 * (w @ w)  # no weights do better than this
    train = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, label double")
    found = fit_best_svm(train, {1: ["a", "b", "c"]}, reg=reg)[1]
    assert lowest - 1e-9 <= objective(np.array(found.weights), x, s, reg) <= lowest + 1e-3
