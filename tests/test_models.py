"""Model fits against closed forms, fixed recurrences and a NumPy Newton solver."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from sieveline.operators import models
from sieveline.operators.blocks import block_sums
from sieveline.operators.models import (
    TrainingView,
    bayes_spec,
    distinct_rows,
    fit_linear_svm,
    fit_logistic,
    naive_bayes_sums,
    score_many,
)

from sieveline.sources.fit_ledger import FitLedger


def _frame(spark, xs, ys):
    cols = [f"f{j}" for j in range(len(xs[0]))]
    rows = [tuple(map(float, x)) + (float(y),) for x, y in zip(xs, ys)]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", label double"), cols


def test_svm_recurrence_golden(spark):
    df, cols = _frame(spark, [[2, 0], [3, 1], [0, 2], [1, 3]], [1, 1, 0, 0])
    fit = fit_linear_svm(df, {"m": cols})["m"]
    a = 0.8385291954371556
    assert fit.weights == pytest.approx([a, -a], rel=1e-12)
    assert len(fit.trace) == 100 and not any(t["stopped"] for t in fit.trace)


def test_svm_early_stop(spark):
    df, cols = _frame(spark, [[0.001, 0], [0, 0.001]], [1, 0])
    fit = fit_linear_svm(df, {"m": cols})["m"]
    a = 0.0008500178566873411
    assert fit.weights == pytest.approx([a, -a], rel=1e-12)
    assert [t["step"] for t in fit.trace] == [1, 2] and fit.trace[-1]["stopped"]


def test_svm_several_feature_sets_in_one_pass(spark):
    df, cols = _frame(spark, [[2, 0, 1], [3, 1, 0], [0, 2, 1], [1, 3, 0]], [1, 1, 0, 0])
    both = fit_linear_svm(df, {"two": cols[:2], "three": cols})
    alone = fit_linear_svm(df, {"two": cols[:2]})
    assert both["two"].weights == pytest.approx(alone["two"].weights, rel=1e-12)


def _newton(x, y, iters=50):
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(x @ w)))
        g = x.T @ (y - p)
        h = x.T @ (x * (p * (1 - p))[:, None])
        w = w + np.linalg.solve(h, g)
    return w


def test_logistic_matches_numpy_newton(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3)) + 0.5
    y = (rng.random(400) < 1 / (1 + np.exp(-(x @ np.array([1.0, -2.0, 0.5]))))).astype(float)
    df, cols = _frame(spark, x.tolist(), y.tolist())
    fit = fit_logistic(df, {"m": cols})["m"]
    assert fit.coefficients == pytest.approx(_newton(x, y).tolist(), rel=1e-6)


def test_naive_bayes_closed_form_and_prediction(spark):
    xs = [[1, 0, 2], [0, 3, 1], [2, 1, 0], [0, 0, 4]]
    ys = [1, 0, 1, 0]
    df, cols = _frame(spark, xs, ys)
    model = naive_bayes_sums(df, cols).model(cols[:2])
    assert model.prior_log[1.0] == pytest.approx(math.log(3 / 6))
    assert model.theta_log[1.0] == pytest.approx([math.log(4 / 6), math.log(2 / 6)])
    assert model.theta_log[0.0] == pytest.approx([math.log(1 / 5), math.log(4 / 5)])
    scored = score_many(df, [bayes_spec("bayes", 2, model)]).collect()
    for r, x in zip(scored, xs):
        a0 = model.prior_log[0.0] + sum(t * v for t, v in zip(model.theta_log[0.0], x[:2]))
        a1 = model.prior_log[1.0] + sum(t * v for t, v in zip(model.theta_log[1.0], x[:2]))
        assert r["prediction"] == (1.0 if a1 > a0 else 0.0)


def test_naive_bayes_rejects_negative_values(spark):
    df, cols = _frame(spark, [[1, -1], [0, 2]], [1, 0])
    with pytest.raises(ValueError):
        naive_bayes_sums(df, cols)


def test_views_share_a_table(spark):
    """Models that read scaled columns and weighted rows equal models fitted on their own rows."""
    rng = np.random.default_rng(7)
    x = rng.integers(0, 4, (300, 3)).astype(float)
    y = (rng.random(300) < 1 / (1 + np.exp(1.5 - x[:, 0]))).astype(float)
    fold = np.arange(300) % 3
    rows = [(*map(float, (*a, b, f != 0)),) for a, b, f in zip(x, y, fold)]
    table = spark.createDataFrame(rows, "a double, b double, c double, label double, in_0 double")
    compact = distinct_rows(table, ["a", "b", "c", "label", "in_0"], "n").withColumn("in_0", F.col("in_0") * F.col("n"))
    assert compact.count() < 200
    sets = {"part": ["p", "q"], "all": ["p", "q"]}
    views = {"part": TrainingView(("a", "c"), (0.5, 2.0), "in_0"), "all": TrainingView(("a", "c"), (1.0, 1.0), "n")}
    for fit, weights in ((fit_linear_svm, "weights"), (fit_logistic, "coefficients")):
        shared = fit(compact, sets, views=views)
        part, _ = _frame(spark, (x[fold != 0][:, [0, 2]] * [0.5, 2.0]).tolist(), y[fold != 0])
        every, cols = _frame(spark, x[:, [0, 2]].tolist(), y)
        assert getattr(shared["part"], weights) == pytest.approx(getattr(fit(part, {"m": cols})["m"], weights), rel=1e-9)
        assert getattr(shared["all"], weights) == pytest.approx(getattr(fit(every, {"m": cols})["m"], weights), rel=1e-9)


@pytest.mark.parametrize("fit, steps, weights", [(fit_linear_svm, "max_steps", "weights"), (fit_logistic, "max_iter", "coefficients")])
def test_stopped_fit_goes_on(spark, tmp_path, monkeypatch, fit, steps, weights):
    """A fit that stops after a few passes ends with the weights of an undisturbed one."""
    rng = np.random.default_rng(9)
    x = rng.normal(size=(200, 2))
    df, cols = _frame(spark, x.tolist(), (rng.random(200) < 1 / (1 + np.exp(-x[:, 0]))).astype(float))
    sets = {"one": cols[:1], "two": cols}
    whole = fit(df, sets, **{steps: 12})
    ledger, passes = FitLedger(spark, str(tmp_path / "fit"), every=2), []

    def stops_later(*args):
        passes.append(1)
        if len(passes) == 5:
            raise RuntimeError("stopped")
        return block_sums(*args)

    monkeypatch.setattr(models, "block_sums", stops_later)
    with pytest.raises(RuntimeError):
        fit(df, sets, ledger=ledger, **{steps: 12})
    assert ledger.last()[0] == 2
    again = fit(df, sets, ledger=ledger, **{steps: 12})
    assert all(getattr(again[key], weights) == getattr(whole[key], weights) for key in sets)
    done = len(passes)
    assert getattr(fit(df, sets, ledger=ledger, **{steps: 12})["two"], weights) == getattr(whole["two"], weights)
    assert len(passes) == done + 1  # only the rows are counted
