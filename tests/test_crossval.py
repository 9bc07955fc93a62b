"""Cross-validated choice of the feature count against separate fits per fold."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sieveline.plans.crossval import choose_feature_count, fit_views, held_out_areas
from sieveline.plans.experiment import sweep
from sieveline.plans.prepare import prepare_connections

FEATURES = ["service", "count", "rate", "zero", "noise"]
SCHEMA = "row_id long, fold int, class string, label double, service string, count double, rate double, zero double, noise double"


def records(seed, n=240):
    """Made-up connection records with a repeated part and a service that one fold lacks."""
    rng = random.Random(seed)
    for i in range(n):
        attack = rng.random() < 0.5
        service = "rare" if i % 3 == 1 and rng.random() < 0.2 else rng.choice(["http", "ftp", "dns"][attack:])
        values = (float(rng.randint(0, 3) + 2 * attack), rng.randint(0, 4) / 4 + attack * 0.3, 0.0, float(rng.randint(0, 2)))
        yield i, i % 3, "probe" if attack else "normal", float(attack), service, *values


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(list(records(1)), SCHEMA).cache()


def test_folds_equal_separate_fits(train):
    fits = fit_views(train, FEATURES, [2, 4])
    got = {(r["model"], r["k"]): r["auroc"] for r in held_out_areas(train, fits).where("fold = 1").collect()}
    alone = prepare_connections(train, F.col("fold") != 1, F.col("fold") == 1, "row_id", features=FEATURES)
    want = {(r["model"], r["k"]): r["auroc"] for r in sweep(alone, [2, 4]).collect()}
    assert len(want) == 6 and got == pytest.approx(want, abs=1e-9)


def test_test_rows_never_influence_the_choice(spark, train):
    results = []
    for seed in (2, 3):
        test = spark.createDataFrame(list(records(seed, 60)), SCHEMA)
        results.append({r["k"]: r.asDict() for r in choose_feature_count(train, test, FEATURES, [1, 3]).collect()})
    for k in (1, 3):
        for model in ("svm", "logistic", "bayes"):
            first, second = (r[k] for r in results)
            assert first[f"{model}_cv_auroc"] == second[f"{model}_cv_auroc"]
            assert (first[f"{model}_test_auroc"] is None) == (second[f"{model}_test_auroc"] is None)
            best = max((1, 3), key=lambda j: (round(results[0][j][f"{model}_cv_auroc"], 9), -j))
            assert (first[f"{model}_test_auroc"] is not None) == (k == best)
