"""Feature-count sweep: rank once, train three models per k, evaluate on test.

For each k the k best chi-square features (kept in descriptor order) train a
linear SVM, a logistic regression and a Naive Bayes model; each is scored on
the test rows (margin, probability and hard class) and evaluated by exact ROC
and PR areas and accuracy. Work is shared across the sweep: the preparation
and the ranking are fitted once, the SVM steps and Newton iterations advance
every k in the same pass, and Naive Bayes for all k comes from one table of
per-class sums. All (model, k) scores are evaluated in one grouped pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from sieveline.operators.blocks import block_sums, held_blocks
from sieveline.operators.chisquare import chi_square_scores, select_top_k
from sieveline.operators.model_areas import model_areas
from sieveline.operators.models import (
    bayes_spec,
    distinct_rows,
    fit_linear_svm,
    fit_logistic,
    NaiveBayesSums,
    ScoreSpec,
    logistic_spec,
    naive_bayes_sums,
    svm_spec,
    weighted_views,
)
from sieveline.plans.prepare import PreparedSet
from sieveline.session import start_job
from sieveline.sources.fit_ledger import FitLedger

MODELS = ("svm", "logistic", "bayes")


def feature_sets(prepared: PreparedSet, ks: Sequence[int], with_chi: bool = True, train: DataFrame | None = None) -> dict[int, tuple[str, ...]]:
    """Selected features per k, in descriptor order (all features without ranking)."""
    if not with_chi:
        return {k: tuple(prepared.features) for k in ks}
    if prepared.scores is None:
        prepared.scores = chi_square_scores(train if train is not None else prepared.train(), prepared.features)
    return {k: tuple(select_top_k(prepared.scores, k)) for k in ks}


@dataclass
class SweepModels:
    """Feature sets per k and the models fitted on them (one fit per distinct set).

    ``rows`` and ``distinct_rows`` tell how far equal train rows shrank the fitting passes.
    """

    sets: dict[int, tuple[str, ...]]
    svm: dict
    logistic: dict
    bayes: NaiveBayesSums | None
    rows: int = 0
    distinct_rows: int = 0

    def specs(self, model: str, ks: Sequence[int]) -> list[ScoreSpec]:
        """How to score rows with one model for each k."""
        if model == "svm":
            return [svm_spec(model, k, self.svm[self.sets[k]]) for k in ks]
        if model == "logistic":
            return [logistic_spec(model, k, self.logistic[self.sets[k]]) for k in ks]
        return [bayes_spec(model, k, self.bayes.model(list(self.sets[k]))) for k in ks]


def fit_each_model(
    prepared: PreparedSet, wanted: Mapping[str, Sequence[int]], with_chi: bool = True, ledgers: Callable[[str], FitLedger] | None = None
) -> Iterator[tuple[str, SweepModels]]:
    """Rank once, then fit every model for its k values; each is handed over when it is ready, in the order of bayes, svm, logistic.

    All k of a model share its passes over the train rows, and the SVM and the logistic model
    are fitted at the same time. ``ledgers`` names the ledger in which a model's fit notes its steps.
    """
    every = list(dict.fromkeys(int(k) for ks in wanted.values() for k in ks))
    train = prepared.train().select("label", *prepared.features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = SweepModels(feature_sets(prepared, every, with_chi, train), {}, {}, None)
        if "bayes" in wanted:
            fitted.bayes = naive_bayes_sums(train, prepared.features)
        if {"svm", "logistic"}.isdisjoint(wanted):
            yield "bayes", fitted
            return
        compact = distinct_rows(train, ["label", *prepared.features])
        with held_blocks(compact, ["label", *prepared.features, "weight"]) as blocks, ThreadPoolExecutor(2) as pool:
            n = block_sums(blocks, ["weight"], lambda x: np.array([x.sum(), len(x)]), 2)
            fitted.rows, fitted.distinct_rows = int(n[0]), int(n[1])
            fits = {}
            for model, fit in (("svm", fit_linear_svm), ("logistic", fit_logistic)):
                if model in wanted:
                    own = {s: list(s) for s in dict.fromkeys(fitted.sets[k] for k in wanted[model])}
                    fits[model] = start_job(train.sparkSession, pool, fit, blocks, own, views=weighted_views(own), ledger=ledgers and ledgers(model))
            if "bayes" in wanted:
                yield "bayes", fitted
            for model, fit in fits.items():
                setattr(fitted, model, fit.result())
                yield model, fitted
    finally:
        train.unpersist()


def fit_sweep_models(
    prepared: PreparedSet, ks: Sequence[int], with_chi: bool = True, models: Sequence[str] = MODELS
) -> SweepModels:
    """Every model for every k."""
    fitted = None
    for _, fitted in fit_each_model(prepared, dict.fromkeys(models, ks), with_chi):
        pass
    return fitted


def sweep_by_model(
    prepared: PreparedSet, wanted: Mapping[str, Sequence[int]], with_chi: bool = True, ledgers: Callable[[str], FitLedger] | None = None
) -> Iterator[tuple[str, DataFrame]]:
    """Each model's rows (as in ``sweep``) as soon as it is fitted."""
    for model, fitted in fit_each_model(prepared, wanted, with_chi, ledgers):
        yield model, evaluate(prepared.test(), fitted.specs(model, wanted[model]))


def sweep(
    prepared: PreparedSet,
    ks: Sequence[int],
    with_chi: bool = True,
    models: Sequence[str] = MODELS,
) -> DataFrame:
    """One row per (model, k): auroc, aupr and accuracy on the test rows."""
    ks = list(dict.fromkeys(int(k) for k in ks))
    fitted = fit_sweep_models(prepared, ks, with_chi, models)
    return evaluate(prepared.test(), [spec for m in models for spec in fitted.specs(m, ks)])


def evaluate(test: DataFrame, specs: Sequence[ScoreSpec]) -> DataFrame:
    """Exact ROC/PR areas and accuracy of each model and k on the test rows."""
    return test.sparkSession.createDataFrame(model_areas(test, specs), "model string, k int, auroc double, aupr double, accuracy double")
