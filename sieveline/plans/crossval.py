"""Choose the number of features by cross-validation on the train file alone.

Each fold is held out once: category codes, scaling, ranking and models are fitted on the
others and scored on it. All of these fits, and the final one on every train row, read one
table in the same passes: counts and moments are kept per fold and added up for each view
of the data, and the models of all views and feature counts take their steps together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline.functions.columns import keyed_hash32, positive_label
from sieveline.operators.blocks import held_blocks
from sieveline.operators.chisquare import chi_square_from_cells, contingency_cells, select_top_k, with_p_values
from sieveline.operators.features import CategoryCodes, category_counts
from sieveline.operators.metrics import curve_areas
from sieveline.operators.models import (
    NaiveBayesSums,
    ScoreSpec,
    TrainingView,
    bayes_spec,
    distinct_rows,
    fit_linear_svm,
    fit_logistic,
    logistic_spec,
    score_many,
    svm_spec,
)
from sieveline.plans.experiment import MODELS
from sieveline.plans.files import DEFAULT_KS, connection_layout, quarantine_lines, results_store
from sieveline.plans.prepare import SPLIT_SEED, text_features
from sieveline.session import fresh_dir, read_table
from sieveline.sources.lines import parse_lines, well_formed

FOLDS = 3
EVERY = "all"  # the view that holds out nothing


@dataclass
class ViewFit:
    """What was learned without one fold (or from every row): codes, scaling, and models per k."""

    codes: CategoryCodes
    scale: dict[str, float]
    specs: dict[tuple[str, int], ScoreSpec]

    def prepared(self, rows: DataFrame) -> DataFrame:
        """Coded and scaled rows, as the models take them."""
        coded = self.codes.apply(rows) if self.codes.sizes else rows
        return coded.select("label", *[(F.col(c) * F.lit(s)).alias(c) for c, s in self.scale.items()])


def _views(folds: int) -> list[str]:
    return [*map(str, range(folds)), EVERY]


def _learns(view: str) -> Column:
    """Whether the view learns from a row of this fold."""
    return F.col("fold").cast("string") != F.lit(view)


def _combined(parts: Sequence[tuple[float, float, float]]) -> float | None:
    """Sample standard deviation of the union of groups given by count, mean and population variance."""
    n = sum(p[0] for p in parts)
    if n < 2:
        return None
    mean = sum(p[0] * p[1] for p in parts) / n
    return math.sqrt(sum(c * (v + (m - mean) ** 2) for c, m, v in parts) / (n - 1))


def _rankings(rows: DataFrame, features: Sequence[str], views: Sequence[str]) -> dict[str, list[dict]]:
    """Chi-square scores per view, from one table of cells that are counted per fold."""
    # a missing text is a category too, as its code will be
    text = text_features(rows, features)
    filled = rows.select("label", "fold", *[F.coalesce(c, F.lit("\0")).alias(c) if c in text else c for c in features])
    cells = contingency_cells(filled, features, by=["fold"])
    shared = cells.withColumn("view", F.explode(F.filter(F.array(*map(F.lit, views)), lambda v: v != F.col("fold").cast("string"))))
    order = F.array_position(F.array(*map(F.lit, views)), F.col("view")) - 1
    named = shared.groupBy(
        (order * len(features) + F.col("position")).cast("int").alias("position"), F.concat_ws("@", "feature", "view").alias("feature"), "num", "txt"
    ).agg(F.sum("o0").alias("o0"), F.sum("o1").alias("o1"))
    names = [f"{f}@{v}" for v in views for f in features]
    scores = with_p_values(chi_square_from_cells(named), names)
    split = [(*s["feature"].rsplit("@", 1), s) for s in scores]
    return {v: [s | {"feature": f} for f, view, s in split if view == v] for v in views}


def fit_views(train: DataFrame, features: Sequence[str], ks: Sequence[int], folds: int = FOLDS) -> dict[str, ViewFit]:
    """Fit every model for each k without each fold, and on all rows of ``train`` (label, fold, features)."""
    features, views = list(features), _views(folds)
    text = text_features(train, features)
    counts = category_counts(train, text, by=["fold"]).persist(StorageLevel.MEMORY_AND_DISK)
    codes = {}
    for view in views:
        added = counts.where(_learns(view)).groupBy("column", "category").agg(F.sum("rows").alias("rows"))
        codes[view] = CategoryCodes.from_counts(added, text)

    # text features have a coded column for each view, numbers are the same for all
    column = {(c, v): f"{c}__{v}" if c in text else c for c in features for v in views}
    coded = train
    for view in views if text else []:
        coded = coded.withColumns({column[c, view]: F.col(c) for c in text})
        coded = codes[view].for_copies(lambda c, view=view: column[c, view]).apply(coded)
    read = list(dict.fromkeys(column.values()))
    table = distinct_rows(coded, ["label", "fold", *read])
    table = table.withColumns({f"in__{v}": F.when(_learns(v), F.col("weight")).otherwise(0.0) for v in views}).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranked = _rankings(train, features, views)
        sets = {(v, k): tuple(select_top_k(ranked[v], k)) for v in views for k in ks}

        w = F.col("weight")
        sums = table.groupBy("fold", "label").agg(
            F.sum(w).alias("n"), *[F.sum(w * F.col(c)).alias(f"s_{c}") for c in read], *[F.sum(w * F.col(c) * F.col(c)).alias(f"q_{c}") for c in read]
        ).collect()
        scale, bayes = {}, {}
        for view in views:
            own = [r for r in sums if str(r["fold"]) != view]
            scale[view] = {}
            for c in features:
                name = column[c, view]
                parts = [(r["n"], r[f"s_{name}"] / r["n"], max(r[f"q_{name}"] / r["n"] - (r[f"s_{name}"] / r["n"]) ** 2, 0.0)) for r in own]
                deviation = _combined(parts)
                scale[view][c] = 1.0 / deviation if deviation else 0.0
            by_label = {y: [r for r in own if r["label"] == y] for y in (0.0, 1.0)}
            bayes[view] = NaiveBayesSums(
                {y: sum(r["n"] for r in rows) for y, rows in by_label.items()},
                {y: {c: sum(r[f"s_{column[c, view]}"] for r in rows) * scale[view][c] for c in features} for y, rows in by_label.items()},
            )

        distinct = {(v, s): list(s) for (v, _), s in sets.items()}
        reads = {(v, s): TrainingView(tuple(column[c, v] for c in s), tuple(scale[v][c] for c in s), f"in__{v}") for v, s in distinct}
        with held_blocks(table, ["label", *read, *[f"in__{v}" for v in views]]) as blocks:
            svm, logistic = fit_linear_svm(blocks, distinct, views=reads), fit_logistic(blocks, distinct, views=reads)
    finally:
        table.unpersist()
        counts.unpersist()
    fits = {}
    for view in views:
        specs = {}
        for k in ks:
            s = sets[view, k]
            specs["svm", k] = svm_spec("svm", k, svm[view, s])
            specs["logistic", k] = logistic_spec("logistic", k, logistic[view, s])
            specs["bayes", k] = bayes_spec("bayes", k, bayes[view].model(s))
        fits[view] = ViewFit(codes[view], scale[view], specs)
    return fits


def held_out_areas(train: DataFrame, fits: dict[str, ViewFit]) -> DataFrame:
    """ROC area per fold, model and k on the rows that the models did not learn from."""
    scored = [
        score_many(fit.prepared(train.where(~_learns(view))), list(fit.specs.values())).withColumn("fold", F.lit(view))
        for view, fit in fits.items()
        if view != EVERY
    ]
    return curve_areas(reduce(DataFrame.unionByName, scored), ["fold", "model", "k"]).select("fold", "model", "k", "auroc")


def choose_feature_count(train: DataFrame, test: DataFrame, features: Sequence[str], ks: Sequence[int], folds: int = FOLDS) -> DataFrame:
    """One row per k: each model's mean area over the folds, and its area on ``test`` at the k with the largest mean.

    Means are compared to 9 decimals and ties go to the smallest k. ``test`` is read only
    by the three chosen models.
    """
    spark, ks = train.sparkSession, sorted(set(ks))
    fits = fit_views(train, features, ks, folds)
    # models times k values
    means = {(r["model"], r["k"]): r["mean"] for r in held_out_areas(train, fits).groupBy("model", "k").agg(F.avg("auroc").alias("mean")).collect()}
    chosen = {m: max(ks, key=lambda k: (round(means.get((m, k), 0.0), 9), -k)) for m in MODELS}
    last = fits[EVERY]
    scored = score_many(last.prepared(test), [last.specs[m, k] for m, k in chosen.items()])
    reached = {(r["model"], r["k"]): r["auroc"] for r in curve_areas(scored, ["model", "k"]).collect()}
    rows = [(k, *[means.get((m, k)) for m in MODELS], *[reached.get((m, k)) for m in MODELS]) for k in ks]
    names = [f"{m}_{part}_auroc double" for part in ("cv", "test") for m in MODELS]
    return spark.createDataFrame(rows, ", ".join(["k int", *names]))


def cross_validated_feature_count(spark: SparkSession, data_dir: str, ks: Sequence[int] = DEFAULT_KS) -> DataFrame:
    """How many features should each model use, judged on the train file, and how well does it then do on the test file?

    A line's fold is a keyed hash of its text, so repeated lines are never on both sides.
    """
    layout, store = connection_layout(spark, data_dir), results_store(spark, data_dir)
    lines = read_table(spark, data_dir, "netconn_lines").where(F.col("source").isin("train_full", "test_full"))
    quarantine_lines(store, lines, layout, "cross_validation")
    dealt = lines.withColumn("fold", (keyed_hash32("line", SPLIT_SEED) % FOLDS).cast("int"))
    landed = fresh_dir(f"{store.root}/parsed/cross_validation")
    parse_lines(well_formed(dealt, layout), layout, ("source", "fold")).write.parquet(landed)
    rows = spark.read.parquet(landed).select("source", "fold", positive_label("class").alias("label"), *layout.features)
    source = F.col("source")
    return choose_feature_count(rows.where(source == "train_full"), rows.where(source == "test_full"), layout.features, ks)
