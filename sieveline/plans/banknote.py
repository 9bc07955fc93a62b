"""Jobs over the banknote readings (the ``banknote_readings`` table).

Readings are split 60/40 by a keyed hash of ``reading_id`` with seed 11, so a
reading and its copies always land on the same side whatever the partitioning.
Models take the min-max scaled features fitted on the train side, with test
values clipped to [0, 1].
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline.functions.columns import all_not_null, keyed_is_train
from sieveline.operators.blocks import block_sums, held_blocks
from sieveline.operators.features import (
    fit_minmax,
    fit_std,
    l1_normalized,
    linf_normalized,
    minmax_by,
    scale_by,
)
from sieveline.operators.metrics import binned_roc_area, confusion_counts, curve_areas, curve_points
from sieveline.operators.models import (
    fit_linear_svm,
    fit_logistic,
    logistic_probability,
    naive_bayes_sums,
    score_many,
    svm_margin,
    svm_spec,
)
from sieveline.operators.solvers import fit_best_svm
from sieveline.plans.prepare import (
    BANKNOTE_FEATURES,
    SPLIT_SEED,
    TRAIN_FRACTION,
    PreparedSet,
    banknote_rows,
    prepare_banknotes,
)
from sieveline.session import read_table

FEATURES = list(BANKNOTE_FEATURES)
SVM_PENALTY = 0.01


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "banknote_readings")


# --- splits ------------------------------------------------------------------


def seeded_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its keyed 60/40 train flag."""
    r = load_readings(spark, data_dir)
    return r.select("reading_id", keyed_is_train("reading_id", SPLIT_SEED, TRAIN_FRACTION).alias("is_train"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading, train with probability 0.6 from a seeded uniform draw per row."""
    r = load_readings(spark, data_dir)
    return r.select("reading_id", (F.rand(SPLIT_SEED) < F.lit(TRAIN_FRACTION)).alias("is_train"))


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per side and class of the keyed split."""
    r = load_readings(spark, data_dir)
    side = keyed_is_train("reading_id", SPLIT_SEED, TRAIN_FRACTION).alias("is_train")
    return r.groupBy(side, "class").agg(F.count(F.lit(1)).alias("rows"))


# --- scaling and normalising -------------------------------------------------------


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features divided by their train sample standard deviation, without centring."""
    rows = banknote_rows(load_readings(spark, data_dir))
    std = fit_std(rows.where(F.col("is_train")), FEATURES)
    return rows.select("reading_id", "is_train", *scale_by(FEATURES, std))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features rescaled by the train minimum and maximum; test values not clipped."""
    rows = banknote_rows(load_readings(spark, data_dir))
    ranges = fit_minmax(rows.where(F.col("is_train")), FEATURES)
    return rows.select("reading_id", "is_train", *minmax_by(FEATURES, ranges))


def l1_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading divided by the L1 norm of its four features."""
    r = load_readings(spark, data_dir).where(all_not_null(FEATURES))
    return r.select("reading_id", *l1_normalized(FEATURES))


def linf_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading divided by its largest absolute feature value."""
    r = load_readings(spark, data_dir).where(all_not_null(FEATURES))
    return r.select("reading_id", *linf_normalized(FEATURES))


def l1_then_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1-normalised readings, then divided by the train standard deviation of the normalised values."""
    rows = banknote_rows(load_readings(spark, data_dir))
    normed = rows.select("reading_id", "is_train", *l1_normalized(FEATURES))
    std = fit_std(normed.where(F.col("is_train")), FEATURES)
    return normed.select("reading_id", "is_train", *scale_by(FEATURES, std))


# --- prepared vectors and models ---------------------------------------------------


def prepared(spark: SparkSession, data_dir: str) -> PreparedSet:
    return prepare_banknotes(load_readings(spark, data_dir), clip_test=True)


def labeled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, side, label and the scaled four-feature vector, as the models take them."""
    return prepared(spark, data_dir).vectors()


def _weights(spark, feats, values, name):
    rows = [(f, i, float(v)) for i, (f, v) in enumerate(zip(feats, values), start=1)]
    return spark.createDataFrame(rows, f"feature string, position int, {name} double")


def _svm(spark, data_dir):
    prep = prepared(spark, data_dir)
    fit = fit_linear_svm(prep.train(), {"all": FEATURES})["all"]
    return prep, fit


def _logistic(spark, data_dir):
    prep = prepared(spark, data_dir)
    fit = fit_logistic(prep.train(), {"all": FEATURES})["all"]
    return prep, fit


def _bayes(spark, data_dir):
    prep = prepared(spark, data_dir)
    model = naive_bayes_sums(prep.train(), FEATURES).model(FEATURES)
    return prep, model


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """SVM weights after at most 100 full-batch steps (hinge loss, L2 penalty 0.01, no intercept)."""
    _, fit = _svm(spark, data_dir)
    return _weights(spark, fit.features, fit.weights, "weight")


def svm_training_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight norm, change and stop flag of every SVM step taken."""
    _, fit = _svm(spark, data_dir)
    rows = [(t["step"], t["weight_norm"], t["delta_norm"], bool(t["stopped"])) for t in fit.trace]
    return spark.createDataFrame(rows, "step int, weight_norm double, delta_norm double, stopped boolean")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients maximising the logistic log-likelihood (no intercept, no penalty)."""
    _, fit = _logistic(spark, data_dir)
    return _weights(spark, fit.features, fit.coefficients, "coefficient")


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial Naive Bayes with smoothing 1: log priors and per-feature log-probabilities."""
    _, model = _bayes(spark, data_dir)
    rows = [
        (float(c), f, j + 1, model.prior_log[c], model.theta_log[c][j])
        for c in model.labels
        for j, f in enumerate(model.features)
    ]
    return spark.createDataFrame(rows, "label double, feature string, position int, prior_log double, theta_log double")


def svm_margin_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the SVM margin and hard class (margin > 0)."""
    prep, fit = _svm(spark, data_dir)
    m = svm_margin(fit)
    return prep.test().select("reading_id", "label", m.alias("margin"), F.when(m > 0, 1.0).otherwise(0.0).alias("prediction"))


def logistic_probability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the logistic probability of class 1 and hard class (> 0.5)."""
    prep, fit = _logistic(spark, data_dir)
    p = logistic_probability(fit)
    return prep.test().select(
        "reading_id", "label", p.alias("probability"), F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction")
    )


def bayes_hard_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the Naive Bayes hard class."""
    prep, model = _bayes(spark, data_dir)
    return prep.test().select("reading_id", "label", model.prediction().alias("prediction"))


def bayes_posterior_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the Naive Bayes posterior probability of class 1."""
    prep, model = _bayes(spark, data_dir)
    return prep.test().select("reading_id", "label", model.posterior().alias("posterior"))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test rows whose Naive Bayes class equals the label."""
    pred = bayes_hard_predictions(spark, data_dir)
    hit = F.when(F.col("prediction") == F.col("label"), 1).otherwise(0)
    counts = pred.agg(F.count(F.lit(1)).alias("n_test"), F.sum(hit).cast("bigint").alias("correct"))
    correct = F.coalesce(F.col("correct"), F.lit(0)).cast("bigint")
    return counts.select(
        "n_test",
        correct.alias("correct"),
        F.when(F.col("n_test") > 0, correct / F.col("n_test")).alias("accuracy"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, fn, tn of the SVM, logistic and Naive Bayes models on the test rows."""
    prep = prepared(spark, data_dir)
    train = prep.train().persist(StorageLevel.MEMORY_AND_DISK)
    svm = fit_linear_svm(train, {"all": FEATURES})["all"]
    logit = fit_logistic(train, {"all": FEATURES})["all"]
    nb = naive_bayes_sums(train, FEATURES).model(FEATURES)
    train.unpersist()
    m, p = svm_margin(svm), logistic_probability(logit)
    preds = F.array(
        F.struct(F.lit("svm").alias("model"), F.when(m > 0, 1.0).otherwise(0.0).alias("prediction")),
        F.struct(F.lit("logistic").alias("model"), F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction")),
        F.struct(F.lit("bayes").alias("model"), nb.prediction().alias("prediction")),
    )
    long = prep.test().select("label", F.explode(preds).alias("s")).select("s.model", "label", "s.prediction")
    return confusion_counts(long, ["model"])


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row scored by all three fitted models, one row per (reading, model).

    Scores are the SVM margin, the logistic probability and the Naive Bayes
    class; predictions use margin > 0, probability > 0.5 and the class.
    """
    prep = prepared(spark, data_dir)
    train = prep.train().persist(StorageLevel.MEMORY_AND_DISK)
    svm = fit_linear_svm(train, {"all": FEATURES})["all"]
    logit = fit_logistic(train, {"all": FEATURES})["all"]
    nb = naive_bayes_sums(train, FEATURES).model(FEATURES)
    train.unpersist()
    m, p = svm_margin(svm), logistic_probability(logit)
    c = nb.prediction()
    models = F.array(
        F.struct(F.lit("svm").alias("model"), m.alias("score"), F.when(m > 0, 1.0).otherwise(0.0).alias("prediction")),
        F.struct(F.lit("logistic").alias("model"), p.alias("score"), F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction")),
        F.struct(F.lit("bayes").alias("model"), c.alias("score"), c.alias("prediction")),
    )
    return prep.test().select("reading_id", "label", F.explode(models).alias("s")).select(
        "reading_id", "s.model", "label", "s.score", "s.prediction"
    )


def svm_optimum_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far from its optimum does the SVM stop after its fixed steps, and does that cost accuracy of ranking?

    One row per fit (``steps`` and ``optimum``): passes over the train rows, the penalised
    hinge loss that both minimise, and the ROC area on the test rows.
    """
    prep, names = prepared(spark, data_dir), {0: "steps", 1: "optimum"}
    with held_blocks(prep.train(), ["label", *FEATURES]) as blocks:
        fits = {0: fit_linear_svm(blocks, {0: FEATURES})[0], 1: fit_best_svm(blocks, {1: FEATURES})[1]}
        weights = np.array([f.weights for f in fits.values()]).T

        def losses(x: np.ndarray) -> np.ndarray:
            short = 1.0 - (2.0 * x[:, :1] - 1.0) * (x[:, 1:] @ weights)
            return np.append(np.maximum(short, 0.0).sum(0), len(x))

        sums = block_sums(blocks, ["label", *FEATURES], losses, 3)
    objective = sums[:2] / max(sums[2], 1.0) + SVM_PENALTY / 2 * (weights**2).sum(0)
    areas = curve_areas(score_many(prep.test(), [svm_spec(names[i], i, f) for i, f in fits.items()]), ["model"])
    rows = [(names[i], f.trace[-1]["step"], float(objective[i])) for i, f in fits.items()]
    return spark.createDataFrame(rows, "model string, passes int, objective double").join(areas.select("model", "auroc"), "model", "left")


# --- curves of raw features used as scores ----------------------------------------------


def _feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_readings(spark, data_dir)
    return r.select(
        F.col("class").cast("double").alias("label"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("score")) for f in FEATURES])).alias("s"),
    ).select("s.feature", "s.score", "label").where(F.col("score").isNotNull())


def _every_feature(areas: DataFrame, area: str) -> DataFrame:
    """One row per feature; one without any value has no negative rows, so its area is 1."""
    names = areas.sparkSession.createDataFrame([(f,) for f in FEATURES], "feature string")
    return names.join(areas, "feature", "left").select("feature", F.coalesce(area, F.lit(1.0)).alias(area))


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of each raw feature used as a score for the forged class."""
    return _every_feature(curve_areas(_feature_scores(spark, data_dir), ["feature"]), "auroc")


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trapezoid PR area of each raw feature used as a score."""
    return _every_feature(curve_areas(_feature_scores(spark, data_dir), ["feature"]), "aupr")


def binned_roc_auc(spark: SparkSession, data_dir: str, max_points: int = 1000) -> DataFrame:
    """ROC area of each raw feature from a curve down-sampled to at most 1000 points."""
    return _every_feature(binned_roc_area(_feature_scores(spark, data_dir), ["feature"], max_points), "auroc")


def _low_variance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_readings(spark, data_dir).where(F.col("variance").isNotNull())
    return r.select((-F.col("variance")).alias("score"), F.col("class").cast("double").alias("label"))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points (one per distinct score) of the rule 'low variance means forged'."""
    pts = curve_points(_low_variance_scores(spark, data_dir))
    return pts.select("threshold", "tp", "fp", "tpr", "fpr")


def pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points of the low-variance rule."""
    return curve_points(_low_variance_scores(spark, data_dir)).select("threshold", "recall", "precision")


def f_measure_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 at every distinct threshold of the low-variance rule."""
    return curve_points(_low_variance_scores(spark, data_dir)).select("threshold", "f1")


# --- reference SQL (DuckDB, tables as views under their names) --------------------------
# Independent statements of what some of the jobs above return, used by the tests.

_KEYED_TRAIN = "(('0x' || substr(md5('11:' || reading_id), 1, 8))::BIGINT < 0.6 * 4294967296)"

SEEDED_SPLIT_SQL = f"""
SELECT reading_id, {_KEYED_TRAIN} AS is_train FROM banknote_readings
"""

SPLIT_BALANCE_SQL = f"""
SELECT {_KEYED_TRAIN} AS is_train, class, count(*) AS rows FROM banknote_readings GROUP BY 1, 2
"""

_KEPT = f"""
kept AS (
  SELECT reading_id, {_KEYED_TRAIN} AS is_train, class AS label, variance, skewness, curtosis, entropy
  FROM banknote_readings
  WHERE variance IS NOT NULL AND skewness IS NOT NULL AND curtosis IS NOT NULL AND entropy IS NOT NULL)
"""

STANDARD_SCALE_SQL = f"""
WITH {_KEPT},
s AS (SELECT stddev_samp(variance) AS v, stddev_samp(skewness) AS s, stddev_samp(curtosis) AS c,
             stddev_samp(entropy) AS e FROM kept WHERE is_train)
SELECT reading_id, is_train,
       CASE WHEN coalesce(s.v, 0) = 0 THEN 0.0 ELSE variance / s.v END AS variance,
       CASE WHEN coalesce(s.s, 0) = 0 THEN 0.0 ELSE skewness / s.s END AS skewness,
       CASE WHEN coalesce(s.c, 0) = 0 THEN 0.0 ELSE curtosis / s.c END AS curtosis,
       CASE WHEN coalesce(s.e, 0) = 0 THEN 0.0 ELSE entropy / s.e END AS entropy
FROM kept, s
"""

MINMAX_SCALE_SQL = f"""
WITH {_KEPT},
m AS (SELECT min(variance) AS v0, max(variance) AS v1, min(skewness) AS s0, max(skewness) AS s1,
             min(curtosis) AS c0, max(curtosis) AS c1, min(entropy) AS e0, max(entropy) AS e1
      FROM kept WHERE is_train)
SELECT reading_id, is_train,
       CASE WHEN v1 = v0 THEN 0.5 ELSE (variance - v0) / (v1 - v0) END AS variance,
       CASE WHEN s1 = s0 THEN 0.5 ELSE (skewness - s0) / (s1 - s0) END AS skewness,
       CASE WHEN c1 = c0 THEN 0.5 ELSE (curtosis - c0) / (c1 - c0) END AS curtosis,
       CASE WHEN e1 = e0 THEN 0.5 ELSE (entropy - e0) / (e1 - e0) END AS entropy
FROM kept, m
"""

L1_NORMALIZE_SQL = f"""
WITH {_KEPT},
n AS (SELECT *, abs(variance) + abs(skewness) + abs(curtosis) + abs(entropy) AS norm FROM kept)
SELECT reading_id,
       CASE WHEN norm = 0 THEN 0.0 ELSE variance / norm END AS variance,
       CASE WHEN norm = 0 THEN 0.0 ELSE skewness / norm END AS skewness,
       CASE WHEN norm = 0 THEN 0.0 ELSE curtosis / norm END AS curtosis,
       CASE WHEN norm = 0 THEN 0.0 ELSE entropy / norm END AS entropy
FROM n
"""

LINF_NORMALIZE_SQL = f"""
WITH {_KEPT},
n AS (SELECT *, greatest(abs(variance), abs(skewness), abs(curtosis), abs(entropy)) AS norm FROM kept)
SELECT reading_id,
       CASE WHEN norm = 0 THEN 0.0 ELSE variance / norm END AS variance,
       CASE WHEN norm = 0 THEN 0.0 ELSE skewness / norm END AS skewness,
       CASE WHEN norm = 0 THEN 0.0 ELSE curtosis / norm END AS curtosis,
       CASE WHEN norm = 0 THEN 0.0 ELSE entropy / norm END AS entropy
FROM n
"""

L1_THEN_STANDARD_SCALE_SQL = f"""
WITH {_KEPT},
n AS (SELECT *, abs(variance) + abs(skewness) + abs(curtosis) + abs(entropy) AS norm FROM kept),
l1 AS (
  SELECT reading_id, is_train,
         CASE WHEN norm = 0 THEN 0.0 ELSE variance / norm END AS variance,
         CASE WHEN norm = 0 THEN 0.0 ELSE skewness / norm END AS skewness,
         CASE WHEN norm = 0 THEN 0.0 ELSE curtosis / norm END AS curtosis,
         CASE WHEN norm = 0 THEN 0.0 ELSE entropy / norm END AS entropy
  FROM n),
s AS (SELECT stddev_samp(variance) AS v, stddev_samp(skewness) AS s, stddev_samp(curtosis) AS c,
             stddev_samp(entropy) AS e FROM l1 WHERE is_train)
SELECT reading_id, is_train,
       CASE WHEN coalesce(s.v, 0) = 0 THEN 0.0 ELSE variance / s.v END AS variance,
       CASE WHEN coalesce(s.s, 0) = 0 THEN 0.0 ELSE skewness / s.s END AS skewness,
       CASE WHEN coalesce(s.c, 0) = 0 THEN 0.0 ELSE curtosis / s.c END AS curtosis,
       CASE WHEN coalesce(s.e, 0) = 0 THEN 0.0 ELSE entropy / s.e END AS entropy
FROM l1, s
"""

_SCORES = """
scores AS (
  SELECT 'variance' AS feature, variance AS score, class AS y FROM banknote_readings WHERE variance IS NOT NULL
  UNION ALL SELECT 'skewness', skewness, class FROM banknote_readings WHERE skewness IS NOT NULL
  UNION ALL SELECT 'curtosis', curtosis, class FROM banknote_readings WHERE curtosis IS NOT NULL
  UNION ALL SELECT 'entropy', entropy, class FROM banknote_readings WHERE entropy IS NOT NULL),
d AS (SELECT feature, score, sum(y) AS pos, count(*) - sum(y) AS neg FROM scores GROUP BY 1, 2),
c AS (
  SELECT feature, score, pos, neg,
         sum(pos) OVER (PARTITION BY feature ORDER BY score DESC) AS tp,
         sum(neg) OVER (PARTITION BY feature ORDER BY score DESC) AS fp,
         sum(pos) OVER (PARTITION BY feature) AS p,
         sum(neg) OVER (PARTITION BY feature) AS n
  FROM d)
"""

AREA_UNDER_ROC_SQL = f"""
WITH {_SCORES}
SELECT feature,
       CASE WHEN max(n) = 0 THEN 1.0 WHEN max(p) = 0 THEN 0.0
            ELSE sum(neg / n * (tp + tp - pos) / (2.0 * p)) END AS auroc
FROM c GROUP BY feature
"""

AREA_UNDER_PR_SQL = f"""
WITH {_SCORES},
t AS (
  SELECT *, tp / (tp + fp) AS prec,
         CASE WHEN tp - pos + fp - neg > 0 THEN (tp - pos) / (tp - pos + fp - neg) ELSE tp / (tp + fp) END AS prev
  FROM c)
SELECT feature,
       CASE WHEN max(n) = 0 THEN 1.0 WHEN max(p) = 0 THEN 0.0
            ELSE sum(pos / p * (prec + prev) / 2.0) END AS aupr
FROM t GROUP BY feature
"""

_LOW_VARIANCE = """
d AS (SELECT -variance AS threshold, sum(class) AS pos, count(*) - sum(class) AS neg
      FROM banknote_readings WHERE variance IS NOT NULL GROUP BY 1),
c AS (
  SELECT threshold,
         sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp,
         sum(pos) OVER () AS p, sum(neg) OVER () AS n
  FROM d)
"""

ROC_CURVE_POINTS_SQL = f"""
WITH {_LOW_VARIANCE}
SELECT threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
       CASE WHEN p > 0 THEN tp / p END AS tpr, CASE WHEN n > 0 THEN fp / n END AS fpr
FROM c
"""

PR_CURVE_POINTS_SQL = f"""
WITH {_LOW_VARIANCE}
SELECT threshold, CASE WHEN p > 0 THEN tp / p END AS recall, tp / (tp + fp) AS precision FROM c
"""

F_MEASURE_BY_THRESHOLD_SQL = f"""
WITH {_LOW_VARIANCE},
pr AS (SELECT threshold, p, tp / (tp + fp) AS pr, CASE WHEN p > 0 THEN tp / p END AS re FROM c)
SELECT threshold, CASE WHEN p > 0 AND pr + re > 0 THEN 2 * pr * re / (pr + re) ELSE 0.0 END AS f1 FROM pr
"""

_SCALED = f"""
{_KEPT},
m AS (SELECT min(variance) AS v0, max(variance) AS v1, min(skewness) AS s0, max(skewness) AS s1,
             min(curtosis) AS c0, max(curtosis) AS c1, min(entropy) AS e0, max(entropy) AS e1
      FROM kept WHERE is_train),
r AS (
  SELECT reading_id, is_train, label,
         CASE WHEN v1 = v0 THEN 0.5 ELSE (variance - v0) / (v1 - v0) END AS x1,
         CASE WHEN s1 = s0 THEN 0.5 ELSE (skewness - s0) / (s1 - s0) END AS x2,
         CASE WHEN c1 = c0 THEN 0.5 ELSE (curtosis - c0) / (c1 - c0) END AS x3,
         CASE WHEN e1 = e0 THEN 0.5 ELSE (entropy - e0) / (e1 - e0) END AS x4
  FROM kept, m),
scaled AS (
  SELECT reading_id, is_train, label,
         CASE WHEN is_train THEN x1 ELSE least(greatest(x1, 0.0), 1.0) END AS x1,
         CASE WHEN is_train THEN x2 ELSE least(greatest(x2, 0.0), 1.0) END AS x2,
         CASE WHEN is_train THEN x3 ELSE least(greatest(x3, 0.0), 1.0) END AS x3,
         CASE WHEN is_train THEN x4 ELSE least(greatest(x4, 0.0), 1.0) END AS x4
  FROM r),
sums AS (
  SELECT label, count(*) AS n_c, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3, sum(x4) AS s4
  FROM scaled WHERE is_train GROUP BY label),
model AS (
  SELECT label, ln((n_c + 1) / ((SELECT count(*) FROM scaled WHERE is_train) + 2)) AS prior_log,
         ln((s1 + 1) / (s1 + s2 + s3 + s4 + 4)) AS t1, ln((s2 + 1) / (s1 + s2 + s3 + s4 + 4)) AS t2,
         ln((s3 + 1) / (s1 + s2 + s3 + s4 + 4)) AS t3, ln((s4 + 1) / (s1 + s2 + s3 + s4 + 4)) AS t4
  FROM sums)
"""

LABELED_VECTORS_SQL = f"""
WITH {_SCALED}
SELECT reading_id, is_train, label, [x1, x2, x3, x4] AS features FROM scaled
"""

NAIVE_BAYES_SQL = f"""
WITH {_SCALED}
SELECT label, 'variance' AS feature, 1 AS position, prior_log, t1 AS theta_log FROM model
UNION ALL SELECT label, 'skewness', 2, prior_log, t2 FROM model
UNION ALL SELECT label, 'curtosis', 3, prior_log, t3 FROM model
UNION ALL SELECT label, 'entropy', 4, prior_log, t4 FROM model
"""

_JOINT = f"""
WITH {_SCALED},
joint AS (
  SELECT s.reading_id, s.label,
         m0.prior_log + m0.t1 * x1 + m0.t2 * x2 + m0.t3 * x3 + m0.t4 * x4 AS a0,
         m1.prior_log + m1.t1 * x1 + m1.t2 * x2 + m1.t3 * x3 + m1.t4 * x4 AS a1
  FROM scaled s, model m0, model m1
  WHERE NOT s.is_train AND m0.label = 0 AND m1.label = 1)
"""

BAYES_HARD_PREDICTIONS_SQL = f"""
{_JOINT}
SELECT reading_id, label, CASE WHEN a1 > a0 THEN 1.0 ELSE 0.0 END AS prediction FROM joint
"""

BAYES_POSTERIOR_SCORES_SQL = f"""
{_JOINT}
SELECT reading_id, label, 1.0 / (1.0 + exp(a0 - a1)) AS posterior FROM joint
"""

ACCURACY_SQL = f"""
{_JOINT}
SELECT count(*) AS n_test,
       count(*) FILTER (WHERE (CASE WHEN a1 > a0 THEN 1.0 ELSE 0.0 END) = label) AS correct,
       count(*) FILTER (WHERE (CASE WHEN a1 > a0 THEN 1.0 ELSE 0.0 END) = label) / count(*) AS accuracy
FROM joint
"""
