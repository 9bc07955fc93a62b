"""Linear SVM, logistic regression and multinomial Naive Bayes on scalar feature columns.

Training data is a DataFrame with one double column per feature and a 0/1
label. Every fit is a sequence of distributed passes that return a vector of
sums (gradients, Hessian entries, per-class sums) whose length depends only on
the number of features; rows never leave the executors. Several models over
different feature subsets (for example the top k features for a range of k)
are advanced together, so one pass over the data serves all of them.

The SVM and logistic passes multiply matrices of packed rows (``blocks``) inside the
task and emit one partial vector per partition. Written as SQL
aggregates, a sweep over 19 feature counts needs hundreds of sum expressions
per pass whose literals change every step, and planning and compiling them
costs far more than the arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveline.functions.columns import dot
from sieveline.operators.blocks import Blocks, block_sums, held_blocks
from sieveline.sources.fit_ledger import FitLedger

def _ordered_dot(columns: np.ndarray, w: Sequence[float]) -> np.ndarray:
    """Each row's dot product with ``w``, summed feature by feature, in feature order; ``columns`` holds one feature a line."""
    out = np.zeros(columns.shape[1])
    for values, weight in zip(columns, w):
        out += values * weight
    return out


def _index(features: Sequence[str], all_features: Sequence[str]) -> np.ndarray:
    pos = {c: i for i, c in enumerate(all_features)}
    return np.asarray([pos[c] for c in features], dtype=np.int64)


def _union(feature_sets: Mapping[object, Sequence[str]]) -> list[str]:
    seen: dict[str, None] = {}
    for cols in feature_sets.values():
        for c in cols:
            seen.setdefault(c, None)
    return list(seen)


@dataclass(frozen=True)
class TrainingView:
    """How one model reads a training table that many models share.

    ``columns`` hold the values of its features, which ``scale`` multiplies. ``weight``
    names the column that tells how often a row counts for it: 0 for a held-out row, more
    than 1 for a row that stands for several equal ones.
    """

    columns: tuple[str, ...]
    scale: tuple[float, ...]
    weight: str


def distinct_rows(train: DataFrame, columns: Sequence[str], weight: str = "weight") -> DataFrame:
    """Each distinct row once, with the number of its copies; many passes then read fewer rows."""
    # sorted, so that sums add up in the same order each time
    return train.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias(weight)).sortWithinPartitions(*columns)


def weighted_views(feature_sets: Mapping[object, Sequence[str]], weight: str = "weight") -> dict[object, TrainingView]:
    """Views of models that read their features as they are, from ``distinct_rows``."""
    return {key: TrainingView(tuple(cols), (1.0,) * len(cols), weight) for key, cols in feature_sets.items()}


class SharedTable:
    """The columns of a training table that some models need, and where each finds its own."""

    def __init__(self, feature_sets: Mapping[object, Sequence[str]], views: Mapping[object, TrainingView] | None, label_col: str):
        read = {key: views[key].columns if views else tuple(cols) for key, cols in feature_sets.items()}
        self.values = _union(read)
        self.weights = list(dict.fromkeys(v.weight for v in views.values())) if views else []
        self.columns = [label_col, *self.values, *self.weights]
        self.place = {key: _index(cols, self.values) for key, cols in read.items()}
        self.scale = {key: np.asarray(views[key].scale) if views else np.ones(len(cols)) for key, cols in read.items()}
        self.weight = {key: self.weights.index(views[key].weight) if views else 0 for key in read}

    def rows(self, train: Blocks) -> dict[object, float]:
        """How many rows each model learns from."""
        first = 1 + len(self.values)
        sums = block_sums(train, self.columns, lambda x: np.append(x[:, first:].sum(0), len(x)), len(self.weights) + 1)
        return {key: float(sums[i]) for key, i in self.weight.items()}

    def matrix(self, weights: Mapping[object, Sequence[float]]) -> np.ndarray:
        """One column per model, with its weights at the places of the values that it reads."""
        out = np.zeros((len(self.values), len(weights)))
        for j, (key, w) in enumerate(weights.items()):
            out[self.place[key], j] = np.asarray(w) * self.scale[key]
        return out

    def split(self, keys: Sequence[object]) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray | float]]:
        """A function that parts a block into values, labels (a column) and, for each model, row weights."""
        first, which = 1 + len(self.values), [self.weight[key] for key in keys]
        return lambda x: (x[:, 1:first], x[:, :1], x[:, first:][:, which] if x.shape[1] > first else 1.0)


# ---------------------------------------------------------------------------
# Linear SVM: full-batch sub-gradient descent on the hinge loss with L2 penalty
# ---------------------------------------------------------------------------


@dataclass
class SvmFit:
    features: list[str]
    weights: list[float]
    trace: list[dict] = field(default_factory=list)


def fit_linear_svm(
    train: DataFrame | Blocks,
    feature_sets: Mapping[object, Sequence[str]],
    label_col: str = "label",
    max_steps: int = 100,
    reg: float = 0.01,
    step_size: float = 1.0,
    tol: float = 0.001,
    views: Mapping[object, TrainingView] | None = None,
    ledger: FitLedger | None = None,
) -> dict[object, SvmFit]:
    """Fit one SVM per feature set, all advanced in the same pass per step.

    With s = 2*label - 1 and w = 0, step t (1-based) computes
    g = mean(-s*x where s*(w.x) < 1, else 0) and w <- w*(1 - step*reg/sqrt(t)) - step*g/sqrt(t).
    From t = 2 a model stops once ||w_new - w|| < tol * max(||w_new||, 1).
    ``views`` tells for each model which columns and row weights it reads; by default all
    read the columns named as their features, and every row counts once. With a
    ``ledger`` a fit that was stopped goes on from the last step noted there.
    """
    fits = {key: SvmFit(list(cols), [0.0] * len(cols)) for key, cols in feature_sets.items()}
    active = [key for key, f in fits.items() if f.features]
    if not active:
        return fits
    table = SharedTable(feature_sets, views, label_col)
    with held_blocks(train, table.columns) as rows:
        _svm_steps(rows, fits, active, table, max_steps, reg, step_size, tol, ledger)
    return fits


def _svm_steps(train, fits, active, table, max_steps, reg, step_size, tol, ledger) -> None:
    n_rows, first, keys = table.rows(train), 1, list(fits)
    if noted := ledger and ledger.last():
        first, state = noted[0] + 1, noted[1]
        for key, weights, trace in zip(keys, state["weights"], state["traces"]):
            fits[key].weights, fits[key].trace = weights, trace
        active = [keys[i] for i in state["active"]]
    for t in range(first, max_steps + 1):
        if not active:
            break
        current, split = table.matrix({key: fits[key].weights for key in active}), table.split(active)

        def kernel(x, current=current, split=split):
            values, y, counts = split(x)
            s = 2.0 * y - 1.0
            push = np.where(s * (values @ current) < 1.0, -s, 0.0) * counts
            return (values.T @ push).ravel()

        sums = block_sums(train, table.columns, kernel, current.size).reshape(current.shape)
        scale = step_size / math.sqrt(t)
        still = []
        for j, key in enumerate(active):
            f = fits[key]
            w = np.asarray(f.weights)
            g = sums[table.place[key], j] * table.scale[key] / max(n_rows[key], 1.0)
            w_new = w * (1.0 - scale * reg) - scale * g
            delta = float(np.linalg.norm(w_new - w))
            norm = float(np.linalg.norm(w_new))
            stopped = t >= 2 and delta < tol * max(norm, 1.0)
            f.weights = [float(v) for v in w_new]
            f.trace.append({"step": t, "weight_norm": norm, "delta_norm": delta, "stopped": stopped})
            if not stopped:
                still.append(key)
        active = still
        if ledger:
            state = {"weights": [f.weights for f in fits.values()], "traces": [f.trace for f in fits.values()]}
            ledger.note(t, state | {"active": [keys.index(key) for key in active]}, not active or t == max_steps)


# ---------------------------------------------------------------------------
# Logistic regression without intercept or penalty: Newton's method
# ---------------------------------------------------------------------------


@dataclass
class LogisticFit:
    features: list[str]
    coefficients: list[float]
    iterations: int = 0
    converged: bool = False
    log_likelihood: float = float("nan")


def fit_logistic(
    train: DataFrame | Blocks,
    feature_sets: Mapping[object, Sequence[str]],
    label_col: str = "label",
    max_iter: int = 100,
    tol: float = 1e-10,
    views: Mapping[object, TrainingView] | None = None,
    ledger: FitLedger | None = None,
) -> dict[object, LogisticFit]:
    """Maximise sum(label*(w.x) - ln(1 + e^(w.x))) for each feature set.

    Each Newton iteration needs the log-likelihood, gradient and Hessian at the
    current weights: one distributed pass for all models still running. A step
    that lowers the likelihood is halved and re-evaluated. Singular Hessians
    (for example an all-zero feature) are solved in the least-squares sense,
    leaving such coefficients at 0. ``views`` and ``ledger`` are as in ``fit_linear_svm``.
    """
    fits = {key: LogisticFit(list(cols), [0.0] * len(cols)) for key, cols in feature_sets.items()}
    active = [key for key, f in fits.items() if f.features]
    if not active:
        return fits
    table = SharedTable(feature_sets, views, label_col)
    with held_blocks(train, table.columns) as rows:
        _newton_steps(rows, fits, active, table, max_iter, tol, ledger)
    return fits


def _newton_steps(train, fits, active, table, max_iter, tol, ledger) -> None:
    pending: dict[object, tuple] = {}
    n_rows, first, keys = table.rows(train), 1, list(fits)
    if noted := ledger and ledger.last():
        first, state = noted[0] + 1, noted[1]
        for key, found in zip(keys, state["fits"]):
            fits[key] = LogisticFit(fits[key].features, *found)
        pending = {keys[i]: (np.array(w), ll, np.array(d), length) for i, w, ll, d, length in state["pending"]}
        active = [keys[i] for i in state["active"]]
    for t in range(first, max_iter * 4 + 1):
        if not active:
            break
        current, split = table.matrix({key: fits[key].coefficients for key in active}), table.split(active)
        places = [table.place[key] for key in active]
        size = len(active) + current.size + sum(len(p) ** 2 for p in places)

        def kernel(x, current=current, split=split, places=places):
            values, y, counts = split(x)
            z = values @ current
            p = 1.0 / (1.0 + np.exp(-np.clip(z, -700.0, 700.0)))
            curved = p * (1.0 - p) * counts
            out = [((y * z - np.logaddexp(0.0, z)) * counts).sum(0), (values.T @ ((y - p) * counts)).ravel()]
            for j, place in enumerate(places):
                own = values[:, place]
                out.append((own.T @ (own * curved[:, j : j + 1])).ravel())
            return np.concatenate(out)

        sums = block_sums(train, table.columns, kernel, size)
        likelihoods, gradients = sums[: len(active)], sums[len(active) : len(active) + current.size].reshape(current.shape)
        off = len(active) + current.size
        still = []
        for j, key in enumerate(active):
            place, scale = table.place[key], table.scale[key]
            d = len(place)
            w, ll = np.asarray(fits[key].coefficients), likelihoods[j]
            g = gradients[place, j] * scale
            h = sums[off : off + d * d].reshape(d, d) * np.outer(scale, scale)
            off += d * d
            f = fits[key]
            if key in pending:
                base_w, base_ll, direction, length = pending.pop(key)
                worse = not (ll >= base_ll - 1e-12 * max(1.0, abs(base_ll)))
                if worse and length > 1e-8:
                    # the trial step lowered the likelihood: halve it and try again
                    length /= 2.0
                    f.coefficients = list(base_w + length * direction)
                    pending[key] = (base_w, base_ll, direction, length)
                    still.append(key)
                    continue
                if worse:
                    f.coefficients = list(base_w)
                    f.converged = True
                    continue
            previous = f.log_likelihood
            f.log_likelihood = float(ll)
            if ll > -1e-9 * max(n_rows[key], 1.0):
                # the classes are separated: no finite maximiser, the weights only grow
                continue
            if previous == previous and abs(ll - previous) <= 1e-13 * max(1.0, abs(ll)):
                # the objective no longer moves
                f.converged = True
                continue
            direction = np.linalg.lstsq(h, g, rcond=1e-12)[0]
            f.iterations += 1
            finite = bool(np.all(np.isfinite(direction)))
            change = float(np.max(np.abs(direction) / np.maximum(np.abs(w), 1.0))) if (d and finite) else 0.0
            if not finite or change < tol or f.iterations >= max_iter:
                f.converged = finite and change < tol
                if finite and change < 1e-3:
                    f.coefficients = list(w + direction)
                continue
            f.coefficients = list(w + direction)
            pending[key] = (w, ll, direction, 1.0)
            still.append(key)
        active = still
        if ledger:
            found = [[list(map(float, f.coefficients)), f.iterations, f.converged, f.log_likelihood] for f in fits.values()]
            trials = [[keys.index(key), w.tolist(), float(ll), d.tolist(), length] for key, (w, ll, d, length) in pending.items()]
            ledger.note(t, {"fits": found, "pending": trials, "active": [keys.index(key) for key in active]}, not active)


# ---------------------------------------------------------------------------
# Multinomial Naive Bayes with additive smoothing
# ---------------------------------------------------------------------------


@dataclass
class NaiveBayesSums:
    """Per-class row counts and feature sums; any feature subset's model derives from them."""

    counts: dict[float, float]
    sums: dict[float, dict[str, float]]

    def model(self, features: Sequence[str], smoothing: float = 1.0) -> "NaiveBayesModel":
        labels = sorted(self.counts)
        n = sum(self.counts.values())
        n_labels = len(labels)
        d = len(features)
        prior = {}
        theta = {}
        for c in labels:
            prior[c] = math.log((self.counts[c] + smoothing) / (n + n_labels * smoothing))
            total = sum(self.sums[c][j] for j in features)
            theta[c] = [math.log((self.sums[c][j] + smoothing) / (total + d * smoothing)) for j in features]
        return NaiveBayesModel(list(features), labels, prior, theta)


def naive_bayes_sums(train: DataFrame, features: Sequence[str], label_col: str = "label") -> NaiveBayesSums:
    """One grouped pass: rows and per-feature sums for each label (one row per class)."""
    neg = F.lit(False)
    for c in features:
        neg = neg | (F.col(c) < 0)
    rows = (
        train.groupBy(label_col)
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.max(F.when(neg, 1).otherwise(0)).alias("__neg"),
            *[F.sum(c).alias(c) for c in features],
        )
        .collect()
    )
    if any(r["__neg"] for r in rows):
        raise ValueError("Naive Bayes needs non-negative feature values")
    counts = {0.0: 0.0, 1.0: 0.0}
    sums = {0.0: {c: 0.0 for c in features}, 1.0: {c: 0.0 for c in features}}
    for r in rows:
        lab = float(r[label_col])
        counts[lab] = float(r["__n"])
        sums[lab] = {c: float(r[c] or 0.0) for c in features}
    return NaiveBayesSums(counts, sums)


@dataclass
class NaiveBayesModel:
    features: list[str]
    labels: list[float]
    prior_log: dict[float, float]
    theta_log: dict[float, list[float]]

    def joint(self, label: float) -> Column:
        return F.lit(self.prior_log[label]) + dot(self.features, self.theta_log[label])

    def _guard(self, value: Column) -> Column:
        # a negative feature value is an error, as in fitting
        neg = F.lit(False)
        for c in self.features:
            neg = neg | (F.col(c) < 0)
        return F.when(neg, F.raise_error(F.lit("Naive Bayes needs non-negative feature values")).cast("double")).otherwise(value)

    def prediction(self) -> Column:
        """1.0 when the class-1 joint log-probability is strictly larger, else 0.0."""
        return self._guard(F.when(self.joint(1.0) > self.joint(0.0), F.lit(1.0)).otherwise(F.lit(0.0)))

    def posterior(self) -> Column:
        """e^a1 / (e^a0 + e^a1), computed as a logistic of the difference."""
        return self._guard(F.lit(1.0) / (F.lit(1.0) + F.exp(self.joint(0.0) - self.joint(1.0))))


def svm_margin(fit: SvmFit) -> Column:
    return dot(fit.features, fit.weights)


def logistic_probability(fit: LogisticFit) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-dot(fit.features, fit.coefficients)))


# ---------------------------------------------------------------------------
# Scoring many fitted models in one pass
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class ScoreSpec:
    """One fitted model to apply: a linear margin, a logistic probability or Naive Bayes.

    ``kind`` is 'margin', 'probability', 'bayes_class' or 'bayes_posterior';
    ``params`` holds the weights, or (prior_0, theta_0, prior_1, theta_1) for
    Naive Bayes.
    """

    model: str
    k: int
    kind: str
    features: tuple[str, ...]
    params: tuple


def svm_spec(model: str, k: int, fit: SvmFit) -> ScoreSpec:
    return ScoreSpec(model, k, "margin", tuple(fit.features), tuple(fit.weights))


def logistic_spec(model: str, k: int, fit: LogisticFit) -> ScoreSpec:
    return ScoreSpec(model, k, "probability", tuple(fit.features), tuple(fit.coefficients))


def bayes_spec(model: str, k: int, nb: "NaiveBayesModel", posterior: bool = False) -> ScoreSpec:
    params = (nb.prior_log[0.0], tuple(nb.theta_log[0.0]), nb.prior_log[1.0], tuple(nb.theta_log[1.0]))
    return ScoreSpec(model, k, "bayes_posterior" if posterior else "bayes_class", tuple(nb.features), params)


SCORED_SCHEMA = "model string, k int, label double, score double, prediction double"


def scoring_columns(specs: Sequence[ScoreSpec]) -> list[str]:
    """Every feature that a spec reads."""
    return _union({i: s.features for i, s in enumerate(specs)})


def scored_batches(
    batches: Iterator[pa.RecordBatch], specs: Sequence[ScoreSpec], columns: Sequence[str]
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """(number of the spec, labels, scores, predictions) for each batch of a label and ``columns``, and each spec."""
    plan = [(s, _index(s.features, columns)) for s in specs]
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        label, *values = batch.columns
        x = np.array([v.to_numpy(zero_copy_only=False) for v in values]).reshape(len(columns), n)
        for i, (spec, idx) in enumerate(plan):
            xk = x[idx]
            if spec.kind == "margin":
                score = _ordered_dot(xk, spec.params)
                pred = (score > 0).astype(float)
            elif spec.kind == "probability":
                z = _ordered_dot(xk, spec.params)
                score = 1.0 / (1.0 + np.exp(-np.clip(z, -700.0, 700.0)))
                pred = (score > 0.5).astype(float)
            else:
                if np.any(xk < 0):
                    raise ValueError("Naive Bayes needs non-negative feature values")
                p0, t0, p1, t1 = spec.params
                a0 = p0 + _ordered_dot(xk, t0)
                a1 = p1 + _ordered_dot(xk, t1)
                pred = (a1 > a0).astype(float)
                if spec.kind == "bayes_class":
                    score = pred
                else:
                    score = 1.0 / (1.0 + np.exp(np.clip(a0 - a1, -700.0, 700.0)))
            yield i, label, score, pred


def score_many(df: DataFrame, specs: Sequence[ScoreSpec], label_col: str = "label") -> DataFrame:
    """(model, k, label, score, prediction) for every row of ``df`` and every spec.

    All specs are evaluated per Arrow batch with NumPy in one pass over the
    rows. Hard predictions: margin > 0, probability > 0.5, and for Naive Bayes
    the class with the larger joint log-probability (ties to 0). A negative
    feature value given to Naive Bayes is an error.
    """
    specs = list(specs)
    columns = scoring_columns(specs)

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, label, score, pred in scored_batches(batches, specs, columns):
            n = len(label)
            # a score that is no number is null
            scored = [pa.repeat(specs[i].model, n), pa.repeat(pa.scalar(specs[i].k, pa.int32()), n), label]
            scored += [pa.array(score, from_pandas=True), pa.array(pred)]
            yield pa.RecordBatch.from_arrays(scored, names=["model", "k", "label", "score", "prediction"])

    return df.select(*[F.col(c).cast("double").alias(c) for c in (label_col, *columns)]).mapInArrow(per_partition, SCORED_SCHEMA)
