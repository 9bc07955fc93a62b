"""Linear models fitted to their optimum by a limited-memory quasi-Newton method.

A step needs the loss and its slope only, so the sums of a pass grow with the number of
features and not with its square. All models of a call take their trial steps in the same
passes, each with a line search and a memory of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from sieveline.operators.blocks import Blocks, block_sums, held_blocks
from sieveline.operators.models import LogisticFit, SharedTable, SvmFit, TrainingView

MEMORY = 10  # steps whose slopes shape the next direction
SMOOTHING = 1e-3  # the rounded hinge lies at most this times ln 2 above the sharp one


@dataclass
class Search:
    """One minimisation: where it stands, its direction, and the bracket of its line search."""

    point: np.ndarray
    value: float = math.inf
    slope: np.ndarray | None = None
    direction: np.ndarray | None = None
    length: float = 0.0
    low: float = 0.0
    high: float = math.inf
    steps: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    passes: int = 0
    converged: bool = False

    def trial(self) -> np.ndarray:
        return self.point if self.direction is None else self.point + self.length * self.direction

    def take(self, value: float, slope: np.ndarray, tol: float) -> bool:
        """Use the loss and slope at the trial point; False when the search is over."""
        self.passes += 1
        at = self.trial()
        if self.direction is not None:
            descent = float(self.slope @ self.direction)
            if not value <= self.value + 1e-4 * self.length * descent:
                self.high = self.length
            elif float(slope @ self.direction) < 0.9 * descent:
                self.low = self.length
            else:
                self.steps = [*self.steps, (at - self.point, slope - self.slope)][-MEMORY:]
                self.low = self.high = 0.0
            if self.high:
                self.length = 2 * self.low if math.isinf(self.high) else (self.low + self.high) / 2
                # no room left between the bounds: rounding hides any further descent
                self.converged = self.high - self.low < 1e-12 * max(self.high, 1e-300) or self.length < 1e-18
                return not self.converged
        self.point, self.value, self.slope = at, value, slope
        if np.abs(slope).max(initial=0.0) <= tol:
            self.converged = True
            return False
        self.direction, self.low, self.high = -self._curved(slope), 0.0, math.inf
        self.length = 1.0 if self.steps else 1.0 / max(1.0, float(np.linalg.norm(slope)))
        return True

    def _curved(self, slope: np.ndarray) -> np.ndarray:
        """The slope times the inverse curvature that the remembered steps suggest."""
        useful = [(s, y, 1.0 / (s @ y)) for s, y in self.steps if s @ y > 0]
        out, shares = slope.copy(), []
        for s, y, r in reversed(useful):
            shares.append(r * (s @ out))
            out = out - shares[-1] * y
        if useful:
            s, y, r = useful[-1]
            out = out / (r * (y @ y))
        for (s, y, r), share in zip(useful, reversed(shares)):
            out = out + (share - r * (y @ out)) * s
        return out


def minimise(
    losses: Callable[[dict[object, np.ndarray]], dict[object, tuple[float, np.ndarray]]],
    sizes: Mapping[object, int],
    max_passes: int = 500,
    tol: float = 1e-8,
) -> dict[object, Search]:
    """Minimise several losses from zero; ``losses`` gives each one's value and slope at its point in one pass."""
    searches = {key: Search(np.zeros(n)) for key, n in sizes.items()}
    active = list(searches)
    for _ in range(max_passes):
        if not active:
            break
        found = losses({key: searches[key].trial() for key in active})
        active = [key for key in active if searches[key].take(*found[key], tol)]
    return searches


def _fit(
    train: DataFrame | Blocks,
    feature_sets: Mapping[object, Sequence[str]],
    views: Mapping[object, TrainingView] | None,
    label_col: str,
    loss: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    penalty: float,
    **limits: float,
) -> dict[object, Search]:
    """Minimise the mean of ``loss(margins, labels)`` (values and slopes) plus penalty/2 * |w|^2."""
    table = SharedTable(feature_sets, views, label_col)
    with held_blocks(train, table.columns) as blocks:
        n_rows = table.rows(blocks)

        def losses(points: dict[object, np.ndarray]) -> dict[object, tuple[float, np.ndarray]]:
            keys, current = list(points), table.matrix(points)
            split = table.split(keys)

            def kernel(x: np.ndarray) -> np.ndarray:
                values, y, counts = split(x)
                value, slope = loss(values @ current, y)
                return np.append((value * counts).sum(0), values.T @ (slope * counts))

            sums = block_sums(blocks, table.columns, kernel, len(keys) + current.size)
            slopes = sums[len(keys) :].reshape(current.shape)
            out = {}
            for j, key in enumerate(keys):
                n, w = max(n_rows[key], 1.0), points[key]
                slope = slopes[table.place[key], j] * table.scale[key] / n + penalty * w
                out[key] = float(sums[j] / n + penalty / 2 * (w @ w)), slope
            return out

        return minimise(losses, {key: len(cols) for key, cols in feature_sets.items()}, **limits)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -700.0, 700.0)))


def fit_wide_logistic(
    train: DataFrame | Blocks,
    feature_sets: Mapping[object, Sequence[str]],
    label_col: str = "label",
    views: Mapping[object, TrainingView] | None = None,
    **limits: float,
) -> dict[object, LogisticFit]:
    """The models of ``fit_logistic`` for feature sets too wide for its matrix of second derivatives.

    Their ``log_likelihood`` is the mean over the rows.
    """
    found = _fit(train, feature_sets, views, label_col, lambda z, y: (np.logaddexp(0.0, z) - y * z, _sigmoid(z) - y), 0.0, **limits)
    return {key: LogisticFit(list(feature_sets[key]), s.point.tolist(), s.passes, s.converged, -s.value) for key, s in found.items()}


def fit_best_svm(
    train: DataFrame | Blocks,
    feature_sets: Mapping[object, Sequence[str]],
    label_col: str = "label",
    reg: float = 0.01,
    views: Mapping[object, TrainingView] | None = None,
    smoothing: float = SMOOTHING,
    **limits: float,
) -> dict[object, SvmFit]:
    """Minimise mean(max(0, 1 - s*(w.x))) + reg/2 * |w|^2, where ``fit_linear_svm`` takes a fixed number of steps.

    The hinge is rounded at its edge, which raises the loss by at most ``smoothing`` * ln 2.
    """

    def hinge(z: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        s = 2.0 * y - 1.0
        short = (1.0 - s * z) / smoothing
        return smoothing * np.logaddexp(0.0, short), -s * _sigmoid(short)

    found = _fit(train, feature_sets, views, label_col, hinge, reg, **limits)
    return {
        key: SvmFit(list(feature_sets[key]), s.point.tolist(), [{"step": s.passes, "objective": s.value, "stopped": s.converged}])
        for key, s in found.items()
    }
