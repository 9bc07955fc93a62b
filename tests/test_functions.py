"""Pure helpers: chi-square tail probabilities and decimal text."""

from __future__ import annotations

import math

import pytest

from sieveline.functions.stats import chi2_survival, shortest_decimal


@pytest.mark.parametrize(
    "statistic, dof, expected",
    [
        (3.0, 2, math.exp(-1.5)),  # two degrees of freedom: exp(-x/2)
        (3.841458820694124, 1, 0.05),
        (0.843782, 2, 0.655805),
        (18.269313, 29, 0.938599),
        (20.398743, 11, 0.040163),
    ],
)
def test_chi2_survival_known_values(statistic, dof, expected):
    assert chi2_survival(statistic, dof) == pytest.approx(expected, abs=1e-6)


def test_chi2_survival_edges():
    assert chi2_survival(0.0, 5) == 1.0
    assert chi2_survival(10.0, 0) == 1.0
    assert chi2_survival(1e6, 3) == 0.0
    # large dof around the mean: close to one half
    assert chi2_survival(40000.0, 40000) == pytest.approx(0.5, abs=0.01)


@pytest.mark.parametrize(
    "value, text",
    [(1.0, "1.0"), (0.25, "0.25"), (1e-05, "0.00001"), (1.5e20, "150000000000000000000.0"),
     (0.1 + 0.2, "0.30000000000000004"), (-3.0, "-3.0"), (None, "NaN"), (float("nan"), "NaN")],
)
def test_shortest_decimal(value, text):
    assert shortest_decimal(value) == text
    if value is not None and value == value:
        assert float(text) == value
