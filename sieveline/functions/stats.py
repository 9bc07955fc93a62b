"""Small numeric helpers applied to aggregated statistics.

They run on a handful of numbers per feature or per model (never per data row),
after Spark has reduced the data.
"""

from __future__ import annotations

import math
from decimal import Decimal

NORMAL_DOF = 1_000_000


def chi2_survival(statistic: float, dof: float) -> float:
    """Upper-tail probability of the chi-square distribution, P[X >= statistic].

    Uses the regularised incomplete gamma function Q(dof/2, statistic/2): a power
    series below the mean and a continued fraction above it. Beyond
    ``NORMAL_DOF``, where both take ever more terms, the cube root of the statistic
    is normal to more than six decimals. dof 0 or a zero statistic gives 1.
    """
    if dof is None or statistic is None:
        return None
    if dof <= 0 or statistic <= 0:
        return 1.0
    if dof > NORMAL_DOF:
        spread = 2.0 / (9.0 * dof)
        z = ((statistic / dof) ** (1.0 / 3.0) - (1.0 - spread)) / math.sqrt(spread)
        return 0.5 * math.erfc(z / math.sqrt(2.0))
    a = dof / 2.0
    x = statistic / 2.0
    if x < a + 1.0:
        # series for the lower regularised gamma P(a, x)
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(100_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        log_p = math.log(total) - x + a * math.log(x) - math.lgamma(a)
        p = math.exp(log_p)
        return min(1.0, max(0.0, 1.0 - p))
    # continued fraction for Q(a, x) (modified Lentz)
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 100_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < tiny:
            d = tiny
        c = b + an / c
        if abs(c) < tiny:
            c = tiny
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    log_q = math.log(h) - x + a * math.log(x) - math.lgamma(a)
    return min(1.0, max(0.0, math.exp(log_q)))


def shortest_decimal(value: float | None) -> str:
    """Shortest plain decimal text that reads back to the same double.

    Always has a digit after the point ("1.0", "0.25"); never uses an exponent.
    None and NaN are written as "NaN".
    """
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return "NaN"
    if math.isinf(value):
        return "Infinity" if value > 0 else "-Infinity"
    text = format(Decimal(repr(float(value))), "f")
    if "." not in text:
        text += ".0"
    return text
