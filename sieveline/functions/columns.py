"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field counts as a number when it is an optional minus sign, digits and an
# optional decimal point followed by optional digits ("12", "0.25", "-3", "3.").
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]*)?\z"

# The only class value that is kept as "normal"; everything else is an attack.
NORMAL_CLASS = "normal"
ATTACK_CLASS = "attack"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(c: str | Column) -> Column:
    """True when the text is a plain decimal number (null for null input)."""
    return col_of(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: str | Column) -> Column:
    """Text to double; anything that is not a plain decimal number is null."""
    c = col_of(c)
    return F.when(is_decimal(c), c.try_cast("double"))


def binary_class(c: str | Column, keep: str = NORMAL_CLASS, other: str = ATTACK_CLASS) -> Column:
    """Exact-match binarisation: ``keep`` stays, anything else (null too) becomes ``other``."""
    c = col_of(c)
    return F.when(c == F.lit(keep), F.lit(keep)).otherwise(F.lit(other))


def positive_label(c: str | Column, negative: str = NORMAL_CLASS) -> Column:
    """1.0 unless the class is exactly ``negative`` (a null class counts as positive)."""
    c = col_of(c)
    return F.when(c == F.lit(negative), F.lit(0.0)).otherwise(F.lit(1.0))


def keyed_hash32(key: str | Column, seed: int) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') read as an unsigned 32-bit integer."""
    text = F.concat(F.lit(f"{seed}:"), col_of(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_is_train(key: str | Column, seed: int = 11, fraction: float = 0.6) -> Column:
    """Deterministic train flag: the row's keyed hash falls below ``fraction`` of 2^32.

    Copies of a key always land on the same side, and the result does not depend
    on how the data is partitioned.
    """
    return keyed_hash32(key, seed) < F.lit(fraction * 4294967296.0)


def dot(cols: Sequence[str | Column], weights: Sequence[float]) -> Column:
    """Linear combination ``sum(w_j * x_j)`` with the weights as literals."""
    terms = [col_of(c) * F.lit(float(w)) for c, w in zip(cols, weights)]
    if not terms:
        return F.lit(0.0)
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def null_safe_join_condition(left, right, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond
