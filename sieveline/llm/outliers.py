"""Quality rules with a robust multivariate outlier test per language and source.

The usual range of a group's statistic vectors is its minimum-covariance-determinant
estimate: starting from medians, the mean and covariance are refitted on the half of
the rows that lies nearest ("concentration steps"), so outliers don't widen the range.
A document is rejected when its Mahalanobis distance is far beyond the group's. All
steps are grouped sums over all rows; a group's matrix is inverted where the group is.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline.llm.statistics import statistics_table
from sieveline.session import checkpoint, read_table

LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent of the words
GROUP_ROWS = 200  # smaller groups are measured by their language's range, small languages by that of all rows
SPREAD = 64  # copies of each range, so that the rows of a large group meet theirs in many tasks
STEPS = 3
TAIL = 1e-6
FLOOR = 0.25  # least standard deviation of a transformed statistic
VECTOR = ("word_length", "symbols", "capitals", "marks", "breaks")


def base_failed() -> Column:
    """Too short, or too much of the text repeats itself."""
    return (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)


def _vector() -> dict[str, Column]:
    # the added words keep the ratios of short texts near those of long ones
    part = lambda a, b: F.log(F.lit(0.05) + F.col(a) / (F.col(b) + 20))
    return {
        "word_length": F.log1p(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))),
        "symbols": part("n_symbols", "n_words"),
        "capitals": part("n_upper", "n_letters"),
        "marks": part("n_exclaim", "n_words"),
        "breaks": part("n_lines", "n_words"),
    }


def chi_square_quantile(d: int, p: float) -> float:
    """Wilson and Hilferty's approximation."""
    return d * (1 - 2 / (9 * d) + NormalDist().inv_cdf(p) * (2 / (9 * d)) ** 0.5) ** 3


def _distance() -> Column:
    """Squared Mahalanobis distance from the group's centre."""
    gap = {v: F.col(v) - F.col("centre")[i] for i, v in enumerate(VECTOR)}
    terms = [gap[a] * gap[b] * F.col("inverse")[i * len(VECTOR) + j] for i, a in enumerate(VECTOR) for j, b in enumerate(VECTOR)]
    return sum(terms[1:], terms[0])


def _invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    d = len(VECTOR)
    for f in frames:
        inverse = []
        for n, s, outer in zip(f["n"], f["sums"], f["products"]):
            mean = np.asarray(s) / n
            cov = np.asarray(outer).reshape(d, d) / n - np.outer(mean, mean)
            inverse.append((mean.tolist(), np.linalg.inv(cov + FLOOR**2 * np.eye(d)).ravel().tolist()))
        yield pd.DataFrame({"grp": f["grp"], "centre": [m for m, _ in inverse], "inverse": [i for _, i in inverse]})


def _beside(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Each row with what ``groups`` says of its ``grp``; ``copy`` deals out a group's rows."""
    copies = groups.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.join(copies, ["grp", "copy"], how)


def _refit(rows: DataFrame) -> DataFrame:
    """Mean and inverse covariance per group, from sums over the given rows."""
    sums = F.array(*[F.sum(v) for v in VECTOR])
    products = F.array(*[F.sum(F.col(a) * F.col(b)) for a in VECTOR for b in VECTOR])
    moments = rows.groupBy("grp").agg(F.count("*").alias("n"), sums.alias("sums"), products.alias("products"))
    return moments.mapInPandas(_invert, "grp string, centre array<double>, inverse array<double>")


def fit_ranges(rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """Per group ``grp``: centre, inverse covariance and median squared distance of its nearest half.

    ``rows`` has grp, copy (0 to ``SPREAD`` - 1, any) and the vector.
    """
    d = len(VECTOR)
    spread = lambda v: F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 2000)
    quarters = rows.groupBy("grp").agg(*[spread(v).alias(v) for v in VECTOR])
    width = lambda v: F.pow(F.greatest((F.col(v)[2] - F.col(v)[0]) / 1.349, F.lit(FLOOR)), F.lit(-2.0))
    diagonal = [width(v) if i == j else F.lit(0.0) for i, v in enumerate(VECTOR) for j in range(d)]
    ranges = quarters.select("grp", F.array(*[F.col(v)[1] for v in VECTOR]).alias("centre"), F.array(*diagonal).alias("inverse"))
    for step in range(steps + 1):
        ranges = checkpoint(ranges)
        measured = _beside(rows, ranges).withColumn("distance", _distance())
        middle = measured.groupBy("grp").agg(F.percentile_approx("distance", F.lit(0.5), 2000).alias("middle"))
        if step == steps:
            return checkpoint(ranges.join(middle, "grp"))
        near = _beside(measured, middle).where("distance <= middle")
        ranges = _refit(near)
    raise AssertionError


def _groups(stats: DataFrame) -> DataFrame:
    """Per language and source: ``grp``, whose range measures its rows, and ``shapes``, the groups whose ranges they help to fit."""
    name = lambda *cols: F.to_json(F.array(*[F.col(c).cast("string") for c in cols]))
    sizes = stats.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n")).withColumn("language", name("lang"))
    languages = sizes.groupBy("language").agg(F.sum("n").alias("n_language"), F.min("n").alias("least"))
    smallest = languages.agg(F.min("n_language").alias("least_language"))
    large, large_language = F.col("n") >= GROUP_ROWS, F.col("n_language") >= GROUP_ROWS
    own, everywhere = name("lang", "source"), F.lit("[]")
    shapes = F.array(
        F.when(large, own),
        F.when(large_language & (F.col("least") < GROUP_ROWS), F.col("language")),
        F.when(F.col("least_language") < GROUP_ROWS, everywhere),
    )
    return sizes.join(languages, "language").crossJoin(smallest).select(
        "lang",
        "source",
        F.when(large, own).when(large_language, F.col("language")).otherwise(everywhere).alias("grp"),
        F.array_compact(shapes).alias("shapes"),
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_key, the counts, base_failed, distance and kept.

    ``distance`` is the squared Mahalanobis distance, scaled so that a group's median is
    that of a chi-square variable. Null language or source are groups of their own.
    A group of fewer than ``GROUP_ROWS`` passing rows is measured by the range of its
    whole language, and if that has as few, by the range of all languages together.
    Null texts have no words and fail the fixed rules.
    """
    stats = statistics_table(docs, ("doc_id", "lang", "source")).withColumn("base_failed", base_failed())
    grouped = _groups(stats)
    same = stats["lang"].eqNullSafe(grouped["lang"]) & stats["source"].eqNullSafe(grouped["source"])
    copy = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(SPREAD)).cast("int")
    rows = stats.join(grouped, same).select(stats["*"], "grp", "shapes").withColumns(_vector()).withColumn("copy", copy)
    ranges = fit_ranges(checkpoint(rows.where("not base_failed").select(F.explode("shapes").alias("grp"), "copy", *VECTOR)))
    d = len(VECTOR)
    scaled = _distance() * chi_square_quantile(d, 0.5) / F.greatest(F.col("middle"), F.lit(1.0))
    far = F.coalesce(F.col("distance") > chi_square_quantile(d, 1 - TAIL), F.lit(False))
    return _beside(rows, ranges, "left").withColumn("distance", scaled).withColumn("kept", ~F.col("base_failed") & ~far)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents break the fixed quality rules or lie far outside their language and source?"""
    judged = judge_documents(read_table(spark, sf_dir, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "distance")
