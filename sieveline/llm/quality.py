"""A quality classifier: regularised quadratic discriminant analysis over document statistics.

Each class (good, bad) is a normal distribution over transformed statistics. Its
covariance is shrunk towards its diagonal, so it can be inverted for small classes too.
A document's score comes from the difference of both log densities, computed with the
classes' Cholesky factors. The class moments are sums over all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline.llm.statistics import COUNTS, statistics_table
from sieveline.session import read_table

SHRINKAGE = 0.1
FLOOR = 0.05  # least standard deviation of a transformed statistic
ACCEPT = 0.7
FEATURES = ("length", "word_length", "symbols", "capitals", "digits", "exclaims", "stops", "lines", "dup_lines", "repeats")


def features(c: dict[str, np.ndarray]) -> np.ndarray:
    """Transformed statistics, one row per document; ratios on a log scale with a floor."""
    words = np.maximum(c["n_words"], 1)
    part = lambda a, b, floor=0.01: np.log(floor + a / np.maximum(b, 1))
    columns = [
        np.log1p(c["n_words"]),
        np.log1p(c["word_chars"] / words),
        part(c["n_symbols"], c["word_chars"]),
        part(c["n_upper"], c["n_letters"]),
        part(c["n_digits"], c["word_chars"]),
        part(c["n_exclaim"], words),
        part(c["n_stops"], words),
        part(c["n_lines"], words),
        part(c["n_dup_lines"], c["n_lines"], 0.5),
        part(c["n_repeat_words"], words, 0.5),
    ]
    return np.stack([np.asarray(x, float) for x in columns], 1)


@dataclass
class Discriminant:
    """Per class (0, 1): log prior, mean and the inverse Cholesky factor of the covariance."""

    log_prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        density = [
            self.log_prior[k] - 0.5 * (((x - self.mean[k]) @ self.whiten[k].T) ** 2).sum(1) - 0.5 * self.log_det[k] for k in (0, 1)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_discriminant(moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """Fit from per-class (count, sum, sum of outer products); None unless both classes have rows."""
    if not all(moments.get(k, (0,))[0] > 0 for k in (0, 1)):
        return None
    total = sum(moments[k][0] for k in (0, 1))
    prior, means, whiten, log_det = [], [], [], []
    for k in (0, 1):
        n, s, outer = moments[k]
        mean = s / n
        cov = outer / n - np.outer(mean, mean)
        own = np.diag(np.diag(cov))
        cov = (1 - shrinkage) * cov + shrinkage * own + FLOOR**2 * np.eye(len(mean))
        factor = np.linalg.cholesky(cov)
        prior.append(np.log(n / total))
        means.append(mean)
        whiten.append(np.linalg.inv(factor))
        log_det.append(2 * np.log(np.diag(factor)).sum())
    return Discriminant(np.array(prior), np.array(means), np.array(whiten), np.array(log_det))


def _counts(frame: pd.DataFrame) -> dict[str, np.ndarray]:
    return {c: frame[c].to_numpy() for c in COUNTS}


def class_moments(labelled: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, sum and outer-product sum of the features per class, summed on the executors."""
    d = len(FEATURES)
    size = 1 + d + d * d

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            x, y = features(_counts(f)), f["quality"].to_numpy()
            for k in (0, 1):
                if (y == k).any():
                    own = x[y == k]
                    sums = np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
                    yield pd.DataFrame({"quality": k, "i": np.arange(size), "value": sums})

    sums = labelled.mapInPandas(partial, "quality int, i int, value double").groupBy("quality", "i").agg(F.sum("value").alias("value"))
    out = {k: np.zeros(size) for k in (0, 1)}
    for row in sums.collect():  # one number per class and moment
        out[row["quality"]][row["i"]] = row["value"]
    return {k: (v[0], v[1 : 1 + d], v[1 + d :].reshape(d, d)) for k, v in out.items()}


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_key and score, the probability of good quality (0 to 1).

    ``labels`` (doc_id, quality 0/1) are the rows to learn from; null and contradicting
    labels are not used. Null texts are scored as empty ones. If the labels lack one
    class, every score is 0.5.
    """
    stats = statistics_table(docs, ("doc_id",))
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
    known = known.where("quality = other").select("doc_id", "quality")
    model = fit_discriminant(class_moments(stats.join(known, "doc_id")))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            score = model.scores(features(_counts(f))) if model else np.full(len(f), 0.5)
            yield f[["doc_id", "text_key"]].assign(score=score)

    # a nullable id must not pass through a float column of pandas
    ids = stats.withColumn("doc_id", F.col("doc_id").cast("string"))
    return ids.mapInPandas(run, "doc_id string, text_key long, score double").withColumn("doc_id", F.col("doc_id").cast("long"))


def held_out(doc_id: str = "doc_id"):
    """A quarter of the ids, by hash, never used to learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely is each document of good quality, by a model learned on three quarters of the labels?"""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    scored = score_quality(read_table(spark, sf_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
