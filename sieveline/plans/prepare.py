"""Preparation of the two experiment data sets into model-ready rows.

A prepared set is one DataFrame with an id, ``is_train``, a 0/1 ``label`` and
one double column per feature, in descriptor order. Everything that is fitted
(category codes, standard deviations, minimum and maximum) is fitted on train
rows only and applied to both sides.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveline.functions.columns import all_not_null, keyed_is_train, positive_label
from sieveline.operators.features import CategoryCodes, fit_minmax, fit_std, minmax_by, scale_by

# Columns of a connection record table that are not features.
CONNECTION_META = ("conn_id", "line_id", "source", "capture_ts", "class", "level", "is_train", "label")
BANKNOTE_FEATURES = ("variance", "skewness", "curtosis", "entropy")
SPLIT_SEED = 11
TRAIN_FRACTION = 0.6


@dataclass
class PreparedSet:
    frame: DataFrame
    features: list[str]
    id_col: str
    codes: CategoryCodes | None = None
    divisors: dict[str, float | None] | None = None
    scores: list[dict] | None = None  # chi-square scores of the train rows, once they are known

    def train(self) -> DataFrame:
        return self.frame.where(F.col("is_train"))

    def test(self) -> DataFrame:
        return self.frame.where(~F.col("is_train"))

    def vectors(self, features: Sequence[str] | None = None) -> DataFrame:
        """id, is_train, label, features as ``array<double>``."""
        cols = list(features or self.features)
        return self.frame.select(self.id_col, "is_train", "label", F.array(*[F.col(c) for c in cols]).alias("features"))


def connection_features(df: DataFrame) -> list[str]:
    """Feature columns of a connection table: every column that is not an id, tag or label."""
    return [c for c in df.columns if c not in CONNECTION_META]


def text_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    types = dict(df.dtypes)
    return [c for c in features if types[c] == "string"]


def numeric_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    types = dict(df.dtypes)
    return [c for c in features if types[c] != "string"]


def prepare_connections(
    rows: DataFrame,
    is_train: Column,
    is_test: Column,
    id_col: str = "conn_id",
    code_rows: DataFrame | None = None,
    features: Sequence[str] | None = None,
) -> PreparedSet:
    """Codes for the text features, standard-deviation scaling and a 0/1 attack label.

    Rows of neither side and rows with a null numeric feature are left out; the
    label is 1.0 unless the class is exactly 'normal'. Codes are fitted on
    ``code_rows`` (default: the kept train rows), standard deviations on the kept
    train rows.
    """
    features = list(features or connection_features(rows))
    text = text_features(rows, features)
    numeric = numeric_features(rows, features)
    kept = rows.where(is_train | is_test).where(all_not_null(numeric)).select(
        F.col(id_col), is_train.alias("is_train"), positive_label("class").alias("label"), *features
    )
    codes = CategoryCodes.fit(code_rows if code_rows is not None else kept.where(F.col("is_train")), text)
    coded = codes.apply(kept, text)
    std = fit_std(coded.where(F.col("is_train")), features)
    frame = coded.select(id_col, "is_train", "label", *scale_by(features, std))
    return PreparedSet(frame, features, id_col, codes, std)


def prepared_columns(prep: PreparedSet) -> list[Column]:
    """The fitted scaling as expressions over features whose text columns are coded already (for streams)."""
    out = []
    for c in prep.features:
        s = (prep.divisors or {}).get(c)
        if s is None or s == 0 or s != s:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append((F.col(c) / F.lit(float(s))).alias(c))
    return out


def banknote_rows(readings: DataFrame) -> DataFrame:
    """Readings without a null feature, with the keyed 60/40 train flag."""
    return readings.where(all_not_null(BANKNOTE_FEATURES)).select(
        "reading_id",
        keyed_is_train("reading_id", SPLIT_SEED, TRAIN_FRACTION).alias("is_train"),
        F.col("class").cast("double").alias("label"),
        *BANKNOTE_FEATURES,
    )


def prepare_banknotes(readings: DataFrame, clip_test: bool = True) -> PreparedSet:
    """Split first, then min-max scale fitted on train; test values clipped to [0, 1]."""
    return prepare_split_banknotes(banknote_rows(readings), clip_test)


def prepare_split_banknotes(rows: DataFrame, clip_test: bool = True) -> PreparedSet:
    """As ``prepare_banknotes``, for rows that already have is_train and label."""
    ranges = fit_minmax(rows.where(F.col("is_train")), BANKNOTE_FEATURES)
    clip = ~F.col("is_train") if clip_test else False
    frame = rows.select("reading_id", "is_train", "label", *minmax_by(BANKNOTE_FEATURES, ranges, clip))
    return PreparedSet(frame, list(BANKNOTE_FEATURES), "reading_id")
