"""Areas of many models from one deal of their counts, against the curves of scored rows."""

import random

import pytest
from sieveline.operators.model_areas import model_areas
from sieveline.operators.models import ScoreSpec
from sieveline.plans.experiment import feature_sets
from sieveline.plans.prepare import PreparedSet


def test_no_rows_have_no_areas(spark):
    assert model_areas(spark.createDataFrame([], "label double, a double"), [ScoreSpec("svm", 1, "margin", ("a",), (1.0,))]) == []


def test_train_rows_are_ranked_once(spark):
    rows = spark.createDataFrame([(i, True, float(i % 2), float(i % 3), float(i % 2)) for i in range(60)], "id long, is_train boolean, label double, a double, b double")
    prepared = PreparedSet(rows, ["a", "b"], "id")
    assert feature_sets(prepared, [1]) == {1: ("b",)}
    prepared.frame = None  # nothing is read again
    assert feature_sets(prepared, [1, 2]) == {1: ("b",), 2: ("a", "b")}
