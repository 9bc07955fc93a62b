"""Category codes, scaling, normalising and chi-square on small hand-made tables."""

from __future__ import annotations

import pytest
from sieveline.operators.chisquare import chi_square_scores, select_top_k
from sieveline.operators.features import (
    CategoryCodes,
    fit_category_codes,
    fit_minmax,
    fit_std,
    l1_normalized,
    linf_normalized,
    minmax_by,
    scale_by,
)


def test_codes_by_count_then_value(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "b", "a", "a", "c", "z", "z", "z", None, "A"]], "s string")
    codes = {r["category"]: r["code"] for r in fit_category_codes(df, ["s"]).collect()}
    # ties by code point: 'A' < 'a' < 'b' < 'c'; nulls are not a category
    assert codes == {"z": 0, "a": 1, "b": 2, "A": 3, "c": 4}


def test_codes_applied_with_unseen_and_null(spark):
    train = spark.createDataFrame([("x",), ("x",), ("y",)], "s string")
    fitted = CategoryCodes.fit(train, ["s"])
    test = spark.createDataFrame([("y",), ("new",), (None,), ("x",)], "s string")
    assert [r["s"] for r in fitted.apply(test).collect()] == [1.0, 2.0, 2.0, 0.0]


def test_std_scaling_keeps_sign_and_zeroes_constants(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (-1.0, 5.0)], "a double, b double")
    std = fit_std(df, ["a", "b"])
    out = df.select(*scale_by(["a", "b"], std)).collect()
    s = std["a"]
    assert [r["a"] for r in out] == pytest.approx([1 / s, 2 / s, 3 / s, -1 / s])
    assert {r["b"] for r in out} == {0.0}


def test_minmax_constant_and_unclipped(spark):
    train = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    ranges = fit_minmax(train, ["a", "b"])
    test = spark.createDataFrame([(0.0, 5.0), (2.0, 9.0), (5.0, 5.0)], "a double, b double")
    out = [tuple(r) for r in test.select(*minmax_by(["a", "b"], ranges)).collect()]
    assert out == [(-0.5, 0.5), (0.5, 0.5), (2.0, 0.5)]
    clipped = [tuple(r) for r in test.select(*minmax_by(["a", "b"], ranges, clip=True)).collect()]
    assert clipped == [(0.0, 0.5), (0.5, 0.5), (1.0, 0.5)]


def test_normalizers(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, -3.0)], "a double, b double")
    assert [tuple(r) for r in df.select(*l1_normalized(["a", "b"])).collect()] == [(0.0, 0.0), (0.25, -0.75)]
    assert [tuple(r) for r in df.select(*linf_normalized(["a", "b"])).collect()] == [(0.0, 0.0), (1 / 3, -1.0)]


def test_chi_square_hand_case(spark):
    df = spark.createDataFrame([(1.0, 5.0, 0.0), (2.0, 5.0, 1.0), (3.0, 5.0, 1.0)], "a double, b double, label double")
    scores = {s["feature"]: s for s in chi_square_scores(df, ["a", "b"])}
    assert (scores["a"]["statistic"], scores["a"]["dof"]) == (pytest.approx(3.0), 2)
    assert scores["a"]["p_value"] == pytest.approx(0.223130, abs=1e-6)
    assert (scores["b"]["statistic"], scores["b"]["dof"], scores["b"]["p_value"]) == (0.0, 0, 1.0)


def test_chi_square_matches_pearson_formula_with_text_and_nulls(spark):
    rows = [("t", 1.0, 1.0), ("t", 2.0, 0.0), ("u", 2.0, 1.0), ("u", None, 1.0), (None, 1.0, 0.0), ("v", 1.0, 0.0)]
    df = spark.createDataFrame(rows, "s string, x double, label double")
    scores = {s["feature"]: s for s in chi_square_scores(df, ["s", "x"])}
    # brute force over the non-null rows of each feature
    for name, idx in (("s", 0), ("x", 1)):
        kept = [(r[idx], r[2]) for r in rows if r[idx] is not None]
        n = len(kept)
        values = sorted({v for v, _ in kept}, key=str)
        stat = 0.0
        for v in values:
            for c in (0.0, 1.0):
                o = sum(1 for vv, cc in kept if vv == v and cc == c)
                e = sum(1 for vv, _ in kept if vv == v) * sum(1 for _, cc in kept if cc == c) / n
                stat += (o - e) ** 2 / e
        assert scores[name]["statistic"] == pytest.approx(stat)
        assert scores[name]["dof"] == len(values) - 1
        assert scores[name]["rows"] == n


def test_top_k_keeps_original_order_and_all_when_k_large():
    scores = [
        {"feature": "a", "position": 1, "p_value": 0.5, "statistic": 1.0},
        {"feature": "b", "position": 2, "p_value": 0.0, "statistic": 10.0},
        {"feature": "c", "position": 3, "p_value": 0.0, "statistic": 20.0},
        {"feature": "d", "position": 4, "p_value": 0.0000001, "statistic": 5.0},
    ]
    # p-values equal after rounding to 6 places: the larger statistic wins, then position
    assert select_top_k(scores, 1) == ["c"]
    assert select_top_k(scores, 2) == ["b", "c"]
    assert select_top_k(scores, 3) == ["b", "c", "d"]
    assert select_top_k(scores, 10) == ["a", "b", "c", "d"]


def test_chi_square_does_not_depend_on_partitioning(spark):
    rows = [(float(i % 7), f"v{i % 5}", float((i * 7919) % 3 == 0)) for i in range(2000)]
    df = spark.createDataFrame(rows, "x double, s string, label double")
    one = chi_square_scores(df.coalesce(1), ["x", "s"])
    many = chi_square_scores(df.repartition(11), ["x", "s"])
    for a, b in zip(one, many):
        assert (a["feature"], a["dof"], a["rows"]) == (b["feature"], b["dof"], b["rows"])
        assert a["statistic"] == pytest.approx(b["statistic"], rel=1e-12)


def test_chi_square_reads_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(600, numPartitions=3).selectExpr("id % 2 * 1.0D AS label", "id % 3 * 1.0D AS a", "id % 4 * 1.0D AS b")
    scores = chi_square_scores(rows.mapInArrow(counted, rows.schema), ["a", "b"])
    assert [s["distinct_values"] for s in scores] == [3, 4]
    assert scores[0]["statistic"] == pytest.approx(0.0) and scores[1]["statistic"] == pytest.approx(600.0)
    assert read.value == 600
