"""Features without values, exact line ends, large vocabularies and job state."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sieveline import session
from sieveline.functions.columns import parse_decimal
from sieveline.functions.stats import chi2_survival
from sieveline.operators import features
from sieveline.operators.chisquare import chi_square_scores
from sieveline.plans import banknote
from sieveline.sources.result_logs import parse_result_logs
from sieveline.streaming.jobs import ATTEMPT, finished_attempts


def test_feature_without_values_keeps_its_row(spark):
    rows = spark.createDataFrame([(1.0, 1.0, None), (0.0, 2.0, None)], "label double, a double, b double")
    found = chi_square_scores(rows, ["b", "a"])
    assert [(s["feature"], s["statistic"], s["p_value"]) for s in found][0] == ("b", 0.0, 1.0)
    assert found[1]["feature"] == "a" and found[1]["rows"] == 2


def test_areas_of_a_feature_without_values(spark, small_dir, tmp_path):
    readings = session.read_table(spark, small_dir, "banknote_readings").withColumn("entropy", F.lit(None).cast("double"))
    readings.write.parquet(str(tmp_path / "banknote_readings.parquet"))
    for job, area in ((banknote.area_under_roc, "auroc"), (banknote.area_under_pr, "aupr"), (banknote.binned_roc_auc, "auroc")):
        found = {r["feature"]: r[area] for r in job(spark, str(tmp_path)).collect()}
        assert len(found) == 4 and found["entropy"] == 1.0


def test_line_ends_are_part_of_the_text(spark):
    row = spark.createDataFrame([("1.5\r",), ("1.5\n",), ("1.5",)], "t string").select(parse_decimal("t").alias("v"))
    assert [r["v"] for r in row.collect()] == [None, None, 1.5]


def test_log_lines_with_carriage_return_or_huge_k_are_quarantined(spark):
    lines = ["Dataset: kdd", "Train dataset: a; Test dataset: b", "chiSqNum: 4 0.5 0.5", "chiSqNum: 99999999999 0.5 0.5", "chiSqNum: 6 0.5 0.5\r"]
    table = spark.createDataFrame([(i, "svm.log", t) for i, t in enumerate(lines)], "line_id long, log_file string, line string")
    results, quarantine = parse_result_logs(table)
    assert [r["k"] for r in results.collect()] == [4]
    assert {r["line_id"] for r in quarantine.collect()} == {3, 4}


@pytest.mark.parametrize("dof", [1e6 + 1, 1e10, 1e12])
def test_p_values_of_rich_features(dof):
    # the median lies two thirds below dof
    assert chi2_survival(dof - 2 / 3, dof) == pytest.approx(0.5, abs=1e-6)


def test_rare_codes_agree_with_frequent_ones(spark, monkeypatch):
    values = [(f"v{i % 7}", None if i % 5 == 0 else f"w{i * i % 11}") for i in range(60)] + [("v0", "w0")] * 40
    rows = spark.createDataFrame([(i, *v) for i, v in enumerate(values)], "id int, c string, d string")
    later = rows.union(spark.createDataFrame([(100, "new", "w1"), (101, None, None), (102, "", "new")], rows.schema))
    small = features.CategoryCodes.fit(rows, ["c", "d"])
    assert small.rare is None
    monkeypatch.setattr(features, "FREQUENT_CODES", 2)
    split = features.CategoryCodes.fit(rows, ["c", "d"])
    assert split.sizes == small.sizes and sum(map(len, split.frequent.values())) == 4
    assert split.rare.count() == sum(small.sizes.values()) - 4
    assert sorted(split.apply(later).collect()) == sorted(small.apply(later).collect())
    copies = later.toDF("id", "c2", "d2")
    assert sorted(split.for_copies(lambda c: c + "2").apply(copies).collect()) == sorted(small.apply(later).collect())


def test_half_written_attempt_is_never_read(spark):
    rows = spark.createDataFrame([(0, "a", 1), (0, "b", 1), (0, "b", 2)], ATTEMPT + ", v int")
    finished = spark.createDataFrame([(0, "b"), (0, "c")], ATTEMPT)
    assert sorted(r["v"] for r in finished_attempts(rows, finished).collect()) == [1, 2]


def test_refreshed_table_gets_a_fresh_job_folder(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(5).write.parquet(path)
    first = session.job_dir(spark, "job", [path])
    assert session.job_dir(spark, "job", [path]) == first
    spark.range(6).write.mode("append").parquet(path)
    assert session.job_dir(spark, "job", [path]) != first
    assert session.stream_dir(spark, "job", str(tmp_path)) == session.stream_dir(spark, "job", str(tmp_path) + "/")
