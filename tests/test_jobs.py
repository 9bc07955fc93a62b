"""End-to-end jobs on the smallest tables: restartable sweeps and streams."""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import functions as F

from sieveline.plans import files
from sieveline.session import read_table
from sieveline.streaming import jobs as streaming


def test_banknote_sweep_restart_skips_and_never_duplicates(spark, small_dir):
    first = sorted(tuple(r) for r in files.banknote_experiment(spark, small_dir, (2, 3), run_key="t-restart").collect())
    assert [(m, k) for m, k, *_ in first] == [(m, k) for m in ("bayes", "logistic", "svm") for k in (2, 3)]
    for _, _, auroc, aupr, acc in first:
        assert 0.0 <= auroc <= 1.0 and 0.0 <= aupr <= 1.0 and 0.0 <= acc <= 1.0
    again = sorted(tuple(r) for r in files.banknote_experiment(spark, small_dir, (2, 3, 4), run_key="t-restart").collect())
    assert [r for r in again if r[1] != 4] == first
    store = files.results_store(spark, small_dir)
    raw = store._read(store.results_path, "run_key string, model string, k int, auroc double, aupr double, accuracy double")
    assert raw.where("run_key = 't-restart'").groupBy("model", "k").count().where("count > 1").count() == 0
    logs = store.logs().where("run_key = 't-restart'")
    assert logs.where(F.col("line").startswith("Dataset:")).count() == 3


def test_stream_line_scan_matches_batch_scan_and_survives_rerun(spark, small_dir):
    out = tempfile.mkdtemp(prefix="stream-scan-")
    batch = sorted(tuple(r) for r in files.descriptor_csv_scan(spark, small_dir).collect())
    streamed = sorted(tuple(r) for r in streaming.stream_line_scan(spark, small_dir, out_dir=out).collect())
    assert streamed == batch
    rerun = sorted(tuple(r) for r in streaming.stream_line_scan(spark, small_dir, out_dir=out).collect())
    assert rerun == batch


def test_stream_window_counts_match_batch(spark, small_dir):
    out = tempfile.mkdtemp(prefix="stream-windows-")
    got = sorted(tuple(r) for r in streaming.stream_window_class_counts(spark, small_dir, out_dir=out).collect())
    net = read_table(spark, small_dir, "netconn")
    normal = F.when(F.col("class") == "normal", 1).otherwise(0)
    want = (
        net.groupBy(F.window("capture_ts", "1 hour").start.alias("window_start"), "source")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(normal).cast("bigint").alias("normal_rows"))
        .withColumn("attack_rows", F.col("rows") - F.col("normal_rows"))
    )
    assert got == sorted(tuple(r) for r in want.collect())


def test_weights_by_k_cover_the_selected_features(spark, small_dir):
    rows = files.kdd_weights_by_k(spark, small_dir, ks=(4, 6)).collect()
    by = {}
    for r in rows:
        by.setdefault((r["model"], r["k"]), []).append(r)
    assert set(by) == {(m, k) for m in ("svm", "logistic") for k in (4, 6)}
    for (_, k), rs in by.items():
        assert len(rs) == k
        assert [r["position"] for r in rs] == sorted(r["position"] for r in rs)
    four = {r["feature"] for r in by[("svm", 4)]}
    assert four <= {r["feature"] for r in by[("svm", 6)]}


def test_lines_are_parsed_once_for_all_fitting_passes(spark, small_dir):
    prepared = files.prepared_connection_lines(spark, small_dir, "train_full", "test_full")
    assert prepared.frame.inputFiles() and all("/parsed/" in path for path in prepared.frame.inputFiles())


def test_configured_runs_go_on_at_the_same_time(spark, small_dir, monkeypatch):
    runs = spark.createDataFrame([(i, "banknote", True, 2, 2, 1) for i in (1, 2)], "run_id int, dataset string, with_chi boolean, k_from int, k_to int, k_step int")
    both = threading.Barrier(2, timeout=60)

    def experiment(spark, data_dir, ks, with_chi, key):
        both.wait()  # passes only when the other run has started too
        return spark.createDataFrame([("svm", ks[0], 0.5, 0.5, 0.5)], "model string, k int, auroc double, aupr double, accuracy double")

    monkeypatch.setattr(files, "read_table", lambda *args: runs)
    monkeypatch.setattr(files, "banknote_experiment", experiment)
    assert sorted(r["run_id"] for r in files.configured_sweeps(spark, small_dir).collect()) == [1, 2]
