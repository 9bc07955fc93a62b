"""Result logs: ingesting appended text logs and rendering rows back into lines."""

from __future__ import annotations

from sieveline.sources.result_logs import parse_result_logs, render_result_logs


def _log(spark):
    # a made-up log: two runs, a run cut off midway, a NaN area and a line before any run
    lines = [
        "chiSqNum: 1 0.5 0.5",
        "Dataset: kdd",
        "Train dataset: train_full; Test dataset: test_full",
        "chiSqNum: 4 0.8313 0.6211",
        "chiSqNum: 6 NaN 0.3880",
        "chiSqNum: 8 0.57",
        "Dataset: banknote",
        "Train dataset: banknote; Test dataset: banknote",
        "chiSqNum: 2 0.9657 0.9603",
    ]
    rows = [(100 + 10 * i, "svm.log", line) for i, line in enumerate(lines)]
    rows += [(5, "bayes.log", "Dataset: banknote"), (6, "bayes.log", "chiSqNum: 3 1.0 0.25")]
    return spark.createDataFrame(rows, "line_id long, log_file string, line string")


def test_ingest(spark):
    results, quarantine = parse_result_logs(_log(spark))
    got = sorted(tuple(r) for r in results.collect())
    assert got == [
        ("bayes", 1, "banknote", None, None, 3, 1.0, 0.25),
        ("svm", 1, "kdd", "train_full", "test_full", 4, 0.8313, 0.6211),
        ("svm", 1, "kdd", "train_full", "test_full", 6, None, 0.388),
        ("svm", 2, "banknote", "banknote", "banknote", 2, 0.9657, 0.9603),
    ]
    assert sorted(r["line_id"] for r in quarantine.collect()) == [100, 150]


def test_render_round_trip(spark):
    results, _ = parse_result_logs(_log(spark))
    lines = render_result_logs(results.where("model = 'svm'")).orderBy("line_no").collect()
    assert [r["line"] for r in lines] == [
        "Dataset: kdd",
        "Train dataset: train_full; Test dataset: test_full",
        "chiSqNum: 4 0.8313 0.6211",
        "chiSqNum: 6 NaN 0.388",
        "Dataset: banknote",
        "Train dataset: banknote; Test dataset: banknote",
        "chiSqNum: 2 0.9657 0.9603",
    ]
    assert [r["line_no"] for r in lines] == list(range(1, 8))
    assert {r["log_file"] for r in lines} == {"svm.log"}
