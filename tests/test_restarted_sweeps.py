"""A sweep that stops midway keeps its finished models, and its logs take later k values."""

from __future__ import annotations

import pytest

from sieveline.plans import experiment, files


def test_stopped_sweep_keeps_finished_models(spark, small_dir, tmp_path, monkeypatch):
    store = files.ResultStore(spark, str(tmp_path))
    readings = files.read_table(spark, small_dir, "banknote_readings")
    header = ("banknote", "banknote", "banknote")

    def run(ks):
        return files._run_sweep(store, "run", lambda: files.prepare_banknotes(readings), ks, True, header)

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(experiment, "fit_logistic", stopped)
        with pytest.raises(RuntimeError):
            run([2])
    assert store.done("run") == {("bayes", 2), ("svm", 2)}

    fitted = []
    with monkeypatch.context() as patched:
        patched.setattr(experiment, "fit_linear_svm", lambda *args, **kwargs: fitted.append(1))
        assert run([2]).count() == 3 and not fitted
    assert run([2, 4]).count() == 6
    lines = [r["line"] for r in store.logs().where("log_file = 'svm.log'").orderBy("line_id").collect()]
    assert [line.split(" ")[:2] for line in lines if line.startswith("chi")] == [["chiSqNum:", "2"], ["chiSqNum:", "4"]]
    assert len(lines) == 4
    run([2, 4])
    assert store.logs().where("log_file = 'svm.log'").count() == 4
    # after another run's block, later lines need their header again
    files._run_sweep(store, "other", lambda: files.prepare_banknotes(readings), [2], True, header)
    run([3])
    assert store.logs().where("log_file = 'svm.log' and line like 'Dataset%'").count() == 3
