"""Connection files read by path, and the banknote sweep on a random split."""

from __future__ import annotations

from sieveline.plans import files
from sieveline.session import read_table
from sieveline.sources.files import read_described_csv


def test_files_give_the_rows_of_the_table(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "netconn_lines").collect()
    specs = read_table(spark, small_dir, "field_specs").where("dataset = 'kdd'").orderBy("position").collect()
    (tmp_path / "names.txt").write_text("".join(f"{r['name']},{r['kind']}\n" for r in specs))
    paths = {}
    for source in {r["source"] for r in lines}:
        paths[source] = str(tmp_path / f"{source}.csv")
        own = [r["line"] for r in sorted(lines, key=lambda r: r["line_id"]) if r["source"] == source]
        (tmp_path / f"{source}.csv").write_text("\r\n".join(own), encoding="utf-8", newline="")
    found = read_described_csv(spark, paths, str(tmp_path / "names.txt"))
    table = files.descriptor_csv_scan(spark, small_dir).drop("line_id")
    assert found.columns == table.columns
    assert found.exceptAll(table).count() == table.exceptAll(found).count() == 0


def test_random_split_sweep(spark, small_dir):
    rows = files.banknote_random_split_sweep(spark, small_dir).collect()
    assert sorted((r["model"], r["k"]) for r in rows) == [(m, k) for m in ("bayes", "logistic", "svm") for k in (2, 3, 4)]
    assert all(len(r["features"]) == r["k"] and r["n_train"] > r["n_test"] > 0 for r in rows)
    again = files.banknote_random_split_sweep(spark, small_dir).collect()
    assert {tuple(map(str, r)) for r in again} == {tuple(map(str, r)) for r in rows}
