"""Hourly class counts over a stream whose records arrive late, in several runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from sieveline.streaming.jobs import WINDOW_COUNTS, last_counts, stream_window_class_counts, windows_to_emit

START = datetime(2024, 3, 1)


def records(*hours):
    """Made-up connection records, one for each hour after the start."""
    return [(i, "a" if h % 2 else None, START + timedelta(hours=h, minutes=5), "normal" if i % 2 else None) for i, h in enumerate(hours)]


def test_late_records_are_counted_in_every_run(spark, tmp_path):
    table, out = tmp_path / "data" / "netconn.parquet", tmp_path / "out"
    arrivals = [records(0, 1, 100), records(0, 0, 1, 200, 3), records(1, 150, 0)]
    for i, rows in enumerate(arrivals):
        frame = spark.createDataFrame(rows, "conn_id long, source string, capture_ts timestamp, class string")
        frame.coalesce(1).write.mode("append").parquet(str(table))
        got = stream_window_class_counts(spark, str(table.parent), str(out), max_files=1)
        every = spark.read.parquet(str(table))
        normal = F.count_if(F.col("class") == "normal")
        want = every.groupBy(F.date_trunc("hour", "capture_ts"), "source").agg(F.count("*"), normal, F.count("*") - normal)
        assert sorted(map(str, got.collect())) == sorted(str(r) for r in want.toDF(*got.columns).collect())
    emitted = spark.read.parquet(f"{out}/emitted").where(F.col("window_start") == START).select("rows").collect()
    assert sorted(r["rows"] for r in emitted) == [1, 3, 4]  # the first window was corrected twice

    # a batch that is written again changes nothing
    again = spark.read.schema(WINDOW_COUNTS).parquet(f"{out}/counted")
    again.write.mode("append").parquet(f"{out}/emitted")
    assert sorted(map(str, stream_window_class_counts(spark, str(table.parent), str(out)).collect())) == sorted(map(str, got.collect()))


def test_open_windows_wait(spark):
    counts = [(START, "a", 2, 1, START), (START + timedelta(hours=30), "a", 1, 0, START + timedelta(hours=30))]
    counted, none = spark.createDataFrame(counts, WINDOW_COUNTS), spark.createDataFrame([], WINDOW_COUNTS)
    assert [r["window_start"] for r in windows_to_emit(counted, none).collect()] == [START]
    assert windows_to_emit(counted, none, closed_only=False).count() == 2
    assert windows_to_emit(counted, counted, closed_only=False).count() == 0
    assert last_counts(counted.union(counted)).count() == 2
