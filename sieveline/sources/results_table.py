"""Restartable result sink for experiment sweeps.

Results are appended to a Parquet table partitioned by model, one row per
(run, model, k). Before computing, a sweep asks which (model, k) of its run are
already committed and only computes the rest, so a rerun after a stop neither
repeats work nor writes duplicates. Each model also gets its text log, stored
in the same row shape as the logs the project ingests (line_id, log_file,
line); a run's block is appended after its rows are committed, k values that
are added later follow, and written lines are never rewritten.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sieveline.sources.result_logs import decimal_text

RESULT_SCHEMA = "run_key string, model string, k int, auroc double, aupr double, accuracy double"
LOG_SCHEMA = "run_key string, line_id bigint, log_file string, line string"


class ResultStore:
    # Spark's writers share one temporary folder per table, so runs of one session take turns
    _writing = threading.RLock()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.results_path = f"{self.root}/results"
        self.logs_path = f"{self.root}/logs"

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def results(self, run_key: str | None = None) -> DataFrame:
        """Committed results, one row per (run_key, model, k) even if a commit was repeated."""
        df = self._read(self.results_path, RESULT_SCHEMA)
        if run_key is not None:
            df = df.where(F.col("run_key") == run_key)
        w = Window.partitionBy("run_key", "model", "k").orderBy(F.col("auroc").asc_nulls_last(), F.col("aupr").asc_nulls_last())
        return df.withColumn("__n", F.row_number().over(w)).where(F.col("__n") == 1).drop("__n")

    def done(self, run_key: str) -> set[tuple[str, int]]:
        # one row per committed (model, k) of one run: bounded by the run's configuration
        rows = self.results(run_key).select("model", "k").distinct().collect()
        return {(r["model"], int(r["k"])) for r in rows}

    def append(self, run_key: str, rows: DataFrame) -> None:
        """Commit result rows (model, k, auroc, aupr, accuracy) of a run."""
        # one row per (model, k): computed first, so that no other run waits for it
        found = [(run_key, *r) for r in rows.select("model", F.col("k").cast("int"), "auroc", "aupr", "accuracy").collect()]
        with self._writing:
            out = self.spark.createDataFrame(found, RESULT_SCHEMA).coalesce(1)
            out.write.mode("append").partitionBy("model").parquet(self.results_path)

    def logs(self) -> DataFrame:
        return self._read(self.logs_path, LOG_SCHEMA)

    def append_logs(self, run_key: str, dataset: str, train: str, test: str, models: Iterable[str]) -> None:
        """Append the run's k values that each model's log doesn't hold yet, after a header unless the log ends with this run."""
        with self._writing:
            self._append_new_lines(run_key, dataset, train, test, models)

    def _append_new_lines(self, run_key: str, dataset: str, train: str, test: str, models: Iterable[str]) -> None:
        logs = self.logs()
        # one row per logged (model, k) of one run: bounded by the run's configuration
        k = F.regexp_extract("line", "^chiSqNum: ([0-9]+) ", 1)
        logged = logs.where(F.col("run_key") == run_key).select(F.regexp_replace("log_file", "[.]log$", "").alias("model"), k.try_cast("int").alias("k"))
        written = {tuple(r) for r in logged.where("k is not null").distinct().collect()}
        new = sorted((m, k) for m, k in self.done(run_key) if m in set(models) and (m, k) not in written)
        if not new:
            return
        # one row per log: lines belong to the last header before them
        last = {r["log_file"]: r for r in logs.groupBy("log_file").agg(F.max("line_id").alias("id"), F.max_by("run_key", "line_id").alias("run")).collect()}
        base = max((r["id"] for r in last.values()), default=-1)
        headed = [m for m in sorted({m for m, _ in new}) if f"{m}.log" not in last or last[f"{m}.log"]["run"] != run_key]
        res = self.results(run_key).join(self.spark.createDataFrame(new, "model string, k int"), ["model", "k"])
        header = self.spark.createDataFrame(
            [(m, 0, f"Dataset: {dataset}") for m in headed] + [(m, 1, f"Train dataset: {train}; Test dataset: {test}") for m in headed],
            "model string, pos int, line string",
        )
        body = res.select(
            "model",
            (F.row_number().over(Window.partitionBy("model").orderBy("k")) + 1).alias("pos"),
            F.concat_ws(" ", F.lit("chiSqNum:"), F.col("k").cast("string"), decimal_text("auroc"), decimal_text("aupr")).alias("line"),
        )
        lines = header.unionByName(body)
        # a run's block is a few dozen lines; ids continue after the largest id in use
        order = Window.orderBy("model", "pos")
        out = lines.select(
            F.lit(run_key).alias("run_key"),
            (F.lit(base) + F.row_number().over(order)).cast("bigint").alias("line_id"),
            F.concat(F.col("model"), F.lit(".log")).alias("log_file"),
            "line",
        )
        out.write.mode("append").partitionBy("log_file").parquet(self.logs_path)
