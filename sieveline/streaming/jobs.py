"""Structured Streaming jobs over the connection data.

All three read their source as a file stream, keep their progress in a
checkpoint under the session's shared folder and write to sinks that make a
restart safe:

* the line scan writes each micro-batch into a folder named after its batch
  id, replacing it if the batch is replayed, so a restart never duplicates rows;
* the window counts write each window's running counts, so a replayed batch
  writes what is there already;
* the scoring stream uses the Parquet file sink, whose commit log makes each
  batch land exactly once.

Each job drains what is available (``availableNow``) and returns the sink's
content as a batch DataFrame.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from sieveline.functions.columns import all_not_null, binary_class, positive_label
from sieveline.operators.chisquare import chi_square_scores, select_top_k
from sieveline.operators.models import naive_bayes_sums
from sieveline.plans.connections import prepared_full
from sieveline.plans.files import connection_layout
from sieveline.plans.prepare import numeric_features, prepared_columns
from sieveline.session import fresh_dir, stream_dir, table_path
from sieveline.sources.lines import malformed_lines, parse_lines

LATENESS = "24 hours"
WINDOW = "1 hour"
ATTEMPT = "batch long, attempt string"


def _stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table read as a file stream, with the batch table's schema.

    A table stored as a folder of files is streamed from the folder; a table
    stored as one file is streamed from its parent folder, filtered to that
    file name, since a file stream source watches folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    parent, name = path.rstrip("/").rsplit("/", 1)
    # a table of one file lists itself, on any storage
    if [unquote(f).rsplit("/", 1)[-1] for f in spark.read.parquet(path).inputFiles()] == [name]:
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def stream_line_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse connection lines as they arrive; typed rows to one table, malformed lines to a quarantine."""
    lines_path = table_path(data_dir, "netconn_lines")
    layout = connection_layout(spark, data_dir)
    root = out_dir or stream_dir(spark, "stream_line_scan", data_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # every attempt of a batch writes its own folder; readers keep one attempt per batch id
        attempt = fresh_dir("").rsplit("/", 1)[-1]
        parse_lines(batch, layout).write.parquet(f"{root}/rows/batch={batch_id}/attempt={attempt}")
        malformed_lines(batch, layout, keep_text=True).write.parquet(
            f"{root}/quarantine/batch={batch_id}/attempt={attempt}"
        )
        # only an attempt whose both parts are written is listed, so a half-written one is never read
        spark.createDataFrame([(batch_id, attempt)], ATTEMPT).write.mode("append").parquet(f"{root}/finished")

    query = (
        _stream(spark, lines_path)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    typed = parse_lines(spark.createDataFrame([], "line_id bigint, source string, line string"), layout)
    columns = list(typed.columns)
    stored = T.StructType(list(typed.schema.fields)).add("batch", "long").add("attempt", "string")
    rows = _read_or_empty(spark, f"{root}/rows", stored)
    return finished_attempts(rows, _read_or_empty(spark, f"{root}/finished", ATTEMPT)).select(*columns)


def finished_attempts(rows: DataFrame, finished: DataFrame) -> DataFrame:
    """Keep the rows of a single finished attempt for each micro-batch id.

    A batch replayed after a restart holds the same input, so any one complete
    attempt is the batch's output; the smallest attempt name is taken.
    """
    chosen = finished.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return rows.join(chosen, ["batch", "attempt"], "left_semi")


WINDOW_COUNTS = "window_start timestamp, source string, rows bigint, normal_rows bigint, latest timestamp"


def last_counts(counts: DataFrame) -> DataFrame:
    """The last counts written for each window: counts only grow, so these are the largest ones.

    A repeated write of one micro-batch therefore changes nothing.
    """
    return counts.groupBy("window_start", "source").agg(
        F.max("rows").alias("rows"), F.max("normal_rows").alias("normal_rows"), F.max("latest").alias("latest")
    )


def windows_to_emit(counted: DataFrame, emitted: DataFrame, closed_only: bool = True) -> DataFrame:
    """Windows whose counts differ from those emitted last, once they are closed.

    A window is closed when the latest record seen is ``LATENESS`` past its end. Later
    records still count: the window is then emitted again.
    """
    now = last_counts(counted)
    if closed_only:
        seen = now.agg(F.max("latest")).first()[0]
        end = F.col("window_start") + F.expr(f"INTERVAL {WINDOW}") + F.expr(f"INTERVAL {LATENESS}")
        now = now.where(end <= F.lit(seen))
    before = last_counts(emitted).select("window_start", F.col("source").alias("of"), F.col("rows").alias("known"))
    found = now.join(before, (now["window_start"] == before["window_start"]) & F.col("source").eqNullSafe(F.col("of")), "left")
    return found.where("known is null or known < rows").select(now["window_start"], "source", "rows", "normal_rows", "latest")


def stream_window_class_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Hourly normal/attack counts per source by capture time; no record is too late to count.

    The stream's state holds the counts of every window, and each micro-batch returns those
    that it changed. Closed windows are emitted to ``emitted``, again after every later
    change; once the input is drained, so are the open ones. The result is the last emission
    of each window, whatever the order of arrival, the size of batches or restarts.
    """
    root = out_dir or stream_dir(spark, "stream_window_class_counts", data_dir)
    normal = F.when(F.col("class") == F.lit("normal"), 1).otherwise(0)

    def stored(name: str) -> DataFrame:
        return _read_or_empty(spark, f"{root}/{name}", WINDOW_COUNTS)

    def emit(closed_only: bool) -> None:
        windows_to_emit(stored("counted"), stored("emitted"), closed_only).write.mode("append").parquet(f"{root}/emitted")

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("append").parquet(f"{root}/counted")
        emit(closed_only=True)

    counts = (
        _stream(spark, table_path(data_dir, "netconn"), max_files)
        .groupBy(F.window("capture_ts", WINDOW).alias("w"), "source")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(normal).cast("bigint").alias("normal_rows"), F.max("capture_ts").alias("latest"))
        .select(F.col("w.start").alias("window_start"), "source", "rows", "normal_rows", "latest")
    )
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    emit(closed_only=False)
    return last_counts(stored("emitted")).select(
        "window_start", "source", "rows", "normal_rows", (F.col("rows") - F.col("normal_rows")).alias("attack_rows")
    )


def stream_attack_scoring(spark: SparkSession, data_dir: str, k: int = 4, out_dir: str | None = None) -> DataFrame:
    """Score connection records as they arrive with a Naive Bayes model fitted on train_full.

    Preparation (codes, scaling) and the model come from a batch fit on
    train_full; the stream applies them to each record, so no state is
    kept between batches. Records with a null numeric feature are not scored.
    """
    path = table_path(data_dir, "netconn")
    root = out_dir or stream_dir(spark, "stream_attack_scoring", data_dir)
    prep = prepared_full(spark, data_dir)
    train = prep.train()
    feats = select_top_k(chi_square_scores(train, prep.features), k)
    model = naive_bayes_sums(train, prep.features).model(feats)
    numeric = numeric_features(spark.read.parquet(path), prep.features)
    stream = _stream(spark, path).where(all_not_null(numeric))
    scaled = prep.codes.apply(stream).select(
        "conn_id",
        "source",
        "capture_ts",
        positive_label("class").alias("label"),
        binary_class("class").alias("binary_class"),
        *prepared_columns(prep),
    )
    scored = scaled.select(
        "conn_id", "source", "capture_ts", "label", "binary_class",
        model.prediction().alias("prediction"), model.posterior().alias("posterior"),
    )
    query = (
        scored.writeStream.format("parquet")
        .option("path", f"{root}/scores")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/scores")
