"""Per-model text logs of experiment results, held as ``(line_id, log_file, line)`` rows.

Each run appends ``Dataset: <dataset>``, ``Train dataset: <train>; Test dataset:
<test>`` and one ``chiSqNum: <k> <auROC> <auPR>`` line per k to the log of each
model (``svm.log``, ``logistic.log``, ``bayes.log``).

Reading numbers the blocks of a log by a distributed running count over the
lines in ``line_id`` order, so a very long log is never gathered onto one task.
Writing renders rows back into lines with the shortest round-trip decimals.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieveline.functions.stats import shortest_decimal
from sieveline.operators.running import running_totals

DATASET_LINE = r"^Dataset: (.+)\z"
PAIR_LINE = r"^Train dataset: (.+); Test dataset: (.+)\z"
NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|NaN)"
K_LINE = rf"^chiSqNum: (-?[0-9]+) {NUMBER} {NUMBER}\z"
LOG_SUFFIX = ".log"


def _number(text: Column) -> Column:
    return F.when(text == "NaN", F.lit(None).cast("double")).otherwise(text.try_cast("double"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag each line with its form, block number (run_seq) and position within its log.

    Columns: line_id, log_file, line, kind ('dataset', 'pair', 'k' or null),
    run_seq (0 before the first block), idx (1-based line number in the log).
    """
    kind = (
        F.when(F.col("line").rlike(DATASET_LINE), "dataset")
        .when(F.col("line").rlike(PAIR_LINE), "pair")
        .when(F.regexp_extract("line", K_LINE, 1).try_cast("int").isNotNull(), "k")
    )
    tagged = lines.select(
        "line_id",
        "log_file",
        "line",
        kind.alias("kind"),
        F.when(kind == "dataset", 1).otherwise(0).alias("opens"),
        F.lit(1).alias("one"),
    )
    numbered = running_totals(tagged, ["log_file"], [F.col("line_id").asc()], ["opens", "one"])
    return numbered.select(
        "line_id",
        "log_file",
        "line",
        "kind",
        F.col("cum_opens").cast("int").alias("run_seq"),
        F.col("cum_one").cast("long").alias("idx"),
    )


def parse_result_logs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Results rows and the quarantine of lines that match no form.

    Results: model, run_seq, dataset, train_source, test_source, k, auroc, aupr.
    The pair line that names train and test is the line right after a block's
    'Dataset:' line; NaN areas become null. Quarantine: line_id, log_file, line.
    """
    tagged = classify_lines(lines)
    in_block = tagged.where(F.col("run_seq") > 0)
    blocks = (
        in_block.groupBy("log_file", "run_seq")
        .agg(
            F.max(F.when(F.col("kind") == "dataset", F.regexp_extract("line", DATASET_LINE, 1))).alias("dataset"),
            F.min_by(F.when(F.col("kind") == "pair", F.col("line")), F.when(F.col("kind") != "dataset", F.col("idx"))).alias(
                "pair_line"
            ),
        )
        .select(
            "log_file",
            "run_seq",
            "dataset",
            F.regexp_extract("pair_line", PAIR_LINE, 1).alias("train_source"),
            F.regexp_extract("pair_line", PAIR_LINE, 2).alias("test_source"),
        )
    )
    k_rows = in_block.where(F.col("kind") == "k").select(
        "log_file",
        "run_seq",
        F.regexp_extract("line", K_LINE, 1).try_cast("int").alias("k"),
        _number(F.regexp_extract("line", K_LINE, 2)).alias("auroc"),
        _number(F.regexp_extract("line", K_LINE, 3)).alias("aupr"),
    )
    model = F.regexp_replace(F.col("log_file"), r"\.log$", "")
    results = k_rows.join(blocks, ["log_file", "run_seq"], "left").select(
        model.alias("model"),
        "run_seq",
        "dataset",
        F.when(F.col("train_source") != "", F.col("train_source")).alias("train_source"),
        F.when(F.col("test_source") != "", F.col("test_source")).alias("test_source"),
        "k",
        "auroc",
        "aupr",
    )
    quarantine = tagged.where(F.col("kind").isNull() | ((F.col("kind") == "k") & (F.col("run_seq") == 0))).select(
        "line_id", "log_file", "line"
    )
    return results, quarantine


def _decimal_texts(values: pd.Series) -> pd.Series:
    return values.map(lambda v: shortest_decimal(None if pd.isna(v) else float(v)))


def decimal_text(col: Column | str) -> Column:
    """Shortest plain decimal that reads back to the same double; null as NaN (Arrow-batched)."""
    return F.pandas_udf(_decimal_texts, "string")(col)


def render_result_logs(results: DataFrame) -> DataFrame:
    """Render result rows into log lines: (log_file, line_no, line).

    Per model, every run_seq with rows gives two header lines and one line per k
    ascending; line_no numbers a log's lines 1, 2, ... Block offsets come from a
    distributed running sum over the blocks, line order within a block from a
    window over that block's own rows.
    """
    r = results.withColumn("log_file", F.concat(F.col("model"), F.lit(LOG_SUFFIX)))
    blocks = r.groupBy("log_file", "run_seq").agg(
        F.first("dataset", ignorenulls=True).alias("dataset"),
        F.first("train_source", ignorenulls=True).alias("train_source"),
        F.first("test_source", ignorenulls=True).alias("test_source"),
        (F.count(F.lit(1)) + 2).alias("n_lines"),
    )
    offsets = running_totals(blocks, ["log_file"], [F.col("run_seq").asc()], ["n_lines"])
    offsets = offsets.withColumn("first_no", F.col("cum_n_lines") - F.col("n_lines") + 1)
    headers = offsets.select(
        "log_file",
        F.explode(
            F.array(
                F.struct(F.col("first_no").alias("line_no"), F.concat(F.lit("Dataset: "), F.coalesce("dataset", F.lit(""))).alias("line")),
                F.struct(
                    (F.col("first_no") + 1).alias("line_no"),
                    F.concat(
                        F.lit("Train dataset: "),
                        F.coalesce("train_source", F.lit("")),
                        F.lit("; Test dataset: "),
                        F.coalesce("test_source", F.lit("")),
                    ).alias("line"),
                ),
            )
        ).alias("h"),
    ).select("log_file", "h.line_no", "h.line")
    w = Window.partitionBy("log_file", "run_seq").orderBy("k", "auroc", "aupr")
    ranked = r.select("log_file", "run_seq", "k", "auroc", "aupr", F.row_number().over(w).alias("pos"))
    body = ranked.join(offsets.select("log_file", "run_seq", "first_no"), ["log_file", "run_seq"]).select(
        "log_file",
        (F.col("first_no") + 1 + F.col("pos")).alias("line_no"),
        F.concat_ws(" ", F.lit("chiSqNum:"), F.col("k").cast("string"), decimal_text("auroc"), decimal_text("aupr")).alias(
            "line"
        ),
    )
    return headers.unionByName(body).select("log_file", F.col("line_no").cast("int").alias("line_no"), "line")
