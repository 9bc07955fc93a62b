"""Jobs over the shipped files: connection lines, column descriptors, run list and result logs.

Connection files arrive as text lines (``netconn_lines``) and are typed by the
descriptor in ``field_specs``; earlier results arrive as appended text logs
(``result_lines``). The sweeps parse, validate and prepare the lines, train
and evaluate per feature count, and commit their rows to a restartable results
table and per-model logs under the session's shared folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sieveline.plans.experiment import MODELS, feature_sets, fit_sweep_models, sweep_by_model
from sieveline.plans.prepare import (
    SPLIT_SEED,
    TRAIN_FRACTION,
    PreparedSet,
    banknote_rows,
    prepare_banknotes,
    prepare_connections,
    prepare_split_banknotes,
)
from sieveline.session import fresh_dir, job_dir, read_table, shared_dir, start_job, stream_dir, table_path
from sieveline.sources.descriptor import Layout, descriptor_schema as build_descriptor_schema
from sieveline.sources.fit_ledger import FitLedger
from sieveline.sources.lines import malformed_lines, parse_lines, well_formed
from sieveline.sources.result_logs import parse_result_logs, render_result_logs
from sieveline.sources.results_table import ResultStore

CONNECTIONS = "kdd"
BANKNOTES = "banknote"
DEFAULT_KS = tuple(range(4, 41, 2))
RUNS_AT_ONCE = 4


def connection_layout(spark: SparkSession, data_dir: str) -> Layout:
    return Layout.from_specs(read_table(spark, data_dir, "field_specs"), CONNECTIONS)


def descriptor_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, Spark type and role of every descriptor position of each data set."""
    return build_descriptor_schema(read_table(spark, data_dir, "field_specs"))


def descriptor_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection lines typed by the descriptor: class made binary, level dropped."""
    lines = read_table(spark, data_dir, "netconn_lines")
    return parse_lines(lines, connection_layout(spark, data_dir))


def malformed_line_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every line without exactly the descriptor's number of well-formed fields, with the reason.

    The reported lines, text included, are also written to a quarantine table
    (a new folder per run under the job's folder in the shared checkpoint area).
    """
    lines = read_table(spark, data_dir, "netconn_lines")
    layout = connection_layout(spark, data_dir)
    inputs = [table_path(data_dir, "netconn_lines"), table_path(data_dir, "field_specs")]
    root = fresh_dir(out_dir or job_dir(spark, "malformed_line_report", inputs))
    malformed_lines(lines, layout, keep_text=True).write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select("line_id", "source", "n_fields", "problem", "bad_field")


# --- sweeps ----------------------------------------------------------------------


def results_store(spark: SparkSession, data_dir: str) -> ResultStore:
    inputs = [table_path(data_dir, t) for t in ("netconn_lines", "field_specs", "banknote_readings", "sweep_runs")]
    return ResultStore(spark, job_dir(spark, "sweeps", inputs))


def quarantine_lines(store: ResultStore, lines: DataFrame, layout: Layout, tag: str) -> None:
    bad = malformed_lines(lines, layout, keep_text=True)
    bad.write.parquet(fresh_dir(f"{store.root}/quarantine/{tag}"))


def prepared_connection_lines(
    spark: SparkSession, data_dir: str, train_source: str, test_source: str, store: ResultStore | None = None
) -> PreparedSet:
    """Parse both files, leave out malformed lines (quarantined when a store is given) and prepare on train.

    The parsed rows are landed once; every fitting pass then reads typed columns.
    """
    layout = connection_layout(spark, data_dir)
    lines = read_table(spark, data_dir, "netconn_lines").where(F.col("source").isin(train_source, test_source))
    tag = f"{train_source}__{test_source}"
    if store is not None:
        quarantine_lines(store, lines, layout, tag)
    landed = fresh_dir(f"{store.root if store else results_store(spark, data_dir).root}/parsed/{tag}")
    parse_lines(well_formed(lines, layout), layout).write.parquet(landed)
    parsed = spark.read.parquet(landed)
    src = F.col("source")
    return prepare_connections(
        parsed, src == train_source, src == test_source, "line_id", features=layout.features
    )


def _run_sweep(
    store: ResultStore,
    run_key: str,
    prepare,
    ks: Sequence[int],
    with_chi: bool,
    header: tuple[str, str, str],
) -> DataFrame:
    """Compute and commit what the results table lacks, model by model; a stopped sweep keeps its finished models."""
    ks = list(dict.fromkeys(int(k) for k in ks))
    done = store.done(run_key)
    missing = {m: [k for k in ks if (m, k) not in done] for m in MODELS}
    missing = {m: own for m, own in missing.items() if own}
    if missing:
        name = hashlib.sha1(repr((run_key, sorted(missing.items()), with_chi)).encode()).hexdigest()[:16]
        ledgers = lambda model: FitLedger(store.spark, f"{store.root}/fits/{name}/{model}")
        for _, rows in sweep_by_model(prepare(), missing, with_chi, ledgers):
            store.append(run_key, rows)
    store.append_logs(run_key, *header, MODELS)
    return store.results(run_key).select("model", "k", "auroc", "aupr", "accuracy")


def connection_sweep(
    spark: SparkSession,
    data_dir: str,
    train_source: str,
    test_source: str,
    ks: Sequence[int] = DEFAULT_KS,
    with_chi: bool = True,
    run_key: str | None = None,
) -> DataFrame:
    """Connection experiment for one train/test pair of files; rows committed to the results table."""
    store = results_store(spark, data_dir)
    key = run_key or f"{CONNECTIONS}:{train_source}:{test_source}:{'chi' if with_chi else 'all'}"
    return _run_sweep(
        store,
        key,
        lambda: prepared_connection_lines(spark, data_dir, train_source, test_source, store),
        ks,
        with_chi,
        (CONNECTIONS, train_source, test_source),
    )


def kdd_full_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full train file, test on the full test file, k = 4, 6, ..., 40."""
    return connection_sweep(spark, data_dir, "train_full", "test_full", DEFAULT_KS)


def kdd_weights_by_k(spark: SparkSession, data_dir: str, ks: Sequence[int] = DEFAULT_KS) -> DataFrame:
    """SVM weights and logistic coefficients of the full-file sweep, per k and selected feature.

    The same parsing, train-only preparation, ranking and fits as
    ``kdd_full_sweep``; instead of test areas it returns the fitted linear
    models, which show how the selected features drive each k's ROC area.
    """
    prep = prepared_connection_lines(spark, data_dir, "train_full", "test_full")
    fitted = fit_sweep_models(prep, ks, True, ("svm", "logistic"))
    position = {f: i for i, f in enumerate(prep.features, start=1)}
    rows = []
    for k in dict.fromkeys(int(k) for k in ks):
        s = fitted.sets[k]
        for name, values in (("svm", fitted.svm[s].weights), ("logistic", fitted.logistic[s].coefficients)):
            rows += [(name, k, f, position[f], float(v)) for f, v in zip(s, values)]
    return spark.createDataFrame(rows, "model string, k int, feature string, position int, weight double")


def kdd_subset_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the 20% train file, test on the level-21 test file, k = 4, 6, ..., 40."""
    return connection_sweep(spark, data_dir, "train_20pct", "test_21", DEFAULT_KS)


def banknote_experiment(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = (2, 3, 4), with_chi: bool = True, run_key: str | None = None
) -> DataFrame:
    """Banknote experiment: keyed split, min-max scaling on train, three models per k."""
    store = results_store(spark, data_dir)
    key = run_key or f"{BANKNOTES}:{'chi' if with_chi else 'all'}"
    readings = read_table(spark, data_dir, "banknote_readings")
    return _run_sweep(
        store,
        key,
        lambda: prepare_banknotes(readings, clip_test=True),
        ks,
        with_chi,
        (BANKNOTES, BANKNOTES, BANKNOTES),
    )


def banknote_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return banknote_experiment(spark, data_dir, (2, 3, 4))


def _random_banknote_split(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Complete readings with a random is_train flag, written once and read from then on.

    A split counts when its folder is listed, which happens after it is complete.
    """
    listed = f"{root}/random_splits"
    try:
        known = spark.read.schema("path string").parquet(listed).agg(F.min("path")).first()[0]
    except AnalysisException:
        known = None
    if known is None:
        known = fresh_dir(f"{root}/random_split")
        rows = banknote_rows(read_table(spark, data_dir, "banknote_readings"))
        rows.withColumn("is_train", F.rand(SPLIT_SEED) < F.lit(TRAIN_FRACTION)).write.parquet(known)
        spark.createDataFrame([(known,)], "path string").write.mode("append").parquet(listed)
    return spark.read.parquet(known)


def banknote_random_split_sweep(spark: SparkSession, data_dir: str, ks: Sequence[int] = (2, 3, 4)) -> DataFrame:
    """The banknote experiment on a random split, beside the areas of the keyed one.

    The split is written once; a restart reads it again and adds only missing results.
    """
    store = results_store(spark, data_dir)
    with ThreadPoolExecutor(1) as pool:
        keyed = start_job(spark, pool, banknote_experiment, spark, data_dir, ks)
        prep = prepare_split_banknotes(_random_banknote_split(spark, data_dir, store.root))
        key = f"{BANKNOTES}:random"
        found = _run_sweep(store, key, lambda: prep, ks, True, (BANKNOTES, "random_train", "random_test"))
    chosen = spark.createDataFrame([(k, list(s)) for k, s in feature_sets(prep, ks).items()], "k int, features array<string>")
    sides = prep.frame.agg(F.count_if("is_train").alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test")).first()
    keyed = keyed.result().select("model", "k", F.col("auroc").alias("keyed_auroc"), F.col("aupr").alias("keyed_aupr"))
    return found.join(chosen, "k").join(keyed, ["model", "k"]).select(
        "model",
        "k",
        "features",
        F.lit(sides["n_train"]).cast("long").alias("n_train"),
        F.lit(sides["n_test"]).cast("long").alias("n_test"),
        "auroc",
        "aupr",
        "accuracy",
        "keyed_auroc",
        "keyed_aupr",
    )


def configured_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every experiment listed in ``sweep_runs`` and return all rows tagged with their run."""
    # the run list is configuration: a handful of rows
    runs = read_table(spark, data_dir, "sweep_runs").orderBy("run_id").collect()

    def rows_of(r) -> DataFrame:
        ks = list(range(int(r["k_from"]), int(r["k_to"]) + 1, max(1, int(r["k_step"]))))
        key = f"run:{r['run_id']}"
        if r["dataset"] == BANKNOTES:
            rows = banknote_experiment(spark, data_dir, ks, bool(r["with_chi"]), key)
        else:
            rows = connection_sweep(spark, data_dir, r["train_source"], r["test_source"], ks, bool(r["with_chi"]), key)
        return rows.select(F.lit(int(r["run_id"])).alias("run_id"), "model", "k", "auroc", "aupr", "accuracy")

    shared_dir(spark)  # settled before the runs look for it
    with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
        parts = [run.result() for run in [start_job(spark, pool, rows_of, r) for r in runs]]
    if not parts:
        return spark.createDataFrame([], "run_id int, model string, k int, auroc double, aupr double, accuracy double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- result logs -----------------------------------------------------------------------


def _ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    results, _ = parse_result_logs(read_table(spark, data_dir, "result_lines"))
    return results


def result_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per logged (model, run, k); unparseable lines go to a quarantine table."""
    results, quarantine = parse_result_logs(read_table(spark, data_dir, "result_lines"))
    root = fresh_dir(out_dir or job_dir(spark, "result_log_ingest", [table_path(data_dir, "result_lines")]))
    results.write.partitionBy("model").parquet(f"{root}/results")
    quarantine.write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/results").select(
        "model", "run_seq", "dataset", "train_source", "test_source", "k", "auroc", "aupr"
    )


def _best(auroc_col: str = "auroc"):
    """Largest auroc, then smallest k, then largest aupr (nulls lowest), as one struct."""
    return F.max(
        F.when(F.col(auroc_col).isNotNull(), F.struct(F.col("auroc"), (-F.col("k")).alias("neg_k"), F.col("aupr")))
    )


def results_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best logged ROC area per (data set, train/test pair, model), with its k and PR area.

    One grouped aggregate: the best row is the maximum of (auroc, -k, aupr), so
    ties go to the smallest k and then the largest PR area; null keys group
    like any other value.
    """
    r = _ingested(spark, data_dir).where(F.col("auroc").isNotNull())
    keys = ["dataset", "train_source", "test_source", "model"]
    agg = r.groupBy(*keys).agg(F.countDistinct("run_seq").alias("runs"), _best().alias("b"))
    return agg.select(
        *keys,
        "runs",
        F.col("b.auroc").alias("best_auroc"),
        (-F.col("b.neg_k")).cast("int").alias("best_k"),
        F.col("b.aupr").alias("aupr_at_best"),
    )


def best_k_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every logged run and model: the k with the best ROC area (ties to the smallest k)."""
    r = _ingested(spark, data_dir)
    agg = r.groupBy("model", "run_seq").agg(
        F.first("dataset", ignorenulls=True).alias("dataset"),
        F.first("train_source", ignorenulls=True).alias("train_source"),
        F.first("test_source", ignorenulls=True).alias("test_source"),
        F.count(F.lit(1)).alias("ks"),
        _best().alias("b"),
    )
    return agg.select(
        "model",
        "run_seq",
        "dataset",
        "train_source",
        "test_source",
        "ks",
        (-F.col("b.neg_k")).cast("int").alias("best_k"),
        F.col("b.auroc").alias("best_auroc"),
        F.col("b.aupr").alias("aupr_at_best"),
    )


def results_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render ingested results back into one text log per model and append the new lines to it.

    A log is a folder of text files, ``logs/log_file=<name>/after=<n>``: each run adds a
    folder named for the number of lines before it, and its files hold the new lines in
    order. What earlier runs wrote stays as it is.
    """
    lines = render_result_logs(_ingested(spark, data_dir))
    path = f"{out_dir or stream_dir(spark, 'results_sink', data_dir)}/logs"
    # a log without a name is stored under the empty one
    name = F.coalesce("log_file", F.lit(""))
    try:
        written = spark.read.text(path).groupBy(name.alias("log_file")).agg(F.count("*").alias("after"))
    except AnalysisException:
        written = spark.createDataFrame([], "log_file string, after long")
    found = lines.withColumn("log_file", name).join(written, "log_file", "left").withColumn("after", F.coalesce("after", F.lit(0)))
    new = found.where(F.col("line_no") > F.col("after"))
    ordered = new.repartitionByRange("log_file", "line_no").sortWithinPartitions("log_file", "after", "line_no")
    ordered.select("line", "log_file", "after").write.mode("append").partitionBy("log_file", "after").text(path)
    return lines


# --- reference SQL (DuckDB, tables as views under their names) --------------------------
# Independent statements of what some of the jobs above return, used by the tests.

DESCRIPTOR_SCHEMA_SQL = """
SELECT dataset, position::INTEGER AS position, name,
       CASE WHEN dataset = 'kdd' AND name IN ('protocol_type', 'service', 'flag', 'class') THEN 'string'
            ELSE 'double' END AS spark_type,
       CASE WHEN name = 'class' THEN 'label' WHEN dataset = 'kdd' AND name = 'level' THEN 'dropped'
            ELSE 'feature' END AS role
FROM field_specs
"""

# Column names of the connection files in file order (the descriptor's connection rows).
CONNECTION_FILE_COLUMNS = (
    "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "land", "wrong_fragment",
    "urgent", "hot", "num_failed_logins", "logged_in", "num_compromised", "root_shell", "su_attempted",
    "num_root", "num_file_creations", "num_shells", "num_access_files", "num_outbound_cmds",
    "is_host_login", "is_guest_login", "count", "srv_count", "serror_rate", "srv_serror_rate",
    "rerror_rate", "srv_rerror_rate", "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate",
    "dst_host_count", "dst_host_srv_count", "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate", "dst_host_serror_rate",
    "dst_host_srv_serror_rate", "dst_host_rerror_rate", "dst_host_srv_rerror_rate", "class", "level",
)
_TEXT_FIELDS = ("protocol_type", "service", "flag")


def _scan_field(position: int, name: str) -> str:
    field = f"f[{position}]"
    if name == "class":
        return f"CASE WHEN {field} = 'normal' THEN 'normal' ELSE 'attack' END AS class"
    if name in _TEXT_FIELDS:
        return f"{field} AS {name}"
    return f"CASE WHEN regexp_full_match({field}, '-?[0-9]+(\\.[0-9]*)?') THEN {field}::DOUBLE END AS \"{name}\""


DESCRIPTOR_CSV_SCAN_SQL = (
    "WITH l AS (SELECT line_id, source, string_split(line, ',') AS f FROM netconn_lines WHERE line <> '')\n"
    "SELECT line_id, source,\n       "
    + ",\n       ".join(_scan_field(i, n) for i, n in enumerate(CONNECTION_FILE_COLUMNS, start=1) if n != "level")
    + "\nFROM l\n"
)

MALFORMED_LINE_REPORT_SQL = """
WITH l AS (
  SELECT line_id, source, line, CASE WHEN line = '' THEN [] ELSE string_split(line, ',') END AS f
  FROM netconn_lines),
spec AS (
  SELECT position, name FROM field_specs
  WHERE dataset = 'kdd' AND name NOT IN ('protocol_type', 'service', 'flag', 'class')),
width AS (SELECT count(*) AS w FROM field_specs WHERE dataset = 'kdd'),
bad AS (
  SELECT l.line_id, min(spec.position) AS pos
  FROM l JOIN spec ON spec.position <= len(l.f)
  WHERE NOT regexp_full_match(l.f[spec.position], '-?[0-9]+(\\.[0-9]*)?')
  GROUP BY l.line_id),
r AS (
  SELECT l.line_id, l.source, len(l.f)::INTEGER AS n_fields,
         CASE WHEN l.line = '' THEN 'empty' WHEN len(l.f) < w THEN 'missing_fields'
              WHEN len(l.f) > w THEN 'extra_fields' WHEN bad.pos IS NOT NULL THEN 'bad_number' END AS problem,
         bad.pos
  FROM l CROSS JOIN width LEFT JOIN bad ON bad.line_id = l.line_id)
SELECT r.line_id, r.source, r.n_fields, r.problem,
       CASE WHEN r.problem = 'bad_number' THEN spec.name END AS bad_field
FROM r LEFT JOIN spec ON spec.position = r.pos
WHERE r.problem IS NOT NULL
"""

_NUMBER_RE = "(-?[0-9]+(?:\\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|NaN)"

_INGEST_CTE = f"""
t AS (
  SELECT line_id, log_file, line,
         CASE WHEN regexp_full_match(line, 'Dataset: (.+)') THEN 'dataset'
              WHEN regexp_full_match(line, 'Train dataset: (.+); Test dataset: (.+)') THEN 'pair'
              WHEN regexp_full_match(line, 'chiSqNum: (-?[0-9]+) {_NUMBER_RE} {_NUMBER_RE}') THEN 'k' END AS kind,
         row_number() OVER (PARTITION BY log_file ORDER BY line_id) AS idx
  FROM result_lines),
s AS (
  SELECT *, sum(CASE WHEN kind = 'dataset' THEN 1 ELSE 0 END)
              OVER (PARTITION BY log_file ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS run_seq
  FROM t),
b AS (
  SELECT log_file, run_seq,
         max(CASE WHEN kind = 'dataset' THEN regexp_extract(line, 'Dataset: (.+)', 1) END) AS dataset,
         arg_min(CASE WHEN kind = 'pair' THEN line END, CASE WHEN kind <> 'dataset' THEN idx END) AS pair_line
  FROM s WHERE run_seq > 0 GROUP BY log_file, run_seq),
ingested AS (
  SELECT regexp_replace(s.log_file, '\\.log$', '') AS model, s.run_seq::INTEGER AS run_seq, b.dataset,
         nullif(regexp_extract(b.pair_line, 'Train dataset: (.+); Test dataset: (.+)', 1), '') AS train_source,
         nullif(regexp_extract(b.pair_line, 'Train dataset: (.+); Test dataset: (.+)', 2), '') AS test_source,
         regexp_extract(s.line, '^chiSqNum: (-?[0-9]+) (\\S+) (\\S+)$', 1)::INTEGER AS k,
         CASE WHEN regexp_extract(s.line, '^chiSqNum: (-?[0-9]+) (\\S+) (\\S+)$', 2) = 'NaN' THEN NULL
              ELSE regexp_extract(s.line, '^chiSqNum: (-?[0-9]+) (\\S+) (\\S+)$', 2)::DOUBLE END AS auroc,
         CASE WHEN regexp_extract(s.line, '^chiSqNum: (-?[0-9]+) (\\S+) (\\S+)$', 3) = 'NaN' THEN NULL
              ELSE regexp_extract(s.line, '^chiSqNum: (-?[0-9]+) (\\S+) (\\S+)$', 3)::DOUBLE END AS aupr
  FROM s LEFT JOIN b ON b.log_file = s.log_file AND b.run_seq = s.run_seq
  WHERE s.kind = 'k' AND s.run_seq > 0)
"""

RESULT_LOG_INGEST_SQL = f"""
WITH {_INGEST_CTE}
SELECT model, run_seq, dataset, train_source, test_source, k, auroc, aupr FROM ingested
"""

RESULTS_SUMMARY_SQL = f"""
WITH {_INGEST_CTE},
r AS (SELECT * FROM ingested WHERE auroc IS NOT NULL),
best AS (
  SELECT dataset, train_source, test_source, model, count(DISTINCT run_seq) AS runs, max(auroc) AS best_auroc
  FROM r GROUP BY ALL),
bk AS (
  SELECT best.*, (SELECT min(k) FROM r WHERE r.dataset IS NOT DISTINCT FROM best.dataset
                    AND r.train_source IS NOT DISTINCT FROM best.train_source
                    AND r.test_source IS NOT DISTINCT FROM best.test_source
                    AND r.model = best.model AND r.auroc = best.best_auroc) AS best_k
  FROM best)
SELECT dataset, train_source, test_source, model, runs, best_auroc, best_k::INTEGER AS best_k,
       (SELECT max(aupr) FROM r WHERE r.dataset IS NOT DISTINCT FROM bk.dataset
          AND r.train_source IS NOT DISTINCT FROM bk.train_source
          AND r.test_source IS NOT DISTINCT FROM bk.test_source
          AND r.model = bk.model AND r.auroc = bk.best_auroc AND r.k = bk.best_k) AS aupr_at_best
FROM bk
"""

BEST_K_PER_RUN_SQL = f"""
WITH {_INGEST_CTE},
info AS (
  SELECT model, run_seq, any_value(dataset) AS dataset, any_value(train_source) AS train_source,
         any_value(test_source) AS test_source, count(*) AS ks
  FROM ingested GROUP BY model, run_seq),
ranked AS (
  SELECT model, run_seq, k, auroc, aupr,
         row_number() OVER (PARTITION BY model, run_seq ORDER BY auroc DESC, k ASC, aupr DESC NULLS LAST) AS rn
  FROM ingested WHERE auroc IS NOT NULL)
SELECT i.model, i.run_seq, i.dataset, i.train_source, i.test_source, i.ks,
       r.k AS best_k, r.auroc AS best_auroc, r.aupr AS aupr_at_best
FROM info i LEFT JOIN ranked r ON r.model = i.model AND r.run_seq = i.run_seq AND r.rn = 1
"""

RESULTS_SINK_SQL = f"""
WITH {_INGEST_CTE},
blocks AS (
  SELECT model, run_seq, any_value(dataset) AS dataset, any_value(train_source) AS train_source,
         any_value(test_source) AS test_source, count(*) + 2 AS n_lines
  FROM ingested GROUP BY model, run_seq),
offs AS (
  SELECT *, sum(n_lines) OVER (PARTITION BY model ORDER BY run_seq ROWS UNBOUNDED PRECEDING) - n_lines AS before
  FROM blocks),
body AS (
  SELECT i.model, o.before, i.k, i.auroc, i.aupr,
         row_number() OVER (PARTITION BY i.model, i.run_seq
                            ORDER BY i.k, i.auroc ASC NULLS FIRST, i.aupr ASC NULLS FIRST) AS pos
  FROM ingested i JOIN offs o ON o.model = i.model AND o.run_seq = i.run_seq),
lines AS (
  SELECT model || '.log' AS log_file, before + 1 AS line_no, 'Dataset: ' || coalesce(dataset, '') AS line FROM offs
  UNION ALL
  SELECT model || '.log', before + 2,
         'Train dataset: ' || coalesce(train_source, '') || '; Test dataset: ' || coalesce(test_source, '') FROM offs
  UNION ALL
  SELECT model || '.log', before + 2 + pos,
         'chiSqNum: ' || k || ' ' || coalesce(auroc::VARCHAR, 'NaN') || ' ' || coalesce(aupr::VARCHAR, 'NaN') FROM body)
SELECT log_file, line_no::INTEGER AS line_no, line FROM lines
"""
