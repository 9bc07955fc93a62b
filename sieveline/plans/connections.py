"""Jobs over the landed connection records (the ``netconn`` table).

Each public function takes a session and the folder holding the tables and
returns a DataFrame. Sources are the files a record came from: ``train_full``,
``train_20pct``, ``test_full`` and ``test_21``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline.functions.columns import all_not_null, binary_class, positive_label
from sieveline.operators.chisquare import (
    binned_cells,
    chi_square_from_cells,
    chi_square_scores as chi_square_stats,
    contingency_cells,
    rank_order,
    scores_frame,
    select_top_k,
    with_p_values,
)
from sieveline.operators.features import CategoryCodes, category_counts, fit_category_codes
from sieveline.operators.metrics import confusion_counts, curve_areas
from sieveline.operators.models import bayes_spec, fit_linear_svm, fit_logistic, naive_bayes_sums, score_many
from sieveline.operators.quantiles import quantile_sketches, quantiles_of
from sieveline.plans.experiment import feature_sets, sweep
from sieveline.plans.prepare import (
    PreparedSet,
    connection_features,
    numeric_features,
    prepare_connections,
    text_features,
)
from sieveline.session import read_table

TRAIN_FULL = "train_full"
TEST_FULL = "test_full"
TRAIN_SOURCES = ("train_full", "train_20pct")


def load_netconn(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "netconn")


def _src(name: str):
    return F.col("source") == F.lit(name)


def prepared_full(spark: SparkSession, data_dir: str) -> PreparedSet:
    """train_full / test_full rows with codes fitted on every train_full row, scaled on kept train rows."""
    net = load_netconn(spark, data_dir)
    return prepare_connections(net, _src(TRAIN_FULL), _src(TEST_FULL), "conn_id", code_rows=net.where(_src(TRAIN_FULL)))


# --- labels and classes ------------------------------------------------------


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its stored class and the exact-match binary class."""
    net = load_netconn(spark, data_dir)
    return net.select("conn_id", "class", binary_class("class").alias("binary_class"))


def canonical_class() -> Column:
    """The stored class without case, outer white space and one trailing full stop."""
    return F.regexp_replace(F.regexp_replace(F.lower(F.col("class")), r"(?U)^\s+|\s+$", ""), r"\.$", "")


def class_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored class spelling: rows, binary class, canonical form and whether it only looks normal."""
    net = load_netconn(spark, data_dir)
    counts = net.groupBy("class").agg(F.count(F.lit(1)).alias("rows"))
    out = counts.select(
        "class",
        "rows",
        binary_class("class").alias("binary_class"),
        canonical_class().alias("canonical"),
    )
    return out.withColumn(
        "suspect", F.coalesce((F.col("canonical") == "normal") & (F.col("binary_class") == "attack"), F.lit(False))
    )


def _class_counts(net: DataFrame) -> DataFrame:
    is_normal = F.col("class") == F.lit("normal")
    return net.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(is_normal, 1).otherwise(0)).cast("bigint").alias("normal_rows"),
    ).withColumn("attack_rows", F.col("rows") - F.col("normal_rows"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: normal and attack rows, attack share and the class a frequency index codes first."""
    c = _class_counts(load_netconn(spark, data_dir))
    return c.select(
        "source",
        "rows",
        "normal_rows",
        "attack_rows",
        (F.col("attack_rows") / F.col("rows")).alias("attack_share"),
        F.when(F.col("attack_rows") >= F.col("normal_rows"), "attack").otherwise("normal").alias("majority"),
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and binary class: rows and the code a per-file frequency index gives it."""
    c = _class_counts(load_netconn(spark, data_dir))
    attack_first = F.col("attack_rows") >= F.col("normal_rows")
    rows = c.select(
        "source",
        F.explode(
            F.array(
                F.struct(F.lit("attack").alias("binary_class"), F.col("attack_rows").alias("rows"),
                         F.when(attack_first, 0).otherwise(1).alias("code")),
                F.struct(F.lit("normal").alias("binary_class"), F.col("normal_rows").alias("rows"),
                         F.when(attack_first, 1).otherwise(0).alias("code")),
            )
        ).alias("s"),
    ).select("source", "s.binary_class", "s.rows", F.col("s.code").cast("int").alias("code"))
    return rows.where(F.col("rows") > 0)


def service_attack_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack share per (file, service), service text exact and null its own group."""
    net = load_netconn(spark, data_dir)
    attack = F.when(F.col("class") == F.lit("normal"), 0).otherwise(1)
    return (
        net.groupBy("source", "service")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(attack).cast("bigint").alias("attack_rows"))
        .withColumn("attack_share", F.col("attack_rows") / F.col("rows"))
    )


def predefined_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test taken from two files of one schema, each row tagged."""
    net = load_netconn(spark, data_dir)
    return net.where(F.col("source").isin(TRAIN_FULL, TEST_FULL)).select(
        "conn_id", "source", _src(TRAIN_FULL).alias("is_train")
    )


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records reduced to id, file, the 41 features in descriptor order and the binary class.

    Columns that are neither features nor the label (capture time, level) are
    dropped; the feature list is every remaining column.
    """
    net = load_netconn(spark, data_dir)
    return net.select("conn_id", "source", *connection_features(net), binary_class("class").alias("class"))


# --- categories --------------------------------------------------------------


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the text features fitted on train_full, most frequent first."""
    net = load_netconn(spark, data_dir)
    text = text_features(net, connection_features(net))
    return fit_category_codes(net.where(_src(TRAIN_FULL)), text)


def contingency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """train_full rows per (text feature, value, binary class); null values form their own group."""
    net = load_netconn(spark, data_dir).where(_src(TRAIN_FULL))
    text = text_features(net, connection_features(net))
    stacked = net.select(
        binary_class("class").alias("binary_class"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in text])).alias("kv"),
    )
    return stacked.groupBy("kv.column", "kv.value", "binary_class").agg(F.count(F.lit(1)).alias("rows")).select(
        "column", "value", "binary_class", "rows"
    )


def unseen_test_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values that a test file holds but train_full never shows."""
    net = load_netconn(spark, data_dir)
    text = text_features(net, connection_features(net))
    train_values = category_counts(net.where(_src(TRAIN_FULL)), text).select("column", "category")
    test = net.where(F.col("source").isin("test_full", "test_21"))
    stacked = test.select(
        "source",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("category")) for c in text])).alias("kv"),
    ).select("kv.column", "kv.category", "source").where(F.col("category").isNotNull())
    counted = stacked.groupBy("column", "category", "source").agg(F.count(F.lit(1)).alias("rows"))
    return counted.join(train_values, ["column", "category"], "left_anti").select("column", "category", "source", "rows")


# --- feature profiles ----------------------------------------------------------


def _long_values(net: DataFrame, feats: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """(keep..., feature, value) with every feature value as text (numbers via their exact string form)."""
    types = dict(net.dtypes)
    return net.select(
        *keep,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        (F.col(c) if types[c] == "string" else F.col(c).cast("string")).alias("value"),
                    )
                    for c in feats
                ]
            )
        ).alias("kv"),
    ).select(*keep, "kv.feature", "kv.value")


def constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features that take at most one distinct non-null value on train_full."""
    net = load_netconn(spark, data_dir).where(_src(TRAIN_FULL))
    feats = connection_features(net)
    per_value = _long_values(net, feats).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    per_feature = per_value.groupBy("feature").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("non_null_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_rows"),
        F.count(F.col("value")).alias("distinct"),
    )
    return per_feature.where(F.col("distinct") <= 1).select("feature", "non_null_rows", "null_rows")


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric feature and file: rows, nulls, distinct, min, max, mean, sample stddev."""
    net = load_netconn(spark, data_dir)
    feats = numeric_features(net, connection_features(net))
    long = net.select(
        "source",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in feats])).alias("kv"),
    ).select("kv.feature", "source", "kv.value")
    return long.groupBy("feature", "source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("bigint").alias("nulls"),
        F.countDistinct("value").alias("distinct"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of every numeric feature over all records, as cut points for binning; rank error below 0.001."""
    net = load_netconn(spark, data_dir)
    shares = [round(0.1 * i, 1) for i in range(1, 10)]
    sketches = quantile_sketches(net, {c: F.col(c) for c in numeric_features(net, connection_features(net))})
    pairs = F.arrays_zip(F.array(*map(F.lit, shares)).alias("q"), quantiles_of("sketch", "n", shares).alias("value"))
    return sketches.select(F.col("name").alias("feature"), F.inline(pairs).alias("q", "value"))


def approx_distinct_values(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per feature and file.

    One sketch per (feature, file) over a long (feature, value) form, with
    partial aggregation before the shuffle.
    """
    net = load_netconn(spark, data_dir)
    feats = connection_features(net)
    long = _long_values(net, feats, ("source",))
    return long.groupBy("feature", "source").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct")
    )


# --- chi-square ------------------------------------------------------------------


def _raw_labelled(net: DataFrame) -> DataFrame:
    return net.withColumn("label", positive_label("class"))


def chi_square_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square of each feature against the binary class on train_full, every value a category."""
    net = load_netconn(spark, data_dir)
    feats = connection_features(net)
    scores = chi_square_stats(_raw_labelled(net.where(_src(TRAIN_FULL))), feats)
    return scores_frame(spark, scores)


def _ranks(df: DataFrame, feats: list[str]) -> list[dict]:
    return rank_order(chi_square_stats(df, feats))


RANK_SCHEMA = "train_source string, rank int, feature string, position int"


def chi_square_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature ranking of each train file: p-value (6 places), then statistic, then position."""
    net = load_netconn(spark, data_dir)
    feats = connection_features(net)
    rows = []
    for source in TRAIN_SOURCES:
        ranked = _ranks(_raw_labelled(net.where(_src(source))), feats)
        rows += [(source, i, s["feature"], s["position"]) for i, s in enumerate(ranked, start=1)]
    return spark.createDataFrame(rows, RANK_SCHEMA)


def selected_features_by_k(spark: SparkSession, data_dir: str, ks=range(4, 41, 2)) -> DataFrame:
    """Per train file and k: the features the sweep trains on, in descriptor order.

    One ranking per file (chi-square on its rows, every value a category); the
    selection for k is the k best, so each k's set contains the previous one.
    """
    net = load_netconn(spark, data_dir)
    feats = connection_features(net)
    rows = []
    for source in TRAIN_SOURCES:
        scores = chi_square_stats(_raw_labelled(net.where(_src(source))), feats)
        positions = {s["feature"]: s["position"] for s in scores}
        for k in ks:
            rows += [(source, int(k), positions[f], f) for f in select_top_k(scores, k)]
    return spark.createDataFrame(rows, "train_source string, k int, position int, feature string")


def chi_square_rank_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each feature fitted on train_full against the rank fitted on test_full."""
    net = load_netconn(spark, data_dir)
    feats = connection_features(net)
    train = {s["feature"]: i for i, s in enumerate(_ranks(_raw_labelled(net.where(_src(TRAIN_FULL))), feats), 1)}
    test = {s["feature"]: i for i, s in enumerate(_ranks(_raw_labelled(net.where(_src(TEST_FULL))), feats), 1)}
    rows = [(f, train[f], test[f], test[f] - train[f]) for f in feats]
    return spark.createDataFrame(rows, "feature string, train_rank int, test_rank int, shift int")


def binned_chi_square_scores(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Chi-square of each numeric feature after ten equal-frequency bins on train_full."""
    net = load_netconn(spark, data_dir)
    feats = numeric_features(net, connection_features(net))
    cells = contingency_cells(_raw_labelled(net.where(_src(TRAIN_FULL))), feats)
    stats = with_p_values(chi_square_from_cells(binned_cells(cells, bins)), feats)
    rows = [(s["feature"], int(s["distinct_values"]), s["statistic"], s["dof"], s["p_value"]) for s in stats]
    return spark.createDataFrame(rows, "feature string, bins int, statistic double, dof bigint, p_value double")


# --- prepared vectors and models -------------------------------------------------------


def vector_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 41 features as one vector per kept row, text features replaced by train codes."""
    net = load_netconn(spark, data_dir)
    train = _src(TRAIN_FULL)
    feats = connection_features(net)
    text = text_features(net, feats)
    kept = net.where(train | _src(TEST_FULL)).where(all_not_null(numeric_features(net, feats)))
    codes = CategoryCodes.fit(net.where(train), text)
    coded = codes.apply(kept.select("conn_id", train.alias("is_train"), *feats), text)
    return coded.select("conn_id", "is_train", F.array(*[F.col(c).cast("double") for c in feats]).alias("features"))


def feature_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes, vector and standard-deviation scaling fitted on train_full, applied to both files."""
    return prepared_full(spark, data_dir).vectors()


def _top_features(prep: PreparedSet, k: int) -> list[str]:
    return select_top_k(chi_square_stats(prep.train(), prep.features), k)


def chi_square_selected_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Prepared vectors reduced to the k best chi-square features of the prepared train rows."""
    prep = prepared_full(spark, data_dir)
    return prep.vectors(_top_features(prep, k))


def _weights_frame(spark, prep: PreparedSet, feats: list[str], values: list[float], name: str) -> DataFrame:
    pos = {f: i for i, f in enumerate(prep.features, start=1)}
    rows = [(f, pos[f], float(v)) for f, v in zip(feats, values)]
    return spark.createDataFrame(rows, f"feature string, position int, {name} double")


def kdd_svm_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Linear SVM weights on the k best prepared train features."""
    prep = prepared_full(spark, data_dir)
    train = prep.train()
    feats = select_top_k(chi_square_stats(train, prep.features), k)
    fit = fit_linear_svm(train, {k: feats})[k]
    return _weights_frame(spark, prep, fit.features, fit.weights, "weight")


def kdd_logistic_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Unregularised logistic coefficients (no intercept) on the k best prepared train features."""
    prep = prepared_full(spark, data_dir)
    train = prep.train()
    feats = select_top_k(chi_square_stats(train, prep.features), k)
    fit = fit_logistic(train, {k: feats})[k]
    return _weights_frame(spark, prep, fit.features, fit.coefficients, "coefficient")


def kdd_naive_bayes_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes priors and per-feature log-probabilities over all prepared train features."""
    prep = prepared_full(spark, data_dir)
    model = naive_bayes_sums(prep.train(), prep.features).model(prep.features)
    rows = []
    for label in model.labels:
        for j, f in enumerate(model.features):
            rows.append((float(label), f, j + 1, model.prior_log[label], model.theta_log[label][j]))
    return spark.createDataFrame(rows, "label double, feature string, position int, prior_log double, theta_log double")


FLAGSHIP_SCHEMA = (
    "n_test bigint, tp bigint, fp bigint, fn bigint, tn bigint, auroc double, aupr double, accuracy double"
)


def attack_detection_bayes_top4(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Naive Bayes on the 4 best train features: test confusion counts, ROC/PR areas, accuracy.

    The prepared rows are persisted while the ranking, the class sums, the
    predictions and the metrics are computed (one scan of the records instead
    of one per pass); the one-row summary is then returned as a DataFrame.
    """
    prep = prepared_full(spark, data_dir)
    frame = prep.frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = frame.where(F.col("is_train"))
        feats = select_top_k(chi_square_stats(train, prep.features), k)
        model = naive_bayes_sums(train, prep.features).model(feats)
        predicted = frame.where(~F.col("is_train")).select("label", model.prediction().alias("prediction"))
        conf = confusion_counts(predicted, []).collect()[0]
        areas = curve_areas(predicted, [], score_col="prediction").collect()
    finally:
        frame.unpersist()
    tp, fp, fn, tn = (int(conf[c] or 0) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    auroc, aupr = (areas[0]["auroc"], areas[0]["aupr"]) if areas else (None, None)
    row = (n, tp, fp, fn, tn, auroc, aupr, (tp + tn) / n if n else None)
    return spark.createDataFrame([row], FLAGSHIP_SCHEMA)


def kdd_bayes_posterior_sweep(spark: SparkSession, data_dir: str, ks=range(4, 41, 2)) -> DataFrame:
    """Naive Bayes scored by posterior probability for each k: ROC and PR areas."""
    prep = prepared_full(spark, data_dir)
    # ranking, class sums and scores share one preparation; the areas rest on stored scores
    prep.frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = prep.train()
        sets = feature_sets(prep, list(ks), True, train)
        sums = naive_bayes_sums(train, prep.features)
        specs = [bayes_spec("bayes", k, sums.model(list(sets[k])), posterior=True) for k in ks]
        areas = curve_areas(score_many(prep.test(), specs), ["k"])
    finally:
        prep.frame.unpersist()
    return areas.select(F.col("k").cast("int").alias("k"), "auroc", "aupr")


def per_service_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service on train_full: rows, positives and the exact ROC area of serror_rate as a score."""
    net = load_netconn(spark, data_dir).where(_src(TRAIN_FULL)).where(F.col("serror_rate").isNotNull())
    scored = net.select("service", F.col("serror_rate").alias("score"), positive_label("class").alias("label"))
    areas = curve_areas(scored, ["service"])
    return areas.select(
        "service",
        (F.col("P") + F.col("N")).cast("bigint").alias("rows"),
        F.col("P").cast("bigint").alias("positives"),
        "auroc",
    )


def connection_sweep(spark: SparkSession, data_dir: str, train_source: str, test_source: str, ks, with_chi=True) -> DataFrame:
    """Sweep over netconn records (already landed as a table) for one train/test pair."""
    net = load_netconn(spark, data_dir)
    prep = prepare_connections(net, _src(train_source), _src(test_source), "conn_id", code_rows=net.where(_src(train_source)))
    return sweep(prep, ks, with_chi)



# --- reference SQL (DuckDB, tables as views under their names) --------------------------
# Independent statements of what some of the jobs above return, used by the tests.

BINARIZE_LABEL_SQL = """
SELECT conn_id, class, CASE WHEN class = 'normal' THEN 'normal' ELSE 'attack' END AS binary_class
FROM netconn
"""

CLASS_VALUE_AUDIT_SQL = """
WITH c AS (SELECT class, count(*) AS rows FROM netconn GROUP BY class),
k AS (
  SELECT class, rows,
         CASE WHEN class = 'normal' THEN 'normal' ELSE 'attack' END AS binary_class,
         regexp_replace(regexp_replace(lower(class), '^\\s+|\\s+$', '', 'g'), '\\.$', '') AS canonical
  FROM c)
SELECT class, rows, binary_class, canonical,
       coalesce(canonical = 'normal' AND binary_class = 'attack', false) AS suspect
FROM k
"""

CLASS_BALANCE_SQL = """
WITH c AS (
  SELECT source, count(*) AS rows, count(*) FILTER (WHERE class = 'normal') AS normal_rows
  FROM netconn GROUP BY source)
SELECT source, rows, normal_rows, rows - normal_rows AS attack_rows,
       (rows - normal_rows) / rows AS attack_share,
       CASE WHEN rows - normal_rows >= normal_rows THEN 'attack' ELSE 'normal' END AS majority
FROM c
"""

LABEL_INDEX_SQL = """
WITH c AS (
  SELECT source, count(*) FILTER (WHERE class = 'normal') AS normal_rows,
         count(*) FILTER (WHERE class IS DISTINCT FROM 'normal') AS attack_rows
  FROM netconn GROUP BY source),
u AS (
  SELECT source, 'attack' AS binary_class, attack_rows AS rows,
         CASE WHEN attack_rows >= normal_rows THEN 0 ELSE 1 END AS code FROM c
  UNION ALL
  SELECT source, 'normal', normal_rows, CASE WHEN attack_rows >= normal_rows THEN 1 ELSE 0 END FROM c)
SELECT source, binary_class, rows, code::INTEGER AS code FROM u WHERE rows > 0
"""

SERVICE_ATTACK_RATES_SQL = """
SELECT source, service, count(*) AS rows,
       count(*) FILTER (WHERE class IS DISTINCT FROM 'normal') AS attack_rows,
       count(*) FILTER (WHERE class IS DISTINCT FROM 'normal') / count(*) AS attack_share
FROM netconn GROUP BY source, service
"""

PREDEFINED_SPLIT_SQL = """
SELECT conn_id, source, source = 'train_full' AS is_train
FROM netconn WHERE source IN ('train_full', 'test_full')
"""

FEATURE_PROJECTION_SQL = """
SELECT conn_id, source, * EXCLUDE (conn_id, source, capture_ts, class, level),
       CASE WHEN class = 'normal' THEN 'normal' ELSE 'attack' END AS class
FROM netconn
"""

CATEGORY_INDEX_SQL = """
WITH t AS (SELECT protocol_type, service, flag FROM netconn WHERE source = 'train_full'),
c AS (
  SELECT 'protocol_type' AS "column", protocol_type AS category FROM t
  UNION ALL SELECT 'service', service FROM t
  UNION ALL SELECT 'flag', flag FROM t),
g AS (SELECT "column", category, count(*) AS rows FROM c WHERE category IS NOT NULL GROUP BY 1, 2)
SELECT "column", category, rows,
       (row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, category ASC) - 1)::INTEGER AS code
FROM g
"""

CONTINGENCY_COUNTS_SQL = """
WITH t AS (
  SELECT protocol_type, service, flag,
         CASE WHEN class = 'normal' THEN 'normal' ELSE 'attack' END AS binary_class
  FROM netconn WHERE source = 'train_full'),
c AS (
  SELECT 'protocol_type' AS "column", protocol_type AS value, binary_class FROM t
  UNION ALL SELECT 'service', service, binary_class FROM t
  UNION ALL SELECT 'flag', flag, binary_class FROM t)
SELECT "column", value, binary_class, count(*) AS rows FROM c GROUP BY 1, 2, 3
"""

UNSEEN_TEST_CATEGORIES_SQL = """
WITH c AS (
  SELECT source, 'protocol_type' AS "column", protocol_type AS category FROM netconn
  UNION ALL SELECT source, 'service', service FROM netconn
  UNION ALL SELECT source, 'flag', flag FROM netconn),
train AS (SELECT DISTINCT "column", category FROM c WHERE source = 'train_full' AND category IS NOT NULL)
SELECT "column", category, source, count(*) AS rows
FROM c
WHERE source IN ('test_full', 'test_21') AND category IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM train WHERE train."column" = c."column" AND train.category = c.category)
GROUP BY 1, 2, 3
"""

CONSTANT_FEATURES_SQL = """
WITH src AS (SELECT * EXCLUDE (conn_id, source, capture_ts, class, level) FROM netconn WHERE source = 'train_full'),
t AS (SELECT COLUMNS(*)::VARCHAR FROM src),
u AS (SELECT * FROM (UNPIVOT t ON COLUMNS(*) INTO NAME feature VALUE value)),
feats AS (SELECT column_name AS feature FROM (DESCRIBE src)),
f AS (SELECT feature, count(*) AS non_null_rows, count(DISTINCT value) AS d FROM u GROUP BY feature)
SELECT feats.feature, coalesce(f.non_null_rows, 0) AS non_null_rows,
       (SELECT count(*) FROM src) - coalesce(f.non_null_rows, 0) AS null_rows
FROM feats LEFT JOIN f ON f.feature = feats.feature
WHERE coalesce(f.d, 0) <= 1
"""

VECTOR_ASSEMBLE_SQL = """
WITH train AS (SELECT protocol_type, service, flag FROM netconn WHERE source = 'train_full'),
c AS (
  SELECT 'protocol_type' AS "column", protocol_type AS category FROM train
  UNION ALL SELECT 'service', service FROM train
  UNION ALL SELECT 'flag', flag FROM train),
g AS (SELECT "column", category, count(*) AS rows FROM c WHERE category IS NOT NULL GROUP BY 1, 2),
codes AS (
  SELECT "column", category, row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, category) - 1 AS code,
         count(*) OVER (PARTITION BY "column") AS n
  FROM g),
sizes AS (SELECT "column", max(n) AS n FROM codes GROUP BY 1),
kept AS (
  SELECT * FROM netconn
  WHERE source IN ('train_full', 'test_full')
    AND COLUMNS(* EXCLUDE (conn_id, source, capture_ts, class, level, protocol_type, service, flag)) IS NOT NULL),
coded AS (
  SELECT k.* REPLACE (
           coalesce(p.code, (SELECT n FROM sizes WHERE "column" = 'protocol_type'))::DOUBLE AS protocol_type,
           coalesce(s.code, (SELECT n FROM sizes WHERE "column" = 'service'))::DOUBLE AS service,
           coalesce(f.code, (SELECT n FROM sizes WHERE "column" = 'flag'))::DOUBLE AS flag)
  FROM kept k
  LEFT JOIN codes p ON p."column" = 'protocol_type' AND p.category = k.protocol_type
  LEFT JOIN codes s ON s."column" = 'service' AND s.category = k.service
  LEFT JOIN codes f ON f."column" = 'flag' AND f.category = k.flag)
SELECT conn_id, source = 'train_full' AS is_train,
       list_value(*COLUMNS(* EXCLUDE (conn_id, source, capture_ts, class, level)))::DOUBLE[] AS features
FROM coded
"""

_PREPARED_CTES = """
train AS (SELECT protocol_type, service, flag FROM netconn WHERE source = 'train_full'),
c AS (
  SELECT 'protocol_type' AS "column", protocol_type AS category FROM train
  UNION ALL SELECT 'service', service FROM train
  UNION ALL SELECT 'flag', flag FROM train),
g AS (SELECT "column", category, count(*) AS rows FROM c WHERE category IS NOT NULL GROUP BY 1, 2),
codes AS (
  SELECT "column", category, row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, category) - 1 AS code,
         count(*) OVER (PARTITION BY "column") AS n
  FROM g),
sizes AS (SELECT "column", max(n) AS n FROM codes GROUP BY 1),
kept AS (
  SELECT * FROM netconn
  WHERE source IN ('train_full', 'test_full')
    AND COLUMNS(* EXCLUDE (conn_id, source, capture_ts, class, level, protocol_type, service, flag)) IS NOT NULL),
coded AS (
  SELECT k.* REPLACE (
           coalesce(p.code, (SELECT n FROM sizes WHERE "column" = 'protocol_type'))::DOUBLE AS protocol_type,
           coalesce(s.code, (SELECT n FROM sizes WHERE "column" = 'service'))::DOUBLE AS service,
           coalesce(f.code, (SELECT n FROM sizes WHERE "column" = 'flag'))::DOUBLE AS flag)
  FROM kept k
  LEFT JOIN codes p ON p."column" = 'protocol_type' AND p.category = k.protocol_type
  LEFT JOIN codes s ON s."column" = 'service' AND s.category = k.service
  LEFT JOIN codes f ON f."column" = 'flag' AND f.category = k.flag),
vectors AS (
  SELECT conn_id, source = 'train_full' AS is_train,
         (CASE WHEN class = 'normal' THEN 0.0 ELSE 1.0 END)::DOUBLE AS label,
         list_value(*COLUMNS(* EXCLUDE (conn_id, source, capture_ts, class, level)))::DOUBLE[] AS features
  FROM coded),
spread AS (
  SELECT list(sd ORDER BY i) AS sds FROM (
    SELECT i, stddev_samp(features[i]) AS sd
    FROM vectors, range(1, 42) AS r(i) WHERE is_train GROUP BY i)),
prepared AS (
  SELECT conn_id, is_train, label,
         list_transform(range(1, len(features) + 1),
                        lambda i: CASE WHEN coalesce(sds[i], 0) = 0 THEN 0.0 ELSE features[i] / sds[i] END) AS features
  FROM vectors, spread
  )
"""

FEATURE_PREPARATION_SQL = f"""
WITH {_PREPARED_CTES}
SELECT conn_id, is_train, label, features FROM prepared
"""

KDD_NAIVE_BAYES_ALL_FEATURES_SQL = f"""
WITH {_PREPARED_CTES},
sums AS (
  SELECT label, i, sum(features[i]) AS s
  FROM prepared, range(1, 42) AS r(i) WHERE is_train GROUP BY label, i),
totals AS (SELECT label, sum(s) AS total FROM sums GROUP BY label),
counts AS (SELECT label, count(*) AS n_c FROM prepared WHERE is_train GROUP BY label),
everyone AS (SELECT count(*) AS n FROM prepared WHERE is_train)
SELECT sums.label, fs.name AS feature, sums.i::INTEGER AS position,
       ln((counts.n_c + 1) / (everyone.n + 2)) AS prior_log,
       ln((sums.s + 1) / (totals.total + 41)) AS theta_log
FROM sums
JOIN totals ON totals.label = sums.label
JOIN counts ON counts.label = sums.label
CROSS JOIN everyone
JOIN field_specs fs ON fs.dataset = 'kdd' AND fs.position = sums.i
"""

FEATURE_PROFILE_SQL = """
WITH src AS (SELECT * EXCLUDE (conn_id, capture_ts, class, level, protocol_type, service, flag) FROM netconn),
u AS (SELECT * FROM (UNPIVOT src ON COLUMNS(* EXCLUDE (source)) INTO NAME feature VALUE value)),
sources AS (SELECT source, count(*) AS rows FROM netconn GROUP BY source),
feats AS (SELECT DISTINCT feature FROM u),
stats AS (
  SELECT feature, source, count(*) AS non_null, count(DISTINCT value) AS "distinct", min(value) AS "min",
         max(value) AS "max", avg(value) AS mean, stddev_samp(value) AS stddev
  FROM u GROUP BY feature, source)
SELECT f.feature, s.source, s.rows, s.rows - coalesce(st.non_null, 0) AS nulls,
       coalesce(st."distinct", 0) AS "distinct", st."min", st."max", st.mean, st.stddev
FROM feats f CROSS JOIN sources s
LEFT JOIN stats st ON st.feature = f.feature AND st.source = s.source
"""

PER_SERVICE_ROC_AUC_SQL = """
WITH s AS (
  SELECT service, serror_rate AS score, CASE WHEN class = 'normal' THEN 0 ELSE 1 END AS y
  FROM netconn WHERE source = 'train_full' AND serror_rate IS NOT NULL),
d AS (SELECT service, score, sum(y) AS pos, count(*) - sum(y) AS neg FROM s GROUP BY service, score),
c AS (
  SELECT service, pos, neg,
         sum(pos) OVER (PARTITION BY service ORDER BY score DESC) AS tp,
         sum(neg) OVER (PARTITION BY service ORDER BY score DESC) AS fp,
         sum(pos) OVER (PARTITION BY service) AS p,
         sum(neg) OVER (PARTITION BY service) AS n
  FROM d)
SELECT service, (max(p) + max(n))::BIGINT AS rows, max(p)::BIGINT AS positives,
       CASE WHEN max(n) = 0 THEN 1.0 WHEN max(p) = 0 THEN 0.0
            ELSE sum(neg / n * (tp + tp - pos) / (2.0 * p)) END AS auroc
FROM c GROUP BY service
"""
