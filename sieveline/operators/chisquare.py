"""Pearson chi-square test of each feature against a binary label, and ranking.

Every distinct value of a feature is a category (no binning, no cap on the
number of values). The data is reduced in two grouped aggregates:

* cells: one row per (feature, value) with the counts of each class, built from
  an unpivot of the feature columns with partial aggregation before the shuffle;
* per-feature totals (one row per feature, so its size is fixed by the schema),
  joined back to the cells to form expected counts.

Only one row per feature reaches the driver, where the p-value is computed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieveline.functions.stats import chi2_survival
from sieveline.operators.running import running_totals

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("distinct_values", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("statistic", T.DoubleType()),
        T.StructField("dof", T.LongType()),
        T.StructField("p_value", T.DoubleType()),
    ]
)


def contingency_cells(df: DataFrame, features: Sequence[str], label_col: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """(position, feature, num, txt, o0, o1): class counts per non-null feature value.

    Numeric features fill ``num``, text features ``txt``; the label must be 0/1.
    Positions are 1-based in the order given. With ``by`` the counts are also split by these columns.
    """
    types = dict(df.dtypes)
    structs = []
    for i, f in enumerate(features, start=1):
        is_text = types[f] == "string"
        structs.append(
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f).alias("feature"),
                (F.lit(None).cast("double") if is_text else F.col(f).cast("double")).alias("num"),
                (F.col(f) if is_text else F.lit(None).cast("string")).alias("txt"),
            )
        )
    y = F.col(label_col) == F.lit(1.0)
    exploded = df.select(F.explode(F.array(*structs)).alias("c"), y.alias("y"), *by).select("c.*", "y", *by)
    return (
        exploded.where(F.col("num").isNotNull() | F.col("txt").isNotNull())
        .groupBy(*by, "position", "feature", "num", "txt")
        .agg(
            F.sum(F.when(F.col("y"), 0).otherwise(1)).cast("bigint").alias("o0"),
            F.sum(F.when(F.col("y"), 1).otherwise(0)).cast("bigint").alias("o1"),
        )
    )


def chi_square_from_cells(cells: DataFrame) -> DataFrame:
    """Per feature: distinct_values, rows, statistic and dof from contingency cells.

    Expected counts need per-feature totals; those form one row per feature and
    are joined back with a broadcast whose size is bounded by the feature count.
    """
    feat = cells.groupBy("position", "feature").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum("o0").alias("c0"),
        F.sum("o1").alias("c1"),
    )
    feat = feat.withColumn("rows", F.col("c0") + F.col("c1"))
    joined = cells.join(F.broadcast(feat), ["position", "feature"])
    r = F.col("o0") + F.col("o1")
    n = F.col("rows").cast("double")
    e0 = r * F.col("c0") / n
    e1 = r * F.col("c1") / n
    term = F.when(e0 > 0, (F.col("o0") - e0) ** 2 / e0).otherwise(0.0) + F.when(
        e1 > 0, (F.col("o1") - e1) ** 2 / e1
    ).otherwise(0.0)
    stats = joined.groupBy("position", "feature").agg(
        F.first("distinct_values").alias("distinct_values"),
        F.first("rows").alias("rows"),
        F.first("c0").alias("c0"),
        F.first("c1").alias("c1"),
        F.sum(term).alias("raw_statistic"),
    )
    classes = (F.col("c0") > 0).cast("int") + (F.col("c1") > 0).cast("int")
    dof = ((F.col("distinct_values") - 1) * (classes - 1)).cast("bigint")
    return stats.select(
        "feature",
        F.col("position").cast("int").alias("position"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        F.col("rows").cast("bigint").alias("rows"),
        F.when(dof > 0, F.col("raw_statistic")).otherwise(0.0).alias("statistic"),
        dof.alias("dof"),
    )


def with_p_values(stats: DataFrame, features: Sequence[str]) -> list[dict]:
    """Collect the per-feature statistics (one row per feature) and add p-values.

    A feature without any value has no cells; it gets statistic 0 and p-value 1.
    """
    found = {r["feature"]: r.asDict() for r in stats.collect()}
    rows = []
    for i, f in enumerate(features, start=1):
        empty = {"feature": f, "position": i, "distinct_values": 0, "rows": 0, "statistic": 0.0, "dof": 0}
        d = found.get(f, empty)
        d["p_value"] = chi2_survival(d["statistic"], d["dof"]) if d["dof"] > 0 else 1.0
        rows.append(d)
    return rows


def chi_square_scores(df: DataFrame, features: Sequence[str], label_col: str = "label") -> list[dict]:
    """Statistic, dof and p-value for each feature, as dictionaries in feature order."""
    # totals and terms both read the cells, which would otherwise be counted twice
    cells = contingency_cells(df, features, label_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return with_p_values(chi_square_from_cells(cells), features)
    finally:
        cells.unpersist()


def scores_frame(spark: SparkSession, scores: list[dict]) -> DataFrame:
    cols = [f.name for f in SCORE_SCHEMA.fields]
    return spark.createDataFrame([tuple(s[c] for c in cols) for s in scores], SCORE_SCHEMA)


def rank_order(scores: list[dict]) -> list[dict]:
    """Best first: p-value rounded to 6 places ascending, statistic descending, position ascending."""
    return sorted(scores, key=lambda s: (round(s["p_value"], 6), -s["statistic"], s["position"]))


def select_top_k(scores: list[dict], k: int) -> list[str]:
    """The k best features, returned in their original (position) order; k above the count keeps all."""
    best = rank_order(scores)[: max(0, k)]
    return [s["feature"] for s in sorted(best, key=lambda s: s["position"])]


def binned_cells(cells: DataFrame, bins: int = 10) -> DataFrame:
    """Regroup numeric cells into equal-frequency bins.

    A value's bin is floor(bins * (r - 1) / n), where r is the 1-based position of
    the value's first occurrence in ascending order, so equal values share a bin.
    Positions come from a distributed running count over the distinct values.
    """
    c = cells.where(F.col("num").isNotNull()).withColumn("cnt", F.col("o0") + F.col("o1"))
    ranked = running_totals(c, ["position", "feature"], [F.col("num").asc()], ["cnt"], total_prefix="n_")
    first_pos = F.col("cum_cnt") - F.col("cnt") + 1
    bin_ = F.floor(F.lit(float(bins)) * (first_pos - 1) / F.col("n_cnt"))
    return (
        ranked.withColumn("bin", bin_.cast("double"))
        .groupBy("position", "feature", F.col("bin").alias("num"))
        .agg(F.sum("o0").alias("o0"), F.sum("o1").alias("o1"))
        .withColumn("txt", F.lit(None).cast("string"))
        .select("position", "feature", "num", "txt", "o0", "o1")
    )
