"""Quantiles from mergeable sketches (KLL), joined in two levels.

Tasks sketch their own rows; the sketches of up to ``MERGE_WIDTH`` tasks are merged
together, and what remains is merged per group. So no task ever merges one sketch per
input partition, and nothing is sorted. Groups of fewer rows than a sketch holds give exact
quantiles; beyond that the rank error is about 0.0005 of the group, and reruns may differ
within it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 8_192
MERGE_WIDTH = 100


def quantile_sketches(rows: DataFrame, values: Mapping[str, Column], group_cols: Sequence[str] = (), size: int = SKETCH_SIZE) -> DataFrame:
    """One row per group and named value: group columns, name, n (its non-null rows), sketch."""
    part = F.floor(F.spark_partition_id() / F.lit(MERGE_WIDTH)).alias("__part")
    named = rows.select(*group_cols, part, *[v.cast("double").alias(f"__v{i}") for i, v in enumerate(values.values())])
    sums = [[F.count(f"__v{i}").alias(f"__n{i}"), F.kll_sketch_agg_double(f"__v{i}", size).alias(f"__s{i}")] for i in range(len(values))]
    first = named.groupBy(*group_cols, "__part").agg(*[c for pair in sums for c in pair])
    each = [F.struct(F.lit(v).alias("name"), F.col(f"__n{i}").alias("n"), F.col(f"__s{i}").alias("sketch")) for i, v in enumerate(values)]
    merged = first.select(*group_cols, F.inline(F.array(*each))).groupBy(*group_cols, "name")
    return merged.agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", size).alias("sketch"))


def quantiles_of(sketch: str, n: str, shares: Sequence[float]) -> Column:
    """For each share the least value with at least that share of the rows at or below it; null without rows."""
    return F.when(F.col(n) > 0, F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit(float(s)) for s in shares])))
