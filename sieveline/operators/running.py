"""Distributed running sums within ordered groups.

A window ``partitionBy(group).orderBy(...)`` places a whole group on one task,
which breaks down when one group (one model's test scores, one hot service, one
log file) holds a large share of the rows. Here the rows are range-partitioned
on (group, order) instead, so a big group is spread over many tasks:

1. ``repartitionByRange`` over the group and order columns, with each row's
   slice (partition) number written into a reliable checkpoint in the shared
   folder. Range bounds come from sampling, so the slice numbers must be
   materialised once; two independent evaluations could sample different
   bounds and disagree;
2. a running sum inside each (group, partition) slice;
3. per-slice totals, a small table with at most one row per (group, slice),
   turned into offsets: the sum of all earlier slices of the same group;
4. offsets added to the in-slice sums, giving the running sum over the whole
   group. Up to ``INLINE_OFFSETS`` slices the offsets are applied as literals, found
   by slice number and then among the groups of that slice; beyond that they are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieveline.session import checkpoint

_PID = "__slice"
# Up to this many (group, slice) pairs the offsets travel as literals; beyond it, by a join.
INLINE_OFFSETS = 100_000


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    value_cols: Sequence[str],
    prefix: str = "cum_",
    num_partitions: int | None = None,
    total_prefix: str | None = None,
) -> DataFrame:
    """Add ``<prefix><v>``: the inclusive running sum of each value column.

    With ``total_prefix`` also ``<total_prefix><v>``, its sum over the whole group. It comes from
    the slices' totals too, so rows of a large group never meet for it.

    Rows are ordered by ``order_cols`` within each group of ``group_cols``; the
    order must be total within a group (reduce ties before calling). Group keys
    may be null; a null key is a group of its own.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = list(group_cols)
    ranked = checkpoint(
        df.repartitionByRange(n, *[F.col(g) for g in group_cols], *order_cols).withColumn(
            _PID, F.spark_partition_id()
        )
    )
    slice_keys = group_cols + [_PID]
    in_slice = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = ranked.groupBy(*slice_keys).agg(*[F.sum(v).alias(f"__tot_{v}") for v in value_cols])
    local = ranked.select("*", *[F.sum(v).over(in_slice).alias(f"__loc_{v}") for v in value_cols])
    # at most one row per slice and group
    found = totals.limit(INLINE_OFFSETS + 1).collect()
    if 0 < len(found) <= INLINE_OFFSETS:
        # a column of its own, so that each row looks its sums up once
        placed = local.withColumn("__sums", _inline_sums(found, group_cols, value_cols))
        return placed.select(
            *df.columns,
            *[(F.col(f"__loc_{v}") + F.col(f"__sums.off_{v}")).alias(f"{prefix}{v}") for v in value_cols],
            *[F.col(f"__sums.sum_{v}").alias(f"{total_prefix}{v}") for v in value_cols if total_prefix is not None],
        )
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    table = totals.select(
        *[F.col(k).alias(f"__o_{k}") for k in slice_keys],
        *[F.coalesce(F.sum(f"__tot_{v}").over(before), F.lit(0)).alias(f"__off_{v}") for v in value_cols],
        *[F.sum(f"__tot_{v}").over(Window.partitionBy(*group_cols)).alias(f"__sum_{v}") for v in value_cols],
    )
    cond = F.lit(True)
    for k in slice_keys:
        cond = cond & local[k].eqNullSafe(table[f"__o_{k}"])
    joined = local.join(table, cond, "inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"__loc_{v}") + F.col(f"__off_{v}")).alias(f"{prefix}{v}") for v in value_cols],
        *[F.col(f"__sum_{v}").alias(f"{total_prefix}{v}") for v in value_cols if total_prefix is not None],
    )


def _slice_key(values) -> str:
    return "\x1f".join("\x00" if v is None else str(v) for v in values)


def _slice_key_expr(cols: Sequence[str]) -> Column:
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in cols]
    return F.concat_ws("\x1f", *parts)


def _inline_sums(rows, group_cols: Sequence[str], value_cols: Sequence[str]) -> Column:
    """Per value column: the sum of all earlier slices of the row's group (``off_``), and of all its slices (``sum_``)."""
    by_group: dict[tuple, list] = {}
    for r in rows:
        by_group.setdefault(tuple(r[g] for g in group_cols), []).append(r)
    slices: list[list[Column]] = [[] for _ in range(1 + max(r[_PID] for r in rows))]
    for g, own in by_group.items():
        whole = {v: sum(r[f"__tot_{v}"] or 0 for r in own) for v in value_cols}
        running = dict.fromkeys(value_cols, 0)
        for r in sorted(own, key=lambda r: r[_PID]):
            sums = [F.lit(running[v]).cast("long").alias(f"off_{v}") for v in value_cols]
            sums += [F.lit(whole[v]).cast("long").alias(f"sum_{v}") for v in value_cols]
            slices[r[_PID]] += [F.lit(_slice_key(g)), F.struct(*sums)]
            for v in value_cols:
                running[v] += r[f"__tot_{v}"] or 0
    groups = F.get(F.array(*[F.create_map(*s) if s else F.lit(None) for s in slices]), F.col(_PID))
    return F.try_element_at(groups, _slice_key_expr(group_cols))
