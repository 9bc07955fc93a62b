"""Mix sources to target weights by weighted fair queueing, with DataFrame functions only.

Each source's documents stand in a shuffled order. A document's virtual finish time
is the source's words up to and including it, divided by the source's target; further
passes over a source add its whole size. All copies are then taken in order of finish
time until the total budget is reached, so every source advances in proportion to its
target. Running sums are taken in two levels (slice totals, then rows within a slice),
so no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieveline.session import checkpoint, read_table

SPACES = r"[\x20\x09-\x0D]+"
ROWS_PER_SLICE = 2_000


def source_targets(sized: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """One row per source: its size, and its share of the total by weight.

    Weights repeat over the sources in code-point order, null last. A target stops at
    ``max_repeats`` times the source's size; the excess goes to the others by weight.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1).cast("double"))
    cap = F.col("source_size") * float(max_repeats)
    earlier = Window.orderBy("ratio", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    ranked = weighted.withColumns({"cap": cap, "ratio": cap / F.col("weight")}).withColumns(
        {
            "budget": F.sum("source_size").over(everything).cast("double"),
            "cap_before": F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)),
            "weight_left": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)),
        }
    )
    # a source is full if giving all later ones the same share per weight still fits the budget
    full = F.col("cap_before") + F.col("ratio") * F.col("weight_left") <= F.col("budget")
    marked = ranked.withColumn("full", full)
    spare = F.col("budget") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    share = F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * spare / F.nullif(open_weight, F.lit(0.0)))
    return marked.select("source", "source_size", F.coalesce(share, F.lit(0.0)).alias("target"))


def _before(df: DataFrame, groups: list[str], slice_col: str) -> DataFrame:
    """Per group and slice: the words in the group's earlier slices."""
    earlier = Window.partitionBy(*groups).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*groups, slice_col).agg(F.sum("words").alias("slice_words"))
    return sums.withColumn("before", F.coalesce(F.sum("slice_words").over(earlier), F.lit(0)))


def _same(left: DataFrame, right: DataFrame, *keys: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """One row per document: doc_id, text_key, size, source_size, target, taken, copies.

    ``docs`` has doc_id, text and source. ``taken`` is ``size`` times the number of
    copies the mix takes (0 to ``max_repeats``). A null text has size 0 and is never
    repeated. Rows that repeat both id and text are taken or left together; ``rows``
    says how many there are. An empty table gives no rows.
    """
    sized = checkpoint(
        docs.select(
            "doc_id",
            "source",
            F.xxhash64("text").alias("text_key"),
            F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACES), "")).cast("long").alias("size"),
        )
        .groupBy("doc_id", "source", "text_key", "size")
        .agg(F.count("*").alias("rows"))
    )
    words = F.col("size") * F.col("rows")
    slices = max(1, sized.count() // ROWS_PER_SLICE)
    order = F.xxhash64("doc_id", "text_key", F.lit(seed))
    rows = sized.select("*", words.alias("words"), order.alias("place"), F.pmod(F.shiftright(order, 7), F.lit(slices)).alias("slice"))
    sources = source_targets(rows.select("source", F.col("words").alias("size")), weights, max_repeats)
    offsets = _before(rows, ["source"], "slice")
    within = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("upto", F.sum("words").over(within))
    placed = local.join(offsets, _same(local, offsets, "source", "slice")).select(local["*"], "before")
    placed = placed.join(sources, _same(placed, sources, "source")).select(
        placed["*"], "source_size", "target", (F.col("before") + F.col("upto")).alias("position")
    )
    finish = F.array(*[(F.col("position") + F.col("source_size") * j) / F.nullif(F.col("target"), F.lit(0.0)) for j in range(max_repeats)])
    queued = checkpoint(placed.withColumn("finish", finish))
    last = _last_finish(queued, slices)
    copies = F.when(F.col("size") > 0, F.size(F.filter("finish", lambda f: f <= F.lit(last)))).otherwise(0)
    return queued.select(
        "doc_id", "text_key", "rows", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies")
    )


def _last_finish(queued: DataFrame, slices: int) -> float:
    """The latest finish time up to which all copies together stay within the budget."""
    budget = queued.agg(F.sum("words")).first()[0] or 0
    copies = queued.where("words > 0").select("words", F.explode("finish").alias("finish")).where("finish < 2")
    timed = copies.withColumn("tick", F.floor(F.col("finish") * slices))
    ticks = _before(timed, [], "tick")
    crossing = ticks.where(F.col("before") + F.col("slice_words") > budget).orderBy("tick").first()
    if crossing is None:
        return 2.0
    same_time = timed.where(F.col("tick") == crossing["tick"]).groupBy("finish").agg(F.sum("words").alias("words"))
    upto = F.sum("words").over(Window.orderBy("finish").rowsBetween(Window.unboundedPreceding, 0)) + crossing["before"]
    inside = same_time.select("finish", upto.alias("upto")).where(F.col("upto") <= budget).agg(F.max("finish")).first()[0]
    # nothing of this slice fits: stop just before it
    return inside if inside is not None else crossing["tick"] / slices - 1e-12


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document does a mix of all sources by weights 1, 2, 3 take?"""
    mixed = mix_sources(read_table(spark, sf_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("copy")
    ).drop("copy")
