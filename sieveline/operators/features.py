"""Feature preparation: category codes, vector packing, scaling and normalising.

Fitting is a grouped aggregate whose result is small (one value per feature or
one row per category); applying is a projection with the fitted numbers as
literals, so it stays in generated code; only rows with a rare category of a
large vocabulary meet a table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveline.operators.running import running_totals
from sieveline.session import checkpoint

# Categories per column whose codes travel inside the query; rarer ones are looked up by a join.
FREQUENT_CODES = 20_000
# A deviation keeps three running values, and Spark compiles an aggregate of up to 100 only; a wider one takes longer than two passes.
COMPILED_DEVIATIONS = 30


def category_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows per (column, non-null category), with partial aggregation before the shuffle; also for each value of ``by``."""
    stacked = df.select(
        *by,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("category")) for c in columns])
        ).alias("kv")
    ).select(*by, "kv.column", "kv.category")
    return (
        stacked.where(F.col("category").isNotNull())
        .groupBy(*by, "column", "category")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def fit_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Codes 0, 1, 2, ... per column by descending row count, ties by ascending value.

    String order is binary (UTF-8), which is Unicode code-point order.
    Columns: column, category, rows, code.
    """
    return rank_categories(category_counts(df, columns))


def rank_categories(counts: DataFrame) -> DataFrame:
    """Codes from a table of category counts, as in ``fit_category_codes``.

    A category's place is a running count over slices of the sorted table, so a column
    with a large vocabulary is ranked by many tasks.
    """
    order = [F.col("rows").desc(), F.col("category").asc()]
    placed = running_totals(counts.withColumn("one", F.lit(1)), ["column"], order, ["one"], prefix="place_")
    return placed.select("column", "category", "rows", (F.col("place_one") - 1).cast("int").alias("code"))


@dataclass(frozen=True)
class CategoryCodes:
    """Fitted codes for several columns: frequent categories in small maps, the others in a table.

    ``sizes`` holds each column's number of categories. ``frequent`` holds the codes of the
    most frequent ones, ``FREQUENT_CODES`` per column on average. ``rare`` (column,
    category, code) has all others, and is None when there are none.
    """

    sizes: dict[str, int]
    frequent: dict[str, dict[str, int]]
    rare: DataFrame | None = None

    @staticmethod
    def fit(df: DataFrame, columns: Sequence[str]) -> "CategoryCodes":
        return CategoryCodes.from_counts(category_counts(df, columns), columns)

    @staticmethod
    def from_counts(counts: DataFrame, columns: Sequence[str]) -> "CategoryCodes":
        """Codes from a table of category counts (column, category, rows)."""
        most = FREQUENT_CODES * max(1, len(columns))
        # the most frequent categories of all columns together start every column's own order
        top = counts.orderBy(F.col("rows").desc(), F.col("category").asc()).limit(most + 1).collect()
        frequent: dict[str, dict[str, int]] = {c: {} for c in columns}
        for r in top[:most]:
            frequent[r["column"]][r["category"]] = len(frequent[r["column"]])
        sizes = {c: len(codes) for c, codes in frequent.items()}
        if len(top) <= most:
            return CategoryCodes(sizes, frequent)
        ranked = checkpoint(rank_categories(counts))
        sizes.update({r["column"]: int(r["n"]) for r in ranked.groupBy("column").agg(F.count("*").alias("n")).collect()})
        known = F.lit(False)
        for c, codes in frequent.items():
            known = known | ((F.col("column") == c) & (F.col("code") < len(codes)))
        return CategoryCodes(sizes, frequent, ranked.where(~known).select("column", "category", "code"))

    def for_copies(self, name: Callable[[str], str]) -> "CategoryCodes":
        """The same codes for copies of the columns, which ``name`` names."""
        rare = self.rare.replace({c: name(c) for c in self.sizes}, subset=["column"]) if self.rare else None
        return CategoryCodes(
            {name(c): n for c, n in self.sizes.items()}, {name(c): codes for c, codes in self.frequent.items()}, rare
        )

    def _frequent_code(self, column: str) -> Column:
        """Code of a frequent category, else null."""
        codes = self.frequent[column]
        if not codes:
            return F.lit(None).cast("double")
        lookup = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(float(v)))])
        value = F.col(column).cast("string")
        return F.when(value.isNotNull(), F.try_element_at(lookup, value))

    def apply(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Replace each listed column by its code (double), keeping column order.

        A null or a category that was not fitted gives the column's number of categories.
        Only rows with a value outside the maps are joined with the table of rare codes.
        """
        columns = list(columns or self.sizes)
        unseen = {c: F.lit(float(self.sizes[c])) for c in columns}
        mapped = [F.coalesce(self._frequent_code(c), unseen[c]).alias(c) if c in columns else F.col(c) for c in df.columns]
        if self.rare is None:
            return df.select(*mapped)
        is_open = F.lit(False)
        for c in columns:
            is_open = is_open | (F.col(c).isNotNull() & self._frequent_code(c).isNull())
        return df.where(~is_open).select(*mapped).unionByName(self._join_rare(df.where(is_open), columns, unseen))

    def _join_rare(self, rows: DataFrame, columns: Sequence[str], unseen: dict[str, Column]) -> DataFrame:
        names = rows.columns
        # values that need no table meet no code; the row's hash keeps them from crowding into one task
        spread = F.xxhash64(*columns)
        for c in columns:
            codes = self.rare.where(F.col("column") == c).select(
                F.col("category").alias("__category"), F.lit(0).cast("long").alias("__spread"), F.col("code").cast("double").alias("__code")
            )
            frequent, value = self._frequent_code(c), F.col(c).cast("string")
            wanted = value.isNotNull() & frequent.isNull()
            keyed = rows.withColumns(
                {
                    "__frequent": frequent,
                    "__category": F.when(wanted, value).otherwise(""),
                    "__spread": F.when(wanted, F.lit(0).cast("long")).otherwise(F.coalesce(F.nullif(spread, F.lit(0)), F.lit(1))),
                }
            )
            coded = keyed.join(codes, ["__category", "__spread"], "left")
            rows = coded.withColumn(f"__coded_{c}", F.coalesce("__frequent", "__code", unseen[c])).select(
                *names, *[x for x in rows.columns if x not in names], f"__coded_{c}"
            )
        return rows.select(*[F.col(f"__coded_{c}").alias(c) if c in columns else F.col(c) for c in names])


def assemble(cols: Sequence[str]) -> Column:
    """Pack scalar columns into one ``array<double>`` in the given order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def fit_std(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Sample standard deviation of each column, ``COMPILED_DEVIATIONS`` columns a pass."""
    out = {}
    for i in range(0, len(cols), COMPILED_DEVIATIONS):
        some = cols[i : i + COMPILED_DEVIATIONS]
        row = df.agg(*[F.stddev_samp(c).alias(c) for c in some]).collect()[0]
        out.update({c: row[c] for c in some})
    return out


def scale_by(cols: Sequence[str], divisors: dict[str, float | None]) -> list[Column]:
    """x / s per column; 0 where s is 0 or undefined. No centring, so signs are kept."""
    out = []
    for c in cols:
        s = divisors.get(c)
        if s is None or s == 0 or s != s:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append((F.col(c) / F.lit(float(s))).alias(c))
    return out


def fit_minmax(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(*[F.min(c).alias(f"min_{c}") for c in cols], *[F.max(c).alias(f"max_{c}") for c in cols]).collect()[0]
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in cols}


def minmax_by(cols: Sequence[str], ranges: dict[str, tuple[float | None, float | None]], clip: Column | bool = False) -> list[Column]:
    """(x - min) / (max - min) per column, 0.5 where max = min.

    ``clip`` (a boolean or a Boolean column, e.g. "not is_train") limits the
    result to [0, 1] for the rows where it holds.
    """
    out = []
    clip_col = F.lit(bool(clip)) if isinstance(clip, bool) else clip
    for c in cols:
        lo, hi = ranges[c]
        if lo is None or hi is None:
            v = F.lit(None).cast("double")
        elif hi == lo:
            v = F.when(F.col(c).isNotNull(), F.lit(0.5))
        else:
            v = (F.col(c) - F.lit(float(lo))) / F.lit(float(hi - lo))
        v = F.when(clip_col, F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0))).otherwise(v)
        out.append(v.alias(c))
    return out


def l1_normalized(cols: Sequence[str]) -> list[Column]:
    """Each value divided by the row's sum of absolute values; an all-zero row stays zero."""
    norm = None
    for c in cols:
        term = F.abs(F.col(c))
        norm = term if norm is None else norm + term
    return [F.when(norm == 0, F.lit(0.0)).otherwise(F.col(c) / norm).alias(c) for c in cols]


def linf_normalized(cols: Sequence[str]) -> list[Column]:
    """Each value divided by the row's largest absolute value; an all-zero row stays zero."""
    norm = F.greatest(*[F.abs(F.col(c)) for c in cols]) if len(cols) > 1 else F.abs(F.col(cols[0]))
    return [F.when(norm == 0, F.lit(0.0)).otherwise(F.col(c) / norm).alias(c) for c in cols]
