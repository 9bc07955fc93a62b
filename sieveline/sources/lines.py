"""Headerless comma-separated records held as text lines.

A line is split at every comma; field i takes the descriptor's name at position
i. Text columns keep their text exactly, numeric columns accept plain decimal
numbers and turn any other token into null, missing trailing fields are null
and fields past the descriptor's width are ignored. Parsing and validation are
projections over the line table, so they scale with it and push nothing
through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveline.functions.columns import binary_class, is_decimal, parse_decimal
from sieveline.sources.descriptor import LABEL_COLUMN, Layout


_PARTS = "__fields"


def _parts(line_col: str = "line") -> Column:
    return F.split(F.col(line_col), ",", -1)


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the comma-separated fields once, so every field reads from one split."""
    return lines if _PARTS in lines.columns else lines.withColumn(_PARTS, _parts(line_col))


def _field(parts: Column, position: int) -> Column:
    return F.try_element_at(parts, F.lit(position))


def parse_lines(
    lines: DataFrame,
    layout: Layout,
    key_cols: tuple[str, ...] = ("line_id", "source"),
    line_col: str = "line",
    binarize: bool = True,
) -> DataFrame:
    """Typed rows: the key columns, then every non-dropped descriptor column.

    An empty line gives no row. With ``binarize`` the label becomes 'normal' when
    it is exactly 'normal' and 'attack' otherwise (null too).
    """
    parts = F.col(_PARTS)
    out = [F.col(k) for k in key_cols]
    for pos, (name, typ, role) in enumerate(zip(layout.names, layout.types, layout.roles), start=1):
        if role == "dropped":
            continue
        raw = _field(parts, pos)
        value = raw if typ == "string" else parse_decimal(raw)
        if name == LABEL_COLUMN and binarize and typ == "string":
            value = binary_class(value)
        out.append(value.alias(name))
    return with_fields(lines, line_col).where(F.col(line_col) != "").select(*out)


def field_count(line_col: str = "line") -> Column:
    """Number of comma-separated fields; 0 for an empty line (needs ``with_fields``)."""
    return F.when(F.col(line_col) == "", F.lit(0)).otherwise(F.size(F.col(_PARTS))).cast("int")


def first_bad_number(layout: Layout, line_col: str = "line") -> Column:
    """Name of the first numeric field that is not a plain decimal number, else null (needs ``with_fields``)."""
    parts = F.col(_PARTS)
    checks = [
        F.when(~F.coalesce(is_decimal(_field(parts, pos)), F.lit(False)), F.lit(layout.names[pos - 1]))
        for pos in layout.numeric_positions
    ]
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def line_problem(layout: Layout, line_col: str = "line") -> Column:
    """'empty', 'missing_fields', 'extra_fields', 'bad_number' (first match), or null."""
    n = field_count(line_col)
    width = layout.width
    return (
        F.when(n == 0, "empty")
        .when(n < width, "missing_fields")
        .when(n > width, "extra_fields")
        .when(first_bad_number(layout, line_col).isNotNull(), "bad_number")
    )


def is_well_formed(layout: Layout, line_col: str = "line") -> Column:
    """True for lines without a ``line_problem``, by one pattern for the whole line."""
    numeric = set(layout.numeric_positions)
    fields = [r"-?+[0-9]++(?:\.[0-9]*+)?+" if pos in numeric else "[^,]*+" for pos in range(1, layout.width + 1)]
    line = F.col(line_col)
    return F.coalesce((line != "") & line.rlike("^" + ",".join(fields) + r"\z"), F.lit(False))


def malformed_lines(
    lines: DataFrame,
    layout: Layout,
    key_cols: tuple[str, ...] = ("line_id", "source"),
    line_col: str = "line",
    keep_text: bool = False,
) -> DataFrame:
    """Lines that do not hold exactly ``layout.width`` well-formed fields, with the reason."""
    problem = line_problem(layout, line_col)
    cols = [
        *[F.col(k) for k in key_cols],
        field_count(line_col).alias("n_fields"),
        problem.alias("problem"),
        F.when(problem == "bad_number", first_bad_number(layout, line_col)).alias("bad_field"),
    ]
    if keep_text:
        cols.append(F.col(line_col))
    # only lines that fail the whole pattern are looked at field by field
    bad = lines.where(~is_well_formed(layout, line_col))
    return with_fields(bad, line_col).select(*cols).where(F.col("problem").isNotNull())


def well_formed(lines: DataFrame, layout: Layout, line_col: str = "line") -> DataFrame:
    """Only the lines that pass validation (a filter, no join against the report)."""
    return lines.where(is_well_formed(layout, line_col))
